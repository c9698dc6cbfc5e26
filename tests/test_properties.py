"""Laws of the operators on random small logs, checked against brute force in Python.

The logs are made up by Hypothesis: few ids and groups so keys repeat, nulls in record
fields, copies of rows (same seq) and flags other than 0 and 1.
"""

from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tagflow.operators.tables import latest_by_key
from tagflow.plans import establishments as E
from tagflow.plans import identifiers as I
from tagflow.plans import status as S
from tagflow.schemas import ESTAB_LOG, TAG_LOG

TS = datetime(2024, 1, 1, tzinfo=timezone.utc)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def maybe(s):
    return st.one_of(s, s, s, s, st.none())


estab_rec = st.tuples(st.integers(1, 5), maybe(st.integers(100, 104)), maybe(st.sampled_from(["A", "b ", "É"])),
                      maybe(st.sampled_from([0, 1, 1, 2])), maybe(st.integers(0, 3)))
tag_rec = st.tuples(st.integers(1, 6), maybe(st.sampled_from(["TAG", "tag"])), maybe(st.sampled_from(["d1", "d0"])),
                    maybe(st.sampled_from(["P1", "P2"])), maybe(st.booleans()), maybe(st.booleans()),
                    maybe(st.booleans()), maybe(st.integers(0, 4)))


@st.composite
def logs(draw):
    """Interleaved establishment and tag records with unique seq, plus whole-row copies."""
    es = draw(st.lists(estab_rec, max_size=25))
    ts = draw(st.lists(tag_rec, max_size=25))
    order = draw(st.permutations(list(range(len(es) + len(ts)))))
    seqs = {k: 10 * (i + 1) for i, k in enumerate(order)}
    estabs = [(seqs[i],) + r + (TS,) for i, r in enumerate(es)]
    tags = [(seqs[len(es) + i],) + (r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7]) + (TS,)
            for i, r in enumerate(ts)]
    copies = draw(st.lists(st.integers(0, 1000), max_size=4))
    estabs += [estabs[c % len(estabs)] for c in copies if estabs]
    tags += [tags[c % len(tags)] for c in copies if tags]
    return estabs, tags


def valid_e(rows):
    return sorted({r for r in rows if None not in r[1:6]})


def valid_t(rows):
    return sorted({r for r in rows if None not in r[1:9]})


def current(rows):
    out = {}
    for r in sorted(rows):
        out[r[1]] = r
    return out


def write(spark, tmp_path, estabs, tags):
    d = str(tmp_path)
    spark.createDataFrame(estabs, ESTAB_LOG).write.mode("overwrite").parquet(f"{d}/estab_log.parquet")
    spark.createDataFrame(tags, TAG_LOG).write.mode("overwrite").parquet(f"{d}/tag_log.parquet")
    return d


def brute_status(estabs, tags, upto=None):
    e = current([r for r in valid_e(estabs) if upto is None or r[0] <= upto])
    t = current([r for r in valid_t(tags) if upto is None or r[0] <= upto])
    return sorted((tr[1], er[2], tr[1], tr[2], tr[3], tr[4], tr[5], tr[7])
                  for tr in t.values() for er in e.values()
                  if er[4] == 1 and er[5] == tr[8])


@SETTINGS
@given(logs())
def test_status_and_latest(spark, tmp_path_factory, data):
    estabs, tags = data
    d = write(spark, tmp_path_factory.mktemp("p"), estabs, tags)
    assert sorted(tuple(r) for r in S.identifier_status(spark, d).collect()) == brute_status(estabs, tags)
    cur = current(valid_e(estabs))
    assert sorted(tuple(r) for r in E.latest_establishment(spark, d).collect()) == sorted(
        r[:6] for r in cur.values())
    counts = {r["id"]: r["count"] for r in E.count_by_key(spark, d).collect()}
    assert sum(counts.values()) == len(valid_e(estabs))


@SETTINGS
@given(logs())
def test_changes_rebuild_enabled_table(spark, tmp_path_factory, data):
    estabs, _ = data
    d = write(spark, tmp_path_factory.mktemp("c"), estabs, [])
    changes = sorted(E.enabled_changes(spark, d).collect(),
                     key=lambda r: (r["seq"], r["op"] != "delete"))
    table = {}
    for c in changes:
        if c["op"] == "upsert":
            table[(c["codGrupoEc"], c["id"])] = (c["CodEc"], c["tipoEC"], c["liberadoOperacao"])
        else:
            table.pop((c["codGrupoEc"], c["id"]), None)
    enabled = {(r["codGrupoEc"], r["id"]): (r["CodEc"], r["tipoEC"], r["liberadoOperacao"])
               for r in E.enabled_establishments(spark, d).collect()}
    assert table == enabled


@SETTINGS
@given(logs())
def test_latest_is_order_free_and_idempotent(spark, data):
    estabs, _ = data
    df = spark.createDataFrame(estabs, ESTAB_LOG).drop("ts")
    once = latest_by_key(df, "id")
    shuffled = latest_by_key(spark.createDataFrame(list(reversed(estabs)), ESTAB_LOG).drop("ts"), "id")
    twice = latest_by_key(once, "id")
    a = sorted(map(tuple, once.collect()))
    assert a == sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, twice.select(*once.columns).collect()))


@SETTINGS
@given(logs())
def test_as_of_matches_brute_force(spark, tmp_path_factory, data):
    estabs, tags = data
    d = write(spark, tmp_path_factory.mktemp("a"), estabs, tags)
    ve = valid_e(estabs)
    expected = []
    for tr in valid_t(tags):
        before = current([r for r in ve if r[0] < tr[0]])
        for er in before.values():
            if er[4] == 1 and er[5] == tr[8]:
                expected.append((tr[0], tr[1], er[2], tr[1], tr[2], tr[3], tr[4], tr[7]))
    assert sorted(map(tuple, S.identifier_status_as_of(spark, d).collect())) == sorted(expected)


@SETTINGS
@given(logs())
def test_versions_chain_and_collapse_keeps_state(spark, tmp_path_factory, data):
    estabs, tags = data
    d = write(spark, tmp_path_factory.mktemp("v"), estabs, tags)
    rows = E.establishment_versions(spark, d).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["id"], []).append((r["valid_from"], r["valid_to"]))
    for ranges in by_id.values():
        ranges.sort()
        for (a, b), (c, _) in zip(ranges, ranges[1:]):
            assert b == c
        assert ranges[-1][1] is None
    kept = I.collapse_repeats(spark, d).collect()
    latest = {}
    for r in sorted(kept, key=lambda r: r["seq"]):
        latest[r["id"]] = tuple(r)[2:]
    assert latest == {k: v[2:9] for k, v in current(valid_t(tags)).items()}


@SETTINGS
@given(logs(), st.integers(0, 600))
def test_status_at_cut(spark, tmp_path_factory, data, cut):
    from tagflow.sources.logs import estab_log, tag_log

    estabs, tags = data
    d = write(spark, tmp_path_factory.mktemp("s"), estabs, tags)
    got = S.status_at(estab_log(spark, d), tag_log(spark, d), cut).collect()
    assert sorted(map(tuple, got)) == brute_status(estabs, tags, cut)


@SETTINGS
@given(logs(), st.integers(0, 600))
def test_status_changes_match_brute_force(spark, tmp_path_factory, data, cut):
    from collections import Counter

    from tagflow.sources.logs import estab_log, tag_log

    estabs, tags = data
    d = write(spark, tmp_path_factory.mktemp("d"), estabs, tags)
    got = S.status_changes_between(estab_log(spark, d), tag_log(spark, d), cut).collect()
    before, after = Counter(brute_status(estabs, tags, cut)), Counter(brute_status(estabs, tags))
    expected = sorted(k + (before[k], after[k]) for k in set(before) | set(after) if before[k] != after[k])
    assert sorted(map(tuple, got)) == expected
