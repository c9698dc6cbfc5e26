"""Every batch job against its reference SQL in DuckDB, on sf0.01 and on the odd tables."""

import pytest

from rows import bag, duck_for
from tagflow.plans import establishments as E
from tagflow.plans import history as H
from tagflow.plans import status as S


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    d = f"{data_root}/{request.param}"
    return d, duck_for(d)


def test_status_at_cut_and_changes(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    con = duck_for(data_dir)
    from tagflow.sources.logs import estab_log, tag_log

    e, t = estab_log(spark, data_dir), tag_log(spark, data_dir)
    seqs = sorted(r[0] for r in con.execute("SELECT DISTINCT seq FROM tag_log").fetchall())
    cut = seqs[len(seqs) // 3]
    assert bag(S.status_at(e, t, cut).collect()) == bag(con.execute(S.status_at_sql(cut)).fetchall())
    assert bag(S.status_changes_between(e, t, cut).collect()) == bag(
        con.execute(S.status_changes_sql(cut)).fetchall())


def test_merge_changes_twice_gives_enabled_table(spark, data_root, tmp_path):
    from tagflow.sources.logs import estab_log

    data_dir = f"{data_root}/odd"
    log = estab_log(spark, data_dir)
    seqs = sorted(r[0] for r in log.select("seq").distinct().collect())
    cut = seqs[len(seqs) // 2]
    root = str(tmp_path / "enabled")
    E.create_enabled_table(spark, root, E.enabled_as_of(log, cut))
    batch = E.changes_after(log, cut)
    E.merge_enabled_changes_into(spark, root, batch)
    merged = E.merge_enabled_changes_into(spark, root, batch)
    want = E.enabled_establishments(spark, data_dir).select(*E.MERGED_COLS)
    assert bag(merged.collect()) == bag(want.collect())


def test_compacted_logs_keep_later_states(spark, data_root, tmp_path):
    from tagflow.sources.logs import estab_log, tag_log

    data_dir, out = f"{data_root}/odd", str(tmp_path / "compacted")
    e, t = estab_log(spark, data_dir), tag_log(spark, data_dir)
    cut, later = (int(x) for x in t.approxQuantile("seq", [0.5, 0.8], 0.01))
    kept = H.write_compacted_logs(spark, data_dir, out, cut)
    assert kept.count() < e.count() + t.count()
    again = H.write_compacted_logs(spark, out, str(tmp_path / "again"), cut)
    assert bag(again.collect()) == bag(kept.collect())
    for at in (cut, later):
        small = S.status_at(estab_log(spark, out), tag_log(spark, out), at)
        assert bag(small.collect()) == bag(S.status_at(e, t, at).collect())
