"""Exact results on a small sample and on hand-made edge cases."""

import pytest

from fixtures import EDGE_ESTABS, EDGE_TAGS, SAMPLE_ESTABS, SAMPLE_TAGS, estab_rows, tag_rows, write_logs
from tagflow.plans import establishments as E
from tagflow.plans import identifiers as I
from tagflow.plans import status as S


@pytest.fixture(scope="module")
def sample(spark, tmp_path_factory):
    return write_logs(spark, str(tmp_path_factory.mktemp("sample")), SAMPLE_ESTABS, SAMPLE_TAGS)


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_logs(spark, str(tmp_path_factory.mktemp("edge")), EDGE_ESTABS, EDGE_TAGS)


def test_sample_latest_and_enabled(spark, sample):
    latest = {r["id"]: r for r in E.latest_establishment(spark, sample).collect()}
    assert len(latest) == 7 and latest[1]["liberadoOperacao"] == 0
    assert sorted(r["id"] for r in E.enabled_establishments(spark, sample).collect()) == [2, 3, 4, 5, 6, 7]
    assert len(E.enabled_log_records(spark, sample).collect()) == 8


def test_sample_changes(spark, sample):
    rows = E.enabled_changes(spark, sample).collect()
    assert sum(r["op"] == "upsert" for r in rows) == 8
    deletes = [r for r in rows if r["op"] == "delete"]
    assert [(r["id"], r["seq"], r["codGrupoEc"]) for r in deletes] == [(1, 3, 0)]


def test_sample_counts_and_groups(spark, sample):
    counts = {r["id"]: r["count"] for r in E.count_by_key(spark, sample).collect()}
    assert counts == {1: 2, 2: 1, 3: 1, 4: 1, 5: 2, 6: 1, 7: 1}
    hist = E.group_history(spark, sample).collect()
    assert [e["id"] for e in hist[0]["Ecs"]] == [1, 2, 1, 3, 4, 5, 5, 6, 7]
    members = E.group_members(spark, sample).collect()
    assert [e["id"] for e in members[0]["Ecs"]] == [2, 3, 4, 5, 6, 7]
    assert [r["id"] for r in I.latest_identifier_per_group(spark, sample).collect()] == [2]


def test_sample_status(spark, sample):
    rows = S.identifier_status(spark, sample).collect()
    assert sorted((r["id"], r["CodEc"]) for r in rows) == sorted(
        (t, c) for t in (1, 2) for c in range(122, 128))
    assert all(r["idIdent"] == r["id"] and r["bloqueado"] is False for r in rows)
    assert len(S.identifier_status_as_of(spark, sample).collect()) == 12


def test_sample_fan_out(spark, sample):
    rows = E.constant_fan_out(spark, sample).collect()
    assert len(rows) == 18
    seq3 = sorted((r["idIdent"], r["dataAlteracao"], r["bloqueado"]) for r in rows if r["seq"] == 3)
    assert seq3 == [(0, "2020-10-10 10:10:00", False), (1, "2020-10-10 10:10:01", False)]
    assert {(r["tipoIdent"], r["placa"], r["ativo"]) for r in rows} == {("tag", "AAA1234", True)}


def test_edge_enabled_and_changes(spark, edge):
    assert sorted(r["id"] for r in E.enabled_establishments(spark, edge).collect()) == [1, 2, 4]
    rows = E.enabled_changes(spark, edge).collect()
    assert sorted(r["seq"] for r in rows if r["op"] == "upsert") == [1, 2, 5, 8, 9]
    assert sorted((r["seq"], r["codGrupoEc"]) for r in rows if r["op"] == "delete") == [(5, 10), (6, 10)]


def test_edge_regroup(spark, edge):
    got = {r["CodEc"]: r["id"] for r in E.regroup_by_code(spark, edge).collect()}
    assert got == {501: 1, 503: 3, 504: 4}


def test_edge_status(spark, edge):
    rows = S.identifier_status(spark, edge).collect()
    assert sorted((r["id"], r["CodEc"], r["bloqueado"]) for r in rows) == [
        (7, 504, False), (7, 504, False), (8, 501, True)]


def test_edge_status_as_of(spark, edge):
    rows = S.identifier_status_as_of(spark, edge).collect()
    assert sorted((r["seq"], r["CodEc"]) for r in rows) == [
        (4, 501), (4, 502), (7, 501), (10, 504), (10, 504)]


def test_latest_tag_wins_by_seq_not_change_time(spark, edge):
    latest = {r["id"]: r for r in I.latest_identifier(spark, edge).collect()}
    assert latest[9]["seq"] == 11 and latest[9]["codGrupoEc"] == 30


def test_empty_logs(spark, tmp_path):
    folder = write_logs(spark, str(tmp_path), [], [])
    for fn in (E.latest_establishment, E.enabled_changes, E.group_members, S.identifier_status,
               S.identifier_status_as_of, I.identifier_versions, E.count_by_key):
        assert fn(spark, folder).collect() == []


def test_latest_by_offset_skips_nulls(spark, tmp_path):
    rows = estab_rows([(1, 1, 100, 1, 5), (2, 1, 200, 0, 6)])
    rows.append((3, 1, None, "Z", None, 7, rows[0][6]))
    folder = write_logs(spark, str(tmp_path), rows, [])
    got = E.latest_by_offset_table(spark, folder).collect()[0]
    assert (got["CodEc"], got["tipoEC"], got["liberadoOperacao"], got["codGrupoEc"]) == (200, "Z", 0, 7)
    # The whole-record table ignores the invalid record.
    assert E.latest_establishment(spark, folder).collect()[0]["seq"] == 2


def test_invalid_records_and_copies(spark, tmp_path):
    estabs = estab_rows([(1, 1, 100, 1, 5), (1, 1, 100, 1, 5), (2, 1, 100, 1, 5)])
    estabs.append((4, 1, 100, None, 1, 9, estabs[0][6]))
    tags = tag_rows([(3, 7, "d", "P", True, False, True, 5), (3, 7, "d", "P", True, False, True, 5)])
    folder = write_logs(spark, str(tmp_path), estabs, tags)
    assert [r["count"] for r in E.count_by_key(spark, folder).collect()] == [2]
    assert len(S.identifier_status(spark, folder).collect()) == 1
    assert len(E.enabled_changes(spark, folder).collect()) == 2
