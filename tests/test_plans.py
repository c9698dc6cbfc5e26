"""Plan shape of the batch jobs: no Python on the executors (except the wire decoder), no
Cartesian products, validity filters pushed into the scan, and one shuffle of the log for
per-key windows."""

import pytest

from fixtures import estab_rows, tag_rows
from tagflow.plans import identifiers as I
from tagflow.plans import status as S
from tagflow.schemas import ESTAB_LOG, TAG_LOG


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, data_root):
    df = S.identifier_status(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id), IsNotNull(tipoIdent)" in text
    # ts is never read by the flagship.
    for line in text.splitlines():
        if "ReadSchema" in line:
            assert "ts:" not in line.split("ReadSchema")[1]


def test_one_shuffle_for_versions(spark, data_root):
    df = I.identifier_versions(spark, f"{data_root}/sf0.001")
    df.write.format("noop").mode("overwrite").save()
    assert plan_text(df).count("Exchange hashpartitioning") == 1


def small_logs(spark):
    """Made-up logs: tag 7 moves from group 10 to 20, which share the code 501; tag 8 gets blocked."""
    day = "2024-01-01 00:00:00"
    estabs = estab_rows([(1, 1, 501, 1, 10), (2, 2, 502, 1, 10), (3, 3, 501, 1, 20)])
    tags = tag_rows([(4, 7, day, "BBB0007", True, False, False, 10), (5, 8, day, "BBB0008", True, False, False, 20),
                     (6, 7, day, "BBB0007", True, False, False, 20), (7, 8, day, "BBB0008", True, False, True, 20)])
    return spark.createDataFrame(estabs, ESTAB_LOG), spark.createDataFrame(tags, TAG_LOG)


def first_branch(df):
    """Which of joins and aggregates the first branch of the result ends with."""
    lines = [line.lstrip(" :+-") for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines()]
    return [line.split()[0] for line in lines if line.startswith(("Join", "Aggregate"))][:1]


def test_status_changes_hold_no_rows_of_tags_that_stay(spark):
    """Only rows of tags that moved are summed up behind the join; shared codes of both groups cancel out."""
    changes = S.status_changes_between(*small_logs(spark), 5)
    got = sorted((r["id"], r["CodEc"], r["bloqueado"], r["before"], r["after"]) for r in changes.collect())
    assert got == [(7, 502, False, 1, 0), (8, 501, False, 1, 0), (8, 501, True, 0, 1)]
    assert first_branch(changes) == ["Join"]
