"""Previous/next record per key with hot keys split across tasks equals the plain window."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from rows import bag
from tagflow.operators.ordered import hot_keys, with_next_order, with_position, with_previous
from tagflow.sources.logs import tag_log, valid_tags


def plain(log, key, fields):
    d = log.dropDuplicates([key, "seq"])
    w = Window.partitionBy(key).orderBy("seq")
    return (d.withColumn("prev", F.lag(F.struct(*fields)).over(w))
            .withColumn("next", F.lead("seq").over(w)))


def test_split_hot_keys_match_plain_window(spark, data_root):
    log = valid_tags(tag_log(spark, f"{data_root}/odd"))
    fields = ["placa", "ativo", "codGrupoEc"]
    hot = hot_keys(log, "id", "seq", per_task=3)
    assert hot is not None and hot.count() > 10  # many keys are split
    want = plain(log, "id", fields)
    got_prev = with_previous(log, "id", fields, "seq", "prev", per_task=3)
    got_next = with_next_order(log, "id", "seq", "next", per_task=3)
    cols = ["id", "seq"]
    assert bag(got_prev.select(*cols, "prev").collect()) == bag(want.select(*cols, "prev").collect())
    assert bag(got_next.select(*cols, "next").collect()) == bag(want.select(*cols, "next").collect())

    places = want.withColumn("position", F.row_number().over(Window.partitionBy("id").orderBy("seq"))).select(*cols, "position")
    got = with_position(log, "id", per_task=3).select(*cols, "position")
    assert bag(got.collect()) == bag(places.collect())


def test_no_hot_keys(spark, data_root):
    log = valid_tags(tag_log(spark, f"{data_root}/sf0.001"))
    counts = {r["id"]: r["count"] for r in log.groupBy("id").count().collect()}
    hot = hot_keys(log, "id", "seq", per_task=1).collect()
    assert {r["id"] for r in hot} == {k for k, n in counts.items() if n > 1}
    assert hot_keys(log, "id", "seq", per_task=10 ** 9) is None


def test_sampled_detection_finds_a_hot_key(spark):
    """One key with 30000 records (made up) against a budget of 20000 sampled at 50%."""
    from pyspark.sql import functions as F

    log = spark.range(0, 30000).select(F.lit(7).cast("long").alias("id"), F.col("id").alias("seq"))
    log = log.unionByName(spark.range(0, 500).select(F.col("id").alias("id"),
                                                      (F.col("id") + 100000).alias("seq")))
    hot = hot_keys(log, "id", "seq", per_task=20000)
    assert hot is not None and [r["id"] for r in hot.collect()] == [7]
    got = with_next_order(log, "id", "seq", "next", per_task=20000)
    want = plain(log.withColumn("placa", F.lit("x")), "id", ["placa"]).select("id", "seq", "next")
    assert bag(got.select("id", "seq", "next").collect()) == bag(want.collect())
