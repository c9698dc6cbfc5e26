"""Streams equal batch: logs replayed as several files and micro-batches, stopped halfway and
resumed from the checkpoint."""

import glob
import os
import time

import pyarrow.parquet as pq
import pytest
from rows import bag, duck_for
from tagflow.plans import establishments as E
from tagflow.plans import identifiers as I
from tagflow.schemas import ESTAB_LOG, TAG_LOG
from tagflow.streaming import changes, corrections, sinks
from tagflow.streaming.runner import run_until_done

SLICES = 4


def _slice(src, dest, order, bounds):
    """Write ``src`` as one file per order range, so files arrive in order."""
    t = pq.read_table(src).sort_by(order)
    os.makedirs(dest, exist_ok=True)
    col = t.column(order).to_pylist()
    paths = []
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        idx = [j for j, v in enumerate(col) if lo <= v < hi]
        part = t.take(idx)
        p = f"{dest}/part-{i:03d}.parquet"
        paths.append((p, part))
    return paths


class Landing:
    """Slices of the logs written into landing folders a few at a time."""

    def __init__(self, data_dir, root):
        self.root = root
        e = pq.read_table(f"{data_dir}/estab_log.parquet").column("seq").to_pylist()
        t = pq.read_table(f"{data_dir}/tag_log.parquet").column("seq").to_pylist()
        seqs = sorted(e + t)
        step = len(seqs) // SLICES
        bounds = [seqs[0]] + [seqs[i * step] for i in range(1, SLICES)] + [seqs[-1] + 1]
        self.parts = {
            "estab": _slice(f"{data_dir}/estab_log.parquet", f"{root}/estab", "seq", bounds),
            "tag": _slice(f"{data_dir}/tag_log.parquet", f"{root}/tag", "seq", bounds),
        }
        lines = pq.read_table(f"{data_dir}/json_lines.parquet").column("line_no").to_pylist()
        lb = [min(lines)] + sorted(lines)[len(lines) // 2: len(lines) // 2 + 1] + [max(lines) + 1]
        self.parts["json"] = _slice(f"{data_dir}/json_lines.parquet", f"{root}/json", "line_no", lb)
        offs = pq.read_table(f"{data_dir}/wire_records.parquet").column("offset").to_pylist()
        ob = [min(offs)] + sorted(offs)[len(offs) // 2: len(offs) // 2 + 1] + [max(offs) + 1]
        self.parts["wire"] = _slice(f"{data_dir}/wire_records.parquet", f"{root}/wire", "offset", ob)

    def land(self, name, upto):
        for p, part in self.parts[name][:upto]:
            if not os.path.exists(p):
                pq.write_table(part, p)

    def stream(self, spark, name, schema):
        return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                .parquet(f"{self.root}/{name}"))


@pytest.fixture
def landing(data_root, tmp_path):
    return Landing(f"{data_root}/sf0.001", str(tmp_path / "landing"))


def run_twice(spark, landing, names, make_query, half=SLICES // 2):
    """Run on the first slices, stop, land the rest and resume from the checkpoint."""
    for upto in (half, SLICES):
        for n in names:
            landing.land(n, upto)
        queries = make_query()
        for q in queries if isinstance(queries, list) else [queries]:
            run_until_done(q)


def test_enabled_changes_resume(spark, landing, data_root, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_twice(spark, landing, ["estab"], lambda: changes.start_enabled_changes(
        landing.stream(spark, "estab", ESTAB_LOG), out, ck))
    got = spark.read.schema(changes.CHANGES_SCHEMA).parquet(out)
    assert bag(got.collect()) == bag(E.enabled_changes(spark, f"{data_root}/sf0.001").collect())


def test_enabled_feed_resume(spark, landing, data_root, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_twice(spark, landing, ["estab"], lambda: changes.start_enabled_by_group_feed(
        landing.stream(spark, "estab", ESTAB_LOG), out, ck))
    got = changes.read_feed(spark, out)
    assert bag(got.collect()) == bag(E.enabled_changes(spark, f"{data_root}/sf0.001").collect())


def test_changes_are_corrected_when_records_land_late(spark, data_root, tmp_path):
    """Arrivals in several micro-batches, stopped halfway; the last file repeats the first."""
    src, folder = f"{data_root}/odd", str(tmp_path / "arrivals")
    table = pq.read_table(f"{src}/estab_arrivals.parquet").sort_by("landed")
    os.makedirs(folder)
    step = len(table) // 4 + 1
    root, ck = str(tmp_path / "root"), str(tmp_path / "ck")
    for files in ((0, 1), (2, 3, 0)):
        for n, i in enumerate(files):
            pq.write_table(table.slice(i * step, step), f"{folder}/part-{files[0]}{n}.parquet")
        stream = spark.readStream.schema(corrections.ARRIVALS).option("maxFilesPerTrigger", 1).parquet(folder)
        run_until_done(corrections.start_corrected_changes(stream, root, ck))
    want = duck_for(src, ["estab_arrivals"]).execute(corrections.ENABLED_CHANGES_OF_ARRIVALS_SQL).fetchall()
    assert bag(corrections.corrected_changes(spark, root).collect()) == bag(want)


def test_sinks_resume(spark, landing, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    out, ck = str(tmp_path / "replay"), str(tmp_path / "ck1")
    run_twice(spark, landing, ["tag"], lambda: sinks.start_log_replay(
        landing.stream(spark, "tag", TAG_LOG), out, ck))
    assert bag(spark.read.schema(TAG_LOG).parquet(out).collect()) == bag(I.log_replay(spark, d).collect())
    out2, ck2 = str(tmp_path / "keyed"), str(tmp_path / "ck2")
    run_twice(spark, landing, ["tag"], lambda: sinks.start_identifiers_by_group_feed(
        landing.stream(spark, "tag", TAG_LOG), out2, ck2))
    from tagflow.plans.feeds import identifiers_feed
    from tagflow.sources.logs import tag_log
    got = spark.read.parquet(out2).drop("batch")
    assert bag(got.collect()) == bag(identifiers_feed(tag_log(spark, d)).collect())


def test_keyed_log_layout(spark, data_root, tmp_path):
    """Each key's records form one run across consecutive files, in seq order."""
    from tagflow.plans.feeds import keyed_sink_roundtrip_at

    out = str(tmp_path / "keyed")
    keyed_sink_roundtrip_at(spark, f"{data_root}/sf0.01", out)
    files = sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
    seq = []
    for f in files:
        t = pq.read_table(f"{out}/{f}", columns=["key", "seq"])
        seq += list(zip(t.column("key").to_pylist(), t.column("seq").to_pylist()))
    assert seq == sorted(seq, key=lambda kv: (kv[0] is not None, kv[0] if kv[0] is not None else 0, kv[1]))
    assert len(set(k for k, _ in seq)) > 1
