"""Command line: run a batch job over a data folder and write its rows.

    python -m tagflow.cli JOB DATA_DIR OUT_DIR [--master local[8]]

Output is written as a keyed log (see :mod:`tagflow.sources.keyed_log`) when the job has a
key, otherwise as plain Parquet. Jobs with several outputs (typed tables, a quarantine, topic
records) write each into its own folder under OUT_DIR. ``python -m tagflow.cli --list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import sys

from tagflow.plans import establishments as estab
from tagflow.plans import identifiers as ident
from tagflow.plans import ingest, status, wire
from tagflow.session import build_session
from tagflow.sources.keyed_log import write_keyed_log
from tagflow.sources.logs import table_path

def feeds_identifiers(spark, data_dir):
    """Valid tag records keyed by group."""
    from tagflow.plans.feeds import identifiers_feed
    from tagflow.sources.logs import tag_log

    return identifiers_feed(tag_log(spark, data_dir))


# job name -> (function of (spark, data_dir), key column, order column) for the output.
JOBS = {
    "identifier_status": (status.identifier_status, "id", "CodEc"),
    "identifier_status_as_of": (status.identifier_status_as_of, "id", "seq"),
    "identifier_group_join": (status.identifier_group_join, "id", None),
    "status_by_code": (status.status_by_code, "key", "id"),
    "latest_establishment": (estab.latest_establishment, "id", None),
    "enabled_establishments": (estab.enabled_establishments, "id", None),
    "enabled_changes": (estab.enabled_changes, "codGrupoEc", "seq"),
    "enabled_by_group_feed": (estab.enabled_changes, "codGrupoEc", "seq"),
    "group_members": (estab.group_members, None, None),
    "regroup_by_code": (estab.regroup_by_code, "CodEc", None),
    "latest_identifier": (ident.latest_identifier, "id", None),
    "identifiers_by_group_feed": (feeds_identifiers, "key", "seq"),
    "identifier_versions": (ident.identifier_versions, "id", "valid_from"),
    "collapse_repeats": (ident.collapse_repeats, "id", "seq"),
    "log_validation": (ingest.log_validation, None, None),
    "status_to_wire": (wire.status_to_wire, "key", "value"),
}


def write_json_ingest(spark, data_dir, out_dir):
    """Typed records and the quarantine of a data folder's producer lines."""
    ingest.write_json_ingest(spark, table_path(data_dir, "json_lines"), out_dir)


# job name -> function of (spark, data_dir, out_dir) that writes several outputs.
WRITERS = {
    "json_ingest": write_json_ingest,
    "json_to_wire": ingest.write_json_to_wire,
    "status_from_json": ingest.write_status_from_json,
    "status_from_wire": wire.write_status_from_wire,
    "wire_decode": wire.write_wire_decode,
    "wire_encode": wire.write_wire_encode,
}


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="tagflow")
    p.add_argument("job", nargs="?")
    p.add_argument("data_dir", nargs="?")
    p.add_argument("out_dir", nargs="?")
    p.add_argument("--master", default=None)
    p.add_argument("--list", action="store_true")
    a = p.parse_args(argv)
    if a.list or not a.job:
        print("\n".join(sorted({**JOBS, **WRITERS})))
        return 0
    if a.job not in {**JOBS, **WRITERS} or not a.data_dir or not a.out_dir:
        p.error("give a job from --list, a data folder and an output folder")
    spark = build_session(a.master)
    if a.job in WRITERS:
        WRITERS[a.job](spark, a.data_dir, a.out_dir)
        return 0
    fn, key, order = JOBS[a.job]
    rows = fn(spark, a.data_dir)
    if key and order:
        write_keyed_log(rows, a.out_dir, key, order)
    elif key:
        rows.repartition(key).write.mode("overwrite").parquet(a.out_dir)
    else:
        rows.write.mode("overwrite").parquet(a.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
