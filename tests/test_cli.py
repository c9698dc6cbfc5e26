"""The command-line runner lists its jobs and writes a job's rows."""

from tagflow import cli


def test_list(capsys):
    assert cli.main(["--list"]) == 0
    assert "identifier_status" in capsys.readouterr().out.split()


def test_run_writes_rows(spark, data_root, tmp_path):
    out = str(tmp_path / "status")
    assert cli.main(["identifier_status", f"{data_root}/sf0.001", out]) == 0
    from tagflow.plans.status import identifier_status

    assert spark.read.parquet(out).count() == identifier_status(spark, f"{data_root}/sf0.001").count()
