"""The command line lists the jobs and runs one into a new folder."""

from headwater.__main__ import jobs, main


def test_cli_lists_and_runs_a_job(spark, small_tables, tmp_path, capsys):
    assert {"dam_trailing_averages", "load_snapshot", "stream_history_upsert"} <= set(jobs())
    assert main(["--list"]) == 0
    assert "dam_trailing_averages:" in capsys.readouterr().out
    out = tmp_path / "averages"
    assert main(["dam_trailing_averages", small_tables, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0
