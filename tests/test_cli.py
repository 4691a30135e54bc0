"""The batch job command line lists every job and runs one to Parquet."""

from __future__ import annotations

from spendlens.plans import cli


def test_lists_and_runs_jobs(spark, data_dir, out_dir, capsys):
    cli.main(["--list"])
    listed = capsys.readouterr().out
    assert "customer_totals:" in listed and "stream_customer_totals:" in listed and "landing_lag:" in listed
    assert len(cli.available_jobs()) >= 60
    cli.main(["customer_counts_by_country", "--folder", f"{data_dir}/sf0.01", "--out", f"{out_dir}/counts"])
    written = spark.read.parquet(f"{out_dir}/counts")
    assert written.columns == ["country_code", "num_customers"] and written.count() > 0
