"""The command-line entry."""

from shoplens.__main__ import job_names, main
from shoplens.session import scale_settings


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.split()
    assert "high_value_customers" in out and out == job_names()


def test_writes_a_job_result(spark, sf0001, tmp_path):
    saved = {k: spark.conf.get(k, None) for k in scale_settings(1)}
    out = str(tmp_path / "trend")
    try:
        assert main(["revenue_trend", sf0001, "--out", out, "--input-bytes", str(10 << 20)]) == 0
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    back = spark.read.parquet(out)
    assert back.columns == ["period", "revenue", "orders", "avg_order_value"] and back.count() > 0
