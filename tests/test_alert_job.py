"""The scheduled alert run records each event once and writes nothing when nothing qualifies."""

from riskflow.plans import alerts
from riskflow.sources.tables import table_exists


def test_second_run_appends_nothing(spark, sf_small, tmp_path):
    table = str(tmp_path / "alerts")
    first = alerts.run_alert_job(spark, sf_small, table, now="2024-03-28 00:00:00")
    n = first.count()
    assert n == first.select("event_id").distinct().count()
    again = alerts.run_alert_job(spark, sf_small, table, now="2024-03-28 00:00:00")
    assert again.count() == 0
    if n:
        assert spark.read.parquet(table).count() == n
    later = alerts.run_alert_job(spark, sf_small, table, now="2024-03-28 00:15:00")
    assert later.join(first, "event_id").count() == 0


def test_no_write_when_nothing_qualifies(spark, sf_small, tmp_path):
    table = str(tmp_path / "alerts")
    out = alerts.run_alert_job(spark, sf_small, table, now="2030-01-01 00:00:00")
    assert out.count() == 0 and not table_exists(spark, table)
