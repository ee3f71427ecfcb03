"""Streaming silver and refresh equal batch results across drops, restarts and late copies."""

import datetime as dt
import os

import pyarrow as pa
from pyspark.sql import functions as F

from riskflow.operators import quality
from riskflow.sources.raw import LOCATION_RAW_SCHEMA, WIFI_RAW_SCHEMA
from riskflow.sources.tables import overwrite_table
from riskflow.streaming import ingest, jobs, silver

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def loc_row(eid, user, ts, lat, lon, arrival_h, acc="5.0", src=None):
    """A landed location record made up for the test."""
    arrival = T0 + dt.timedelta(hours=arrival_h)
    return (eid, user, ts, lat, lon, acc, "1", "2", "3", "dev", "1.0",
            src or f"landing/hr={arrival_h:02d}.json", arrival)


DROPS = [
    [loc_row(1, "u1", "2024-03-01T00:10:00Z", "10.0", "20.0", 0), loc_row(2, "u1", "2024-03-01 00:20:00", "91.0", "20.0", 0),
     loc_row(3, "", "2024-03-01T00:30:00Z", "10.0", "20.0", 0), loc_row(4, "u2", "junk", "1.0", "1.0", 0),
     loc_row(5, "u2", "2024-03-01T00:40:00+01:00", "NaN", "1.0", 0), loc_row(6, "u2", "2024-03-01T00:50:00Z", "1.0", "1.0", 0, acc="1500")],
    [loc_row(2, "u1", "2024-03-01 00:20:00", "11.0", "20.0", 1),        # valid re-send of a bad row
     loc_row(1, "u1", "2024-03-01T00:10:00Z", "12.0", "22.0", 2),        # late copy of an emitted key
     loc_row(7, "u3", "2024-03-01T02:00:00Z", "-90", "180", 2), loc_row(7, "u3", "2024-03-01T02:00:00Z", "-90", "180", 2)],
    [loc_row(8, "u1", "2024-03-01T03:00:00Z", "10.5", "20.5", 3), loc_row(1, "u1", "2024-03-01T00:10:00Z", "13.0", "23.0", 50)],
]


def land(spark, folder, rows, name):
    spark.createDataFrame(rows, LOCATION_RAW_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, name))


def test_stream_silver_equals_batch_across_restarts(spark, tmp_path):
    landing = str(tmp_path / "landing")
    table, ck = str(tmp_path / "silver"), str(tmp_path / "ck")
    all_rows = []
    for i, rows in enumerate(DROPS):
        land(spark, landing, rows, f"drop={i}")
        all_rows += rows
        src = ingest.landed_stream(spark, landing, LOCATION_RAW_SCHEMA)
        jobs.stream_location_silver(spark, src, table, ck)  # a new query each time: a restart
    streamed = silver.read_table(spark, table)
    batch = quality.location_silver(spark.createDataFrame(all_rows, LOCATION_RAW_SCHEMA))
    cols = ["event_id", "user_id", "timestamp", "latitude", "longitude", "source_file"]
    assert sorted(map(tuple, streamed.select(cols).collect())) == sorted(map(tuple, batch.select(cols).collect()))
    got = {r.event_id: r.latitude for r in streamed.collect()}
    assert got == {1: 10.0, 2: 11.0, 6: 1.0, 7: -90.0, 8: 10.5}
    # A rerun with nothing new adds nothing.
    jobs.stream_location_silver(spark, ingest.landed_stream(spark, landing, LOCATION_RAW_SCHEMA), table, ck)
    assert silver.read_table(spark, table).count() == 5


def test_stream_quality_counts_keep_totals(spark, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "q"), str(tmp_path / "ck")
    all_rows = []
    for i, rows in enumerate(DROPS):
        land(spark, landing, rows, f"drop={i}")
        all_rows += rows
        typed = quality.conform_location(ingest.landed_stream(spark, landing, LOCATION_RAW_SCHEMA))
        silver.run_quality_counts(typed, quality.location_rules(), out, ck)
    got = {r.rule: (r.passed, r.failed) for r in spark.read.parquet(out).collect()}
    want_df = quality.quality_report(quality.conform_location(spark.createDataFrame(all_rows, LOCATION_RAW_SCHEMA)),
                                     quality.location_rules())
    assert got == {r.rule: (r.passed, r.failed) for r in want_df.collect()}
    assert got["reasonable_accuracy"] == (11, 1)


def test_bronze_ingest_exactly_once(spark, tmp_path):
    landing, bronze, ck = str(tmp_path / "landing"), str(tmp_path / "bronze"), str(tmp_path / "ck")
    total = 0
    for i, rows in enumerate(DROPS):
        land(spark, landing, rows, f"drop={i}")
        total += len(rows)
        ingest.ingest_locations(spark, landing, bronze, ck)
        ingest.ingest_locations(spark, landing, bronze, ck)  # an immediate rerun takes nothing
        assert ingest.bronze_table(spark, bronze, LOCATION_RAW_SCHEMA).count() == total
    b = ingest.bronze_table(spark, bronze, LOCATION_RAW_SCHEMA)
    assert b.filter(F.col("ingestion_timestamp").isNull()).count() == 0
    assert b.filter(F.col("user_id") == "").count() == 1


def test_wifi_refresh_equals_batch_gold(spark, tmp_path):
    def w(cid, ts, ssid, sig, sec, arrival_h):
        """A landed WiFi record made up for the test."""
        return (cid, ts, ssid, "aa:bb", sig, sec, "5180", "1.0", "2.0", "dev", f"hr={arrival_h}",
                T0 + dt.timedelta(hours=arrival_h))
    drops = [[w(1, "2024-03-01 01:00:00", "Cafe", "-55", "OPEN", 0), w(2, "2024-03-01 01:00:00", "", "-55", "WPA2", 0)],
             [w(3, "2024-03-02 01:00:00", "Cafe", "n/a", "WEP", 1), w(1, "2024-03-01 01:00:00", "Cafe", "12", "OPEN", 2),
              w(4, "2024-03-02 03:00:00", "Cafe ", "-100", "WEP", 2)]]
    landing, root = str(tmp_path / "landing"), str(tmp_path / "layers")
    for i, rows in enumerate(drops):
        spark.createDataFrame(rows, WIFI_RAW_SCHEMA).write.mode("overwrite").parquet(f"{landing}/drop={i}")
        gold = jobs.refresh_wifi_layers(spark, landing, root)
    got = {r.connection_id: (r.ssid, r.ssid_connection_count, r.is_wep) for r in gold.collect()}
    assert got == {1: ("Cafe", 1, 0), 4: ("Cafe ", 1, 1)}


def test_enrichment_without_lookup_tables(spark, sf_small):
    from riskflow.operators.spatial import geo_enrich
    from riskflow.plans.common import clean_locations

    out = geo_enrich(clean_locations(spark, sf_small)).limit(5).collect()
    assert all(r.country_code == "UNKNOWN" and r.in_restricted_zone is False and
               r.geographic_risk_score == 0.0 for r in out)


def test_location_refresh_equals_batch_gold(spark, sf_odd):
    from riskflow.operators.movement import location_gold
    from riskflow.plans.common import clean_locations

    run_time = ("ingestion_timestamp", "processing_timestamp")
    got = jobs.location_layer_refresh(spark, sf_odd).drop(*run_time)
    want = location_gold(clean_locations(spark, sf_odd)).drop(*run_time)
    rounded = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in want.dtypes]
    assert got.count() == want.count()
    assert got.select(rounded).exceptAll(want.select(rounded)).count() == 0


def test_refresh_enriches_silver_in_one_pass(spark, tmp_path, monkeypatch):
    plans = {}

    def overwrite(df, path):
        plans[path.rsplit("/", 1)[-1]] = df._jdf.queryExecution().executedPlan().toString()
        return overwrite_table(df, path)

    monkeypatch.setattr(jobs, "overwrite_table", overwrite)
    # Lookup tables and records made up for the test.
    zones = spark.createDataFrame([(10.0, 20.0, 5.0, True)], "center_lat double, center_lon double, radius_km double, restricted boolean")
    places = spark.createDataFrame([(1, "AA", "Town", 10.0, 20.1)], "place_id long, country_code string, city string, lat double, lon double")
    pois = spark.createDataFrame([(1, "office", 10.0, 20.0)], "poi_id long, kind string, lat double, lon double")
    landing, root = str(tmp_path / "landing"), str(tmp_path / "layers")
    for i, rows in enumerate([[loc_row(1, "a", "2024-03-01 01:00:00", "10.0", "20.0", 0)],
                              [loc_row(1, "a", "2024-03-01 01:00:00", "50.0", "20.0", 1), loc_row(2, "a", "2024-03-01 02:00:00", "50.0", "20.0", 1)]]):
        spark.createDataFrame(rows, LOCATION_RAW_SCHEMA).write.parquet(f"{landing}/drop={i}")
        jobs.refresh_location_layers(spark, landing, root, zones, places, pois)
    found = {(r.event_id, r.in_restricted_zone, r.city) for r in spark.read.parquet(f"{root}/geo_enriched").collect()}
    assert found == {(1, True, "Town"), (2, False, "UNKNOWN")}
    assert plans["geo_enriched"].count("FileScan parquet [event_id") == 1


def test_wifi_stream_quality_equals_report(spark, sf_odd):
    from riskflow.plans.wifi import wifi_quality_report

    assert sorted(jobs.wifi_stream_quality(spark, sf_odd).collect()) == sorted(wifi_quality_report(spark, sf_odd).collect())


def test_first_copies_leave_in_the_order_of_their_files():
    rows = pa.RecordBatch.from_pydict({"id": [1, 2, 3, 1], "file": ["b", "a", "b", "a"], "at": [5, 9, 4, 6]})
    reduce = silver._first_of_batch(["id"], ["at", "file"], ["file", "at"])
    assert [r for batch in reduce(iter([rows])) for r in batch.to_pylist()] == [
        {"id": 2, "file": "a", "at": 9}, {"id": 3, "file": "b", "at": 4}, {"id": 1, "file": "b", "at": 5}]
