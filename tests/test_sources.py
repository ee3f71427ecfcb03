"""Landed JSON records, lineage columns, layer publishing and previews."""

import json

from pyspark.sql import functions as F

from riskflow.sources.raw import LOCATION_RAW_SCHEMA
from riskflow.sources.tables import overwrite_table, preview, publish_layer
from riskflow.streaming.ingest import read_landed


def test_json_landing_with_lineage(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Records made up for the test; the second has a malformed number and no user.
    recs = [{"event_id": 1, "user_id": "u1", "timestamp": "2024-03-01T00:00:00Z", "latitude": "1.5",
             "longitude": "2.5", "arrival_ts": "2024-03-01T00:01:00Z"},
            {"event_id": 2, "timestamp": "2024-03-01 00:00:05", "latitude": "1,5"}]
    (landing / "part-0.json").write_text("\n".join(json.dumps(r) for r in recs))
    schema = LOCATION_RAW_SCHEMA
    batch = read_landed(spark, str(landing), schema.__class__([f for f in schema.fields if f.name != "source_file"]),
                        streaming=False)
    rows = {r.event_id: r for r in batch.collect()}
    assert rows[1].latitude == "1.5" and rows[2].latitude == "1,5" and rows[2].user_id is None
    assert rows[1].source_file.endswith("part-0.json") and rows[1].ingestion_timestamp is not None
    inferred = read_landed(spark, str(landing), None, streaming=False)
    assert "latitude" in inferred.columns


def test_publish_layer_and_preview(spark, tmp_path):
    df = spark.range(25).withColumn("v", F.col("id") * 2)
    n = publish_layer(df, str(tmp_path / "gold"), "test table", "gold")
    assert n == 25
    meta = spark.read.json(str(tmp_path / "gold") + "_layer.json").first()
    assert (meta.comment, meta.quality, meta.rows) == ("test table", "gold", 25)
    assert [r.id for r in preview(df, 3, [F.col("id").desc()]).collect()] == [24, 23, 22]


def test_stored_tables_are_compressed(spark, tmp_path):
    overwrite_table(spark.range(5), f"{tmp_path}/table")
    assert len(list((tmp_path / "table").glob("*.zstd.parquet"))) == len(list((tmp_path / "table").glob("*.parquet"))) > 0
