"""Publishing of the bronze, silver and gold tables of both domains."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.operators import movement, spatial, wifi
from riskflow.plans.common import clean_connections, clean_locations
from riskflow.session import new_run_dir
from riskflow.sources.raw import read_table
from riskflow.sources.tables import layer_entry, publish_layer
from riskflow.streaming.jobs import location_bronze_ingest, wifi_bronze_ingest

#: Comment of each published table; the last part of the name tells its layer.
COMMENTS = {
    "wifi_connections_bronze": "Raw WiFi connection data from source systems",
    "wifi_connections_silver": "Cleaned and validated WiFi connection data",
    "wifi_features_gold": "Feature-engineered WiFi data ready for ML",
    "location_events_bronze": "Raw location event data from source systems",
    "location_events_silver": "Cleaned and validated location event data",
    "location_features_gold": "Feature-engineered location data ready for ML",
    "location_geo_enriched": "Location data enriched with geographic context",
}


def publish_layer_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish all layer tables with comment and quality tag; returns their list with row counts."""
    root = new_run_dir(spark, "layers")

    def publish(name: str, rows: DataFrame) -> DataFrame:
        layer = name.rsplit("_", 1)[-1]
        publish_layer(rows, f"{root}/{name}", COMMENTS[name], "gold" if layer == "enriched" else layer)
        return spark.read.parquet(f"{root}/{name}")

    publish("wifi_connections_bronze", wifi_bronze_ingest(spark, folder))
    connections = publish("wifi_connections_silver", clean_connections(spark, folder))
    publish("wifi_features_gold", wifi.wifi_gold(connections))
    publish("location_events_bronze", location_bronze_ingest(spark, folder))
    events = publish("location_events_silver", clean_locations(spark, folder))
    publish("location_features_gold", movement.location_gold(events, is_stored=True))
    zones, places, pois = (read_table(spark, folder, t) for t in ("geofences", "places", "pois"))
    publish("location_geo_enriched", spatial.geo_enrich(events, zones, places, pois))
    listed = [layer_entry(spark, f"{root}/{name}").select(F.lit(name).alias("table_name"), "quality", "comment", "rows")
              for name in COMMENTS]
    return reduce(DataFrame.unionByName, listed)
