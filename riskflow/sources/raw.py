"""Declared schemas of the landed records and readers for a folder of tables.

Landed ("bronze") records keep every reading as text, exactly as devices sent
it.  The schemas are declared, never inferred, so a malformed file cannot
change column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

LOCATION_TEXT_FIELDS = ("user_id", "timestamp", "latitude", "longitude", "accuracy_meters",
                        "altitude_meters", "speed_mps", "bearing_degrees", "device_id",
                        "app_version", "source_file")
WIFI_TEXT_FIELDS = ("timestamp", "ssid", "bssid", "signal_strength", "security_type", "frequency",
                    "location_lat", "location_lon", "device_id", "source_file")

LOCATION_RAW_SCHEMA = StructType(
    [StructField("event_id", LongType())]
    + [StructField(name, StringType()) for name in LOCATION_TEXT_FIELDS]
    + [StructField("arrival_ts", TimestampType())])

WIFI_RAW_SCHEMA = StructType(
    [StructField("connection_id", LongType())]
    + [StructField(name, StringType()) for name in WIFI_TEXT_FIELDS]
    + [StructField("arrival_ts", TimestampType())])

RAW_SCHEMAS = {"location_raw": LOCATION_RAW_SCHEMA, "wifi_raw": WIFI_RAW_SCHEMA}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch scan of one Parquet table in ``folder``.

    Raw tables are read with their declared schema; others with the schema
    stored in the files.
    """
    reader = spark.read
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
