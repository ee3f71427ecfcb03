"""Bronze ingest: landed files -> append-only bronze table, exactly once.

Landed records are read as a file stream with the declared all-text schema
(no inference).  Each micro-batch is stamped with its ingestion time, laid
out by range on the clustering columns and written to a folder named after
the batch id.  A replayed batch (after a failure between write and commit)
overwrites its own folder, and the checkpoint remembers which files were
taken, so a restart appends only new files and never repeats a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions.parsing import utc_instant
from pyspark.sql.types import StructField, StructType, TimestampType

from riskflow.sources.raw import LOCATION_RAW_SCHEMA, WIFI_RAW_SCHEMA
from riskflow.sources.tables import COMPRESSION, clustered

LOCATION_BRONZE_CLUSTER = ("timestamp", "user_id")
WIFI_BRONZE_CLUSTER = ("timestamp",)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def landed_stream(spark: SparkSession, source: str, schema: StructType, max_files: int | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """File stream over ``source`` (a landing folder, or one landed file) with a declared schema.

    ``fmt`` is the landed file format ('parquet' or 'json').  A single file is
    streamed as its folder filtered to that file name.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(source)


def read_landed(spark: SparkSession, source: str, schema: StructType | None = None, streaming: bool = True,
                fmt: str = "json") -> DataFrame:
    """Landed device records as a stream or a batch.

    With ``schema=None`` a batch read infers the schema (useful to inspect a
    new feed); production reads pass the declared all-text schema.  Records
    without a ``source_file`` get the path of the file they came from, and
    every record gets its ``ingestion_timestamp``.
    """
    if streaming:
        if schema is None:
            raise ValueError("a file stream needs a declared schema")
        df = landed_stream(spark, source, schema, fmt=fmt)
    else:
        reader = spark.read.format(fmt)
        df = (reader.schema(schema) if schema is not None else reader).load(source)
    return add_lineage(df)


def add_lineage(df: DataFrame, now=None) -> DataFrame:
    """Adds ``ingestion_timestamp`` and, when missing, ``source_file`` from the file metadata."""
    out = df
    if "source_file" not in df.columns:
        out = out.withColumn("source_file", F.col("_metadata.file_path"))
    ts = F.current_timestamp() if now is None else utc_instant(now)
    return out.withColumn("ingestion_timestamp", ts)


def bronze_schema(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField("ingestion_timestamp", TimestampType())])


def bronze_table(spark: SparkSession, bronze: str, schema: StructType) -> DataFrame:
    """Batch read of a bronze table written by :func:`ingest` (all batch folders)."""
    full = bronze_schema(schema)
    return (spark.read.option("recursiveFileLookup", "true").schema(full).parquet(bronze)
            .select(*full.fieldNames()))


def bronze_stream(spark: SparkSession, bronze: str, schema: StructType) -> DataFrame:
    """File stream over a bronze table (new batch folders as they are committed)."""
    return (spark.readStream.schema(bronze_schema(schema)).option("recursiveFileLookup", "true")
            .parquet(bronze))


def ingest(spark: SparkSession, source: str, schema: StructType, bronze: str, checkpoint: str,
           cluster_by: Sequence[str], max_files: int | None = None, fmt: str = "parquet") -> None:
    """Run the ingest until the landed files are exhausted, then stop."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("ingestion_timestamp", F.current_timestamp())
        clustered(stamped, list(cluster_by)).write.mode("overwrite").parquet(f"{bronze}/batch_id={batch_id}", compression=COMPRESSION)

    query = (landed_stream(spark, source, schema, max_files, fmt).writeStream
             .foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_locations(spark: SparkSession, source: str, bronze: str, checkpoint: str, **kw) -> None:
    ingest(spark, source, LOCATION_RAW_SCHEMA, bronze, checkpoint, LOCATION_BRONZE_CLUSTER, **kw)


def ingest_connections(spark: SparkSession, source: str, bronze: str, checkpoint: str, **kw) -> None:
    ingest(spark, source, WIFI_RAW_SCHEMA, bronze, checkpoint, WIFI_BRONZE_CLUSTER, **kw)
