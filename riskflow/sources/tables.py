"""Writers for the layered tables: append, overwrite, clustered layout.

Tables are Parquet folders or, given by name, tables of the session's catalog.
Appends never rewrite earlier files; overwrites replace a whole table.  Counting happens through an ``Observation`` during the
write, so a table is never scanned twice to report its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskflow.session import new_run_dir


#: Compression of Parquet folders: smaller than the default for little more time.
COMPRESSION = "zstd"


def is_path(table: str) -> bool:
    """True for a folder, false for the name of a catalog table such as ``scores`` or ``risk.scores``."""
    return "/" in table


def open_table(spark: SparkSession, table: str) -> DataFrame:
    """A Parquet folder or a catalog table."""
    return spark.read.parquet(table) if is_path(table) else spark.table(table)


def _write(df: DataFrame, path: str, mode: str, partition_by=None) -> int:
    obs = Observation("rows_written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if is_path(path):
        writer.parquet(path, compression=COMPRESSION)
    else:
        writer.saveAsTable(path)
    return int(obs.get.get("rows", 0))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new table in the shared work folder and read again.

    Later steps all see the same rows, and lost executors never force the work
    before the table to be repeated.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str, partition_by=None) -> int:
    """Append rows to a table and return how many were written."""
    return _write(df, path, "append", partition_by)


def overwrite_table(df: DataFrame, path: str, partition_by=None) -> int:
    """Replace a table with ``df`` and return its row count."""
    return _write(df, path, "overwrite", partition_by)


def clustered(df: DataFrame, cols, partitions: int | None = None) -> DataFrame:
    """Range-partition and sort by ``cols`` so files cover narrow key ranges.

    Parquet min/max statistics then let range filters on these columns skip
    most files and row groups.
    """
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    return ranged.sortWithinPartitions(*cols)


def write_clustered(df: DataFrame, path: str, cols, mode: str = "append") -> int:
    return _write(clustered(df, cols), path, mode)


def table_exists(spark, path: str) -> bool:
    """True when ``path`` holds a Parquet table (checked through Hadoop's file system API)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(st.getPath().getName().endswith(".parquet") for st in fs.listStatus(hpath))


LAYERS = ("bronze", "silver", "gold")


def publish_layer(df: DataFrame, path: str, comment: str, quality: str, mode: str = "overwrite") -> int:
    """Store a batch result as a table of a layer, with its description.

    ``quality`` is the layer tag ('bronze', 'silver' or 'gold').  The comment
    and tag are written beside the data as ``_layer.json`` (one small file
    written through Spark), so readers and catalogs can pick them up.
    """
    if quality not in LAYERS:
        raise ValueError(f"quality must be one of {LAYERS}")
    rows = _write(df, path, mode)
    spark = df.sparkSession
    meta = spark.createDataFrame([(comment, quality, rows)], "comment string, quality string, rows long")
    meta.coalesce(1).write.mode("overwrite").json(f"{path}_layer.json")
    return rows


def layer_entry(spark, path: str) -> DataFrame:
    """One row about a published table: quality, comment and the rows it holds now."""
    meta = spark.read.schema("comment string, quality string").json(f"{path}_layer.json").first()
    return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(meta["quality"]).alias("quality"), F.lit(meta["comment"]).alias("comment"), "rows")


def preview(df: DataFrame, n: int = 10, order=None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` by ``order`` for a repeatable sample."""
    return (df.orderBy(*order) if order else df).limit(n)
