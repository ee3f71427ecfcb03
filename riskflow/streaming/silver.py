"""Streaming silver: validate and deduplicate events as files arrive.

Rows are typed and checked against the drop rules first, so only valid
copies compete.  Within a micro-batch the copies of a key meet in one task,
which keeps the earliest arrival by the same order as the batch job.  Streaming
``dropDuplicates`` then lets a key through the first time it comes, so a copy
from an earlier micro-batch always wins.  Its state holds keys only, whatever
the width of a row.  There is no watermark: late rows are never dropped, and
the state lives in the checkpoint (RocksDB when configured), so a restart
neither loses nor repeats a key.

Per-rule quality counts are a running global aggregate of the same stream;
each micro-batch overwrites the published totals, and the checkpoint keeps
them across restarts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.operators import quality
from riskflow.session import ship_package
from riskflow.sources.tables import COMPRESSION


def _first_of_batch(keys: list[str], by: list[str], near: list[str]):
    """Keeps the first row by ``by`` of every key, among all rows that a task gets.

    The rows come out in the order of ``near``: neighbours from one landed
    file have much in common, so they compress better on their way and in the table.
    """
    def first(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in (*keys, *by)])  # nulls last, after NaN
        same = None
        for c in keys:
            column = rows[c].combine_chunks()
            equal = pc.equal(column[1:], column[:-1])
            same = equal if same is None else pc.and_(same, equal)
        return rows.filter(pa.concat_arrays([pa.array([True]), pc.invert(same)]))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            if len(held) == 16:  # so that many copies of a key never pile up
                held = [first(pa.concat_tables(held))]
        if held and (rows := pa.concat_tables(held)).num_rows:
            yield from first(rows).sort_by([(c, "ascending") for c in near]).to_batches()

    return reduce


def first_valid_copies(valid: DataFrame, keys: Sequence[str],
                       order: Sequence[str] = ("arrival_ts", "source_file")) -> DataFrame:
    """Stateful dedup of a stream of valid rows, with keys that are never null: the first copy per key, emitted once.

    Write the result with :func:`run_to_table`.
    """
    keys = list(keys)
    by = [*order, *quality.tie_break_columns(valid, keys, order)]
    ship_package(valid.sparkSession)
    return valid.repartition(*keys).mapInArrow(_first_of_batch(keys, by, list(order)[::-1]), valid.schema).dropDuplicates(keys)


def location_silver_stream(raw_stream: DataFrame) -> DataFrame:
    """Streaming location silver: typed, valid events, the first copy of each."""
    typed = quality.conform_location(raw_stream)
    if "ingestion_timestamp" not in typed.columns:
        typed = typed.withColumn("ingestion_timestamp", F.current_timestamp())
    valid = quality.drop_invalid(typed, quality.location_rules())
    firsts = first_valid_copies(valid, ["event_id", "user_id"])
    return firsts.withColumn("processing_timestamp", F.current_timestamp()).select(*quality.LOCATION_SILVER_COLUMNS)


def wifi_silver_stream(raw_stream: DataFrame) -> DataFrame:
    valid = quality.drop_invalid(quality.conform_wifi(raw_stream, keep_lineage=True), quality.wifi_rules())
    return first_valid_copies(valid, ["connection_id"]).select(*quality.WIFI_SILVER_COLUMNS)


def run_to_table(stream: DataFrame, path: str, checkpoint: str, mode: str = "update") -> None:
    """Append each micro-batch of a stream to a table, until input is exhausted.

    Each micro-batch goes to its own ``batch_id=N`` folder, written in
    overwrite mode, so a replayed micro-batch replaces its own output.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}", compression=COMPRESSION)

    query = (stream.writeStream.outputMode(mode).foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """All micro-batch folders of a table written by :func:`run_to_table`."""
    return spark.read.parquet(path).drop("batch_id")


def quality_counts_stream(typed_stream: DataFrame, rules: list[quality.Rule]) -> DataFrame:
    """Running pass counts per rule and the row count, as one aggregate row."""
    return typed_stream.agg(F.count(F.lit(1)).alias("_rows"),
                            *[F.count_if(r.passes()).alias(f"_p{i}") for i, r in enumerate(rules)])


def _report_rows(totals: DataFrame, rules: list[quality.Rule]) -> DataFrame:
    entries = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
                 F.col(f"_p{i}").cast("bigint").alias("passed"),
                 (F.col("_rows") - F.col(f"_p{i}")).cast("bigint").alias("failed"))
        for i, r in enumerate(rules)])
    return totals.select(F.inline(entries))


def run_quality_counts(typed_stream: DataFrame, rules: list[quality.Rule], table: str, checkpoint: str) -> None:
    """Publish the running per-rule totals after every micro-batch (overwrite)."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        _report_rows(batch, rules).write.mode("overwrite").parquet(table)

    query = (quality_counts_stream(typed_stream, rules).writeStream.outputMode("complete")
             .foreachBatch(publish).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
