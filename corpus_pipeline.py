"""From raw documents to packed training sequences, in five stages.

Every stage works on all that the one before it kept, stored as Parquet in
between, so a lost executor never sends the pipeline back to its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm import (common, decontaminate, jobs, near_duplicates, packing, quality_classifier,
                          repeated_passages)


#: Repeated passages of this many words go.  Even in short words they are longer than the window.
PASSAGE_WORDS = 51
PASSAGE = repeated_passages.Window(size=248, core=152)


def spare_name(docs: DataFrame) -> str:
    """A column name that ``docs`` does not have."""
    name = "given_id"
    while name in docs.columns:
        name += "_"
    return name


def with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a distinct doc_id for every row, in the order of the given ones, which move to a spare column.

    Only tables with repeated or missing doc_ids are numbered and stored anew.
    """
    rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    docs = docs.withColumn(spare_name(docs), F.col("doc_id"))
    if rows == ids:
        return docs
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return common.stored(ordered.withColumn("doc_id", F.monotonically_increasing_id()), "own-ids")


def with_given_ids(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows of :func:`with_own_ids`."""
    return rows.withColumn("doc_id", F.col(spare_name(docs))).select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, taught by the labels in ``folder``, does not reject."""
    model = quality_classifier.train_quality(docs, jobs.table(spark, folder, "labels").where(jobs.in_training()))
    rows = with_own_ids(docs)
    rejected = quality_classifier.score_quality(rows, model).where("predicted = 0").select("doc_id")
    return with_given_ids(rows.join(common.stored(rejected, "rejected"), "doc_id", "left_anti"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row, the one with the smallest doc_id, of each near-duplicate group; repeated rows are duplicates too."""
    rows = with_own_ids(docs)
    groups = near_duplicates.near_duplicate_groups(rows)
    copies = common.stored(groups.where("doc_id <> component_id").select("doc_id"), "copies")
    return with_given_ids(rows.join(copies, "doc_id", "left_anti"), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages of over 50 words that occur elsewhere too."""
    cut = repeated_passages.remove_repeats(with_own_ids(docs), window=PASSAGE, min_words=PASSAGE_WORDS)
    return with_given_ids(cut, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark in ``folder``."""
    rows = with_own_ids(docs)
    found = decontaminate.find_contamination(rows, jobs.table(spark, folder, "benchmark"))
    hit = common.stored(found.where(F.size("spans") > 0).select("doc_id"), "contaminated")
    return with_given_ids(rows.join(hit, "doc_id", "left_anti"), docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents, in pieces that fill training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file(jobs.BYTE_TOKENIZER))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder; returns the packed pieces."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = common.stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
