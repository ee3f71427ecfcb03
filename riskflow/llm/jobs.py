"""Corpus jobs over a folder of Parquet tables: documents, labels, benchmark and pages.

Each job takes the session and the folder and returns one row per document or
page.  Tokenizer files are looked up in ``tokenizers``, by default the folder
named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm import (decontaminate, fill_in_middle, main_text, near_duplicates, packing, phrases,
                          quality_classifier, quality_rules, repeated_passages, token_counts, token_ids, url_filter,
                          wavelet_store, web_archive)
from riskflow.session import new_run_dir
from riskflow.sources.raw import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

#: Sites to allow and to block, by host and path prefix; the longest fitting rule decides.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def in_training(doc_id: str = "doc_id"):
    """True for the two thirds of documents whose labels may be learned."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 != 1


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether the rules keep it."""
    judged = quality_rules.judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def token_count_per_document(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number of unigram tokens of every document."""
    return token_counts.count_tokens(table(spark, folder, "documents"),
                                     token_counts.read_pieces(tokenizer_file(PIECE_MODEL, tokenizers)))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of benchmark items, and which items occur."""
    return decontaminate.contamination_digest(decontaminate.find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality score of every document; held-out documents took no part in the training."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality_classifier.train_quality(documents, labels.where(in_training()))
    return quality_classifier.score_quality(documents, model).select(
        "doc_id", (~in_training()).alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that repeated passages take up, and a digest of what stays."""
    return repeated_passages.removal_digest(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def byte_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number of tokens of every document under the byte-level tokenizer that the packed and stored ids use."""
    return token_ids.count_token_ids(table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER, tokenizers))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER, tokenizers))
    return packing.piece_digest(pieces)


def stored_token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document, written to wavelet-matrix shards and summed up from them."""
    path = new_run_dir(spark, "token-store")
    wavelet_store.write_token_store(table(spark, folder, "documents"), path, tokenizer_file(BYTE_TOKENIZER, tokenizers))
    return wavelet_store.read_token_store(spark, path)


def middle_filling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was cut for fill-in-the-middle training, with digests of the example and the text rebuilt from it."""
    examples = fill_in_middle.fill_in_middle(table(spark, folder, "documents"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return phrases.mine_phrases(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as found in the web archives that this job writes."""
    path = new_run_dir(spark, "web-archives")
    web_archive.write_archives(table(spark, folder, "pages"), path)
    return web_archive.read_archives(spark, path, payloads=False)
