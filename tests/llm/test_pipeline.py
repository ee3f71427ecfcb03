from pyspark.sql import functions as F

import corpus_pipeline
from riskflow.llm import jobs


def test_stages_keep_columns_and_clean_documents(spark, sf_small, odd_documents):
    documents = jobs.table(spark, sf_small, "documents")
    docs, before = documents, documents.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.common.stored(stage(spark, docs, sf_small), "stage")
        assert docs.columns == documents.columns, name
        assert 0.5 * before < docs.count() <= before
    packed = corpus_pipeline.pack(spark, docs, sf_small)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, odd_documents, sf_small).collect()
        stage(spark, documents.limit(0), sf_small).collect()
        stage(spark, documents.union(documents), sf_small).collect()


def test_repeated_rows_keep_their_text_once(spark, sf_small):
    documents = jobs.table(spark, sf_small, "documents")
    without_ids = documents.withColumn("doc_id", F.lit(None).cast("long"))

    def cleaned(docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.common.stored(stage(spark, docs, sf_small), "stage")
        return sorted((r.doc_id, r.text) for r in docs.collect())

    once = cleaned(documents)
    assert sum(len(text) for _, text in once) > 0
    assert cleaned(documents.union(documents)) == once
    assert len(corpus_pipeline.drop_near_duplicates(spark, without_ids, sf_small).collect()) == len(
        corpus_pipeline.drop_near_duplicates(spark, documents, sf_small).collect())


def test_documents_with_one_id_are_judged_apart(spark, sf_small):
    item = jobs.table(spark, sf_small, "benchmark").orderBy(F.length("text").desc()).first().text
    for doc_id in (5, None):
        docs = spark.createDataFrame([(doc_id, item), (doc_id, "a text of its own")], "doc_id long, text string")
        kept = corpus_pipeline.drop_contaminated(spark, docs, sf_small).collect()
        assert [(r.doc_id, r.text) for r in kept] == [(doc_id, "a text of its own")]


def test_repeated_passages_of_over_fifty_words_go(spark, sf_small):
    """Short words: 51 of them are far under 400 bytes.  The texts are made up."""
    passage, fewer = " ".join(f"word{i}" for i in range(51)), " ".join(f"less{i}" for i in range(50))
    docs = spark.createDataFrame([(i, f"own{i} {passage} {i}end", f"g{i}") for i in range(3)]
                                 + [(i, f"own{i} {fewer} {i}end", None) for i in (7, 8)], "doc_id long, text string, given_id string")
    got = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, sf_small).collect()}
    assert [got[i].text for i in range(3)] == [f"own{i}{i}end" for i in range(3)]
    assert [got[i].text for i in (7, 8)] == [f"own{i} {fewer} {i}end" for i in (7, 8)]
    assert [got[i].given_id for i in (0, 1, 2, 7)] == ["g0", "g1", "g2", None]
