import random

import numpy as np

from riskflow.llm import quality_classifier as quality

from .conftest import frame, words


def test_held_out_accuracy(spark, sf_small):
    rng = random.Random(2)
    good = [words(rng, 80) + "." for _ in range(300)]
    poor = [" ".join(w + "$$$" for w in words(rng, 80).split()) for _ in range(60)]  # made-up junk
    docs = frame(spark, good + poor)
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 360, 2)] + [(0, 1), (9999, 0), (1, None)],
                                   "doc_id long, quality int")
    model = quality.train_quality(docs, labels)
    got = quality.score_quality(docs, model).collect()
    assert np.mean([r.predicted == int(r.doc_id < 300) for r in got if r.doc_id % 2]) > 0.98
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in got)


def test_odd_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    model = quality.train_quality(odd_documents, labels)
    assert quality.score_quality(odd_documents, model).where("score between 0 and 1").count() == odd_documents.count()
    assert quality.score_quality(no_documents, model).count() == 0
    none = quality.train_quality(odd_documents, labels.limit(0))
    assert {r.score for r in quality.score_quality(odd_documents, none).collect()} == {0.5}


def test_every_labelled_document_counts(spark):
    """The groups of a large table each see other junk (made up), and the averaged model knows all of it."""
    rng = random.Random(3)
    texts = [words(rng, 60) for _ in range(300)]
    texts += [" ".join(w + mark for w in words(rng, 60).split()) for mark in ("$$$", "###", "@@@", "%%%") for _ in range(25)]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(400)], "doc_id long, quality int")
    model = quality.train_quality(docs, labels, group_rows=100)
    got = quality.score_quality(docs, model).collect()
    assert sum(r.predicted == 0 for r in got) == 100  # the threshold lies at the share of poor documents
    assert np.mean([r.predicted == int(r.doc_id < 300) for r in got]) > 0.98


def test_texts_do_not_meet_the_labels_to_be_scored(spark, odd_documents, monkeypatch):
    seen, store = [], quality.stored
    monkeypatch.setattr(quality, "stored", lambda rows, job: seen.append(rows) or store(rows, job))
    quality.train_quality(odd_documents, spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int"))
    plan = seen[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("MapInPandas")  # the join takes what the scoring returns
