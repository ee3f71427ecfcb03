import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from riskflow.llm.fill_in_middle import SkipList, fill_in_middle, restored, unit_widths


def expected(doc_id, text):
    """The example by plain slicing of code points."""
    text = text or ""
    h = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_slicing_and_restores(spark, texts, odd_documents):
    more = [t for t in ("<P>", "a<", "<<S", "<<<P", "S><P", "x<M>", "🙂́e", "<S") for _ in range(30)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts + more)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(3)
    got = {r.doc_id: r for r in fill_in_middle(docs).withColumn("back", restored()).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        assert tuple(got[doc_id])[1:6] == expected(doc_id, text)
        assert got[doc_id].back == (text or "")
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}
    assert fill_in_middle(odd_documents).count() == odd_documents.count()


def test_repeated_rows_missing_ids_and_no_rows(spark, no_documents):
    docs = spark.createDataFrame([(None, "some text here"), (7, "twice"), (7, "twice")], "doc_id long, text string")
    got = fill_in_middle(docs).withColumn("back", restored()).orderBy("doc_id").collect()
    assert got[1] == got[2] and [r.back for r in got] == ["some text here", "twice", "twice"]
    assert fill_in_middle(no_documents).count() == 0


def test_cuts_never_split_a_unit(spark):
    text = "several words, to be kept whole " * 20
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    ends = {0} | {m.end() for m in re.finditer(r"\w+|.", text)}
    for r in fill_in_middle(docs, unit=r"\w+").where("form <> 'plain'").collect():
        assert {r.prefix_chars, r.prefix_chars + r.middle_chars} <= ends
        assert r.n == len(re.findall(r"\w+|.", text))


def test_skip_list_offsets():
    rng = np.random.default_rng(1)
    for size in (1, 2, 9, 100, 5000):
        widths = rng.integers(1, 9, size)
        units = SkipList(widths)
        assert [units.offset(i) for i in range(size + 1)] == [0, *np.cumsum(widths).tolist()]
    assert len(unit_widths("ab  c", r"\w+")) == 4
