"""Small made-up corpora for the tests of the corpus operators."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join("w" + format(rng.randrange(vocabulary) * 2654435761 % 99991, "x") for _ in range(n))


def frame(spark, texts, **extra):
    """A documents table; ``extra`` adds constant columns."""
    rows = [(i, t, "en", "src", None if t is None else len(t)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    from pyspark.sql import functions as F
    return df.withColumns({k: F.lit(v) for k, v in extra.items()}) if extra else df


@pytest.fixture(scope="session")
def texts():
    """Copies, near copies, shared passages, odd white space, empty, null and very long texts (all made up)."""
    rng = random.Random(3)
    base = [words(rng, rng.randrange(20, 300)) for _ in range(25)]
    passage = words(rng, 90)
    out = list(base)
    out += [base[0], base[0], base[1].replace(" ", "  ", 3), base[2] + " tail", base[3][:-40]]
    out += [words(rng, 30) + " " + passage + " " + words(rng, 25) for _ in range(5)]
    out += [passage, passage[:420] + "x", "ab" * 600, "äöü ß " * 150, "a", "", None, " \n\t ", "one two", "One\ttwo",
            "x   y \n\n z  ", "\u00a0nbsp\u2003wide \x1f sep", "🙂 ok 🙂", words(rng, 30_000, 5000)]
    return out


@pytest.fixture(scope="session")
def odd_documents(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    return frame(spark, texts, key=1, spans="s", part="p", start="x", ids="i", quality="q", n="n")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers():
    import os
    return os.environ["TOKENIZER_DIR"]
