"""URL filter: explicit host and path rules first, then a naive Bayes verdict on words of the URL.

Host names often run words together.  A unigram model of the pages' own words
splits them again (Viterbi over the words found inside each name), and
multinomial naive Bayes, taught by the URLs that the rules decide, judges all
other URLs by the words of their host and path.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.common import map_frames, stored

#: Words are hashed to this many cells, which bounds the size of the model.
CELLS = 1 << 16
#: Names of more letters are no part of a valid host name and stay whole.
LONGEST_NAME = 63


def split_url(url: str = "url") -> tuple:
    """Host (A-Z lower-cased) and path columns; both empty without '://'."""
    rest = F.when(F.col(url).contains("://"), F.expr(f"substring({url}, locate('://', {url}) + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def rule_columns(rules: list[tuple[str, str]]) -> tuple:
    """(rule, verdict) of the longest of ``rules`` that fits the columns host and path; null where none fits."""
    name = verdict = F.lit(None).cast("string")
    for action, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path)
        name = F.when(fits, F.lit(rule)).otherwise(name)
        verdict = F.when(fits, F.lit(action)).otherwise(verdict)
    return name, verdict


def word_counts(texts: DataFrame, column: str) -> DataFrame:
    """word and count of every lower-case word of a column, markup left out."""
    plain = F.regexp_replace(F.lower(column), r"<[^>]*>", " ")
    return texts.select(F.explode(F.split(plain, r"[^\p{L}]+")).alias("word")).where("word <> ''").groupBy("word").count()


def split_name(name: str, known: dict[str, int], total: int) -> list[str]:
    """Most probable split of a run of letters into ``known`` words with their counts; unknown words pay by length."""
    best, back = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(end):
            count = known.get(name[start:end])
            cost = math.log(total / count) if count else math.log(total) + 2.3 * (end - start)
            options.append((best[start] + cost, start))
        cost, start = min(options)
        best.append(cost)
        back.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[back[end]:end])
        end = back[end]
    return words[::-1]


def split_hosts(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """host and the words of all its labels but the last.

    Each distinct name meets, in a join, the counts of just those words that
    it contains, so no task needs the whole vocabulary.
    """
    own = F.regexp_extract_all(F.regexp_replace("host", r"(^|\.)[^.]*\z", ""), F.lit(r"(\p{L}+|\p{N}+)"), F.lit(1))
    named = stored(hosts.select("host", F.explode(own).alias("name")), "host-names")
    names = named.select("name").distinct()
    total = (counts.agg(F.sum("count")).first()[0] or 0) + 1
    starts = names.where(F.length("name") <= LONGEST_NAME).withColumn("at", F.explode(F.sequence(F.lit(1), F.length("name"))))
    parts = starts.withColumn("size", F.explode(F.sequence(F.lit(1), F.length("name") - F.col("at") + 1)))
    inside = parts.select("name", F.substring("name", F.col("at"), F.col("size")).alias("word")).distinct()
    known = inside.join(counts, "word").groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("word", "count"))).alias("known"))

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words = [[name] if len(name) > LONGEST_NAME else split_name(name, dict(known or ()), total)
                     for name, known in zip(frame["name"], frame["known"])]
            yield pd.DataFrame({"name": frame["name"], "words": words})

    words = map_frames(names.join(known, "name", "left"), split, "name string, words array<string>")
    return named.join(words, "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("words"))


def url_words(host_words: list[str], path: str) -> list[str]:
    """Words of the host and of the path; the two kinds stay apart."""
    return ["h:" + w for w in host_words] + ["p:" + w for w in re.findall(r"[^\W\d_]+|\d+", path.lower())]


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """page_id, host, path, fitting rule and verdict (allow or block) of every page.

    ``rules`` are (action, 'host/path prefix') pairs; a rule fits its host and
    all subdomains.  Null URLs, and those without '://', have an empty host
    and path.  Without any decided URL, or on a tie, the verdict is allow.
    """
    spark = pages.sparkSession
    host, path = split_url()
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = rule_columns(rules)
    judged = parts.select("*", rule.alias("rule"), verdict.alias("decided"))
    counts = stored(word_counts(pages, "html"), "word-counts")
    split = stored(split_hosts(parts.select("host").distinct(), counts), "split-hosts")

    def cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [[xxhash.xxh64_intdigest(w) % CELLS for w in url_words([] if own is None else list(own), path)]
                     for own, path in zip(frame["words"], frame["path"])]
            yield frame.drop(columns="words").assign(cells=found)

    schema = "page_id long, host string, path string, rule string, decided string, cells array<int>"
    judged = judged.withColumn("page_id", F.col("page_id").cast("long"))
    rows = map_frames(judged.join(split, "host", "left").select(*judged.columns, "words"), cells, schema)
    seen = (rows.where("decided is not null").select("decided", F.explode("cells").alias("cell"))
            .groupBy("decided", "cell").count().collect())
    urls = {r["decided"]: r["count"] for r in judged.where("decided is not null").groupBy("decided").count().collect()}
    table = {a: np.ones(CELLS) for a in ("allow", "block")}
    for r in seen:
        table[r["decided"]][r["cell"]] += r["count"]
    odds = np.log(table["allow"] / table["allow"].sum()) - np.log(table["block"] / table["block"].sum())
    prior = math.log((urls.get("allow", 0) + 1) / (urls.get("block", 0) + 1))
    model = spark.sparkContext.broadcast(odds)

    def classify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            scores = [prior + float(model.value[np.asarray(c, int)].sum()) for c in frame["cells"]]
            learned = pd.Series(np.where(np.array(scores) >= 0, "allow", "block"), index=frame.index, dtype=object)
            yield frame[["page_id", "host", "path", "rule"]].assign(verdict=frame["decided"].fillna(learned))

    return map_frames(rows, classify, "page_id long, host string, path string, rule string, verdict string")
