"""Allow or block urls by rules, and the rest by the words in their names.

Host names run words together. A unigram model of words, counted over the pages' own
text, splits each name into its most likely words. A multinomial naive Bayes model
over the words of host and path then judges every url that no rule decides.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cairn.llm.linking import stored

LONGEST_WORD = 24
BUCKETS = 1 << 16
FLUSH_WORDS = 500_000
UNWANTED = ("adult", "betting", "casino", "escort", "gambling", "malware", "phishing", "porn", "sex", "spam", "viagra", "xxx")
_MARKUP = re.compile(r"(?is)<script\b.*?</script>|<style\b.*?</style>|<[^>]*>")
_WORD = re.compile(r"[^\W\d_]+")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def match_rules(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (allow or block, rule) that fits, as a struct (rule, verdict), or null.

    A rule names a host and the start of a path; it fits the host and its subdomains.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def word_counts(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """How often each word of up to ``LONGEST_WORD`` letters occurs in the text of all pages: (word, n)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])
        for batch in batches:
            for html in batch.column(0):
                seen.update(w for w in _WORD.findall(_MARKUP.sub(" ", html.as_py() or "").lower()) if len(w) <= LONGEST_WORD)
                if len(seen) > FLUSH_WORDS:
                    yield flush()
                    seen.clear()
        yield flush()

    return pages.select(F.col(html_column).cast("string")).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most likely words of a name under a unigram model (Viterbi).

    An unknown string costs more with every letter, so it stays whole only when known
    words do not explain it. Ties go to the longer last word.
    """
    best, back = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            n = counts.get(name[start:end])
            score = math.log(n / total) if n else math.log(10 / total) - (end - start) * math.log(10)
            options.append((best[start] + score, -start))
        score, start = max(options)
        best.append(score)
        back.append(-start)
    words, end = [], len(name)
    while end:
        words.append(name[back[end]:end])
        end = back[end]
    return words[::-1]


def host_words(hosts: DataFrame, words: DataFrame) -> DataFrame:
    """The words of every distinct host: (host, host_words). ``words`` is (word, n)."""
    names = hosts.select("host", F.explode(F.split(F.regexp_replace("host", r"^www\.|\.[^.]*$", ""), r"[^\p{L}]+")).alias("name")).where("name != ''")
    names = stored(names.distinct(), "host-names")
    total = int(words.agg(F.sum("n")).first()[0] or 1)
    sizes = F.sequence(F.lit(1), F.least(F.length("name"), F.lit(LONGEST_WORD)))
    pieces = (names.select("name").distinct().select("name", F.explode(sizes).alias("size"))
              .select("name", "size", F.explode(F.sequence(F.lit(1), F.length("name") - F.col("size") + 1)).alias("start"))
              .select("name", F.expr("substring(name, start, size)").alias("word")).distinct())
    known = pieces.join(words, "word").groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("known"))

    @F.pandas_udf("array<string>")
    def split(name: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([split_name(n, {k["word"]: k["n"] for k in (ks if ks is not None else [])}, total) for n, ks in zip(name, known)])

    words_of = names.select("name").distinct().join(known, "name", "left").select("name", split("name", "known").alias("words"))
    return names.join(words_of, "name").groupBy("host").agg(F.array_sort(F.flatten(F.collect_list("words"))).alias("host_words"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], unwanted: Sequence[str] = UNWANTED,
               id_column: str = "page_id") -> DataFrame:
    """Verdict on every url: (id, host, path, rule, verdict, score).

    ``pages`` has the id, url and html; ``rules`` are (allow or block, rule). Where no rule fits, ``rule`` is
    null and the naive Bayes ``score`` (probability of an unwanted page) decides at 0.5.
    The model learns from all urls: those whose host holds one of the ``unwanted`` words are its
    examples of the class to block, and the list itself counts as one more. Words are hashed into a fixed number of buckets.
    A url without words is judged by the shares of the classes alone.
    """
    host, path = url_parts(F.col("url").cast("string"))
    urls = stored(pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path")), "urls")
    words = host_words(urls.select("host").distinct(), stored(word_counts(pages), "word-counts"))
    named = urls.join(words, "host", "left").select(
        "id", "host", "path", F.coalesce("host_words", F.array().cast("array<string>")).alias("names"))
    bucket = lambda word: F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")
    tokens = F.concat("names", F.filter(F.split(F.lower("path"), r"[^\p{L}]+"), lambda word: word != ""))
    named = stored(named.select("id", "host", "path", F.transform(tokens, bucket).alias("words"),
                                F.arrays_overlap("names", F.array(*map(F.lit, unwanted))).alias("bad")), "url-words")
    seen = np.zeros((2, BUCKETS))
    for r in named.select("bad", F.explode("words").alias("word")).groupBy("bad", "word").count().toPandas().itertuples():
        seen[int(r.bad), r.word] += r.count
    listed = pages.sparkSession.range(1).select(F.array(*(bucket(F.lit(w)) for w in unwanted))).first()[0]
    np.add.at(seen[1], listed, 1)
    sizes = {r.bad: r["count"] for r in named.groupBy("bad").count().collect()}
    prior = math.log((sizes.get(True, 0) + 1) / (sizes.get(False, 0) + 1))
    # Each class gets one word more in all, shared out over the words that occur, so a rare class keeps its own words.
    known = seen.sum(axis=0) > 0
    seen[:, known] += 1 / known.sum()
    ratio = np.zeros(BUCKETS)
    ratio[known] = np.log(seen[1, known] / seen[1].sum()) - np.log(seen[0, known] / seen[0].sum())

    @F.pandas_udf("double")
    def score(words: pd.Series) -> pd.Series:
        return pd.Series([1 / (1 + math.exp(-max(-500.0, min(500.0, prior + float(ratio[w].sum()))))) if len(w) else
                          1 / (1 + math.exp(-prior)) for w in words])

    judged = named.select("id", "host", "path", match_rules(F.col("host"), F.col("path"), rules).alias("fit"), score("words").alias("score"))
    return judged.select(F.col("id").alias(id_column), "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", F.when(F.col("score") >= 0.5, "block").otherwise("allow")).alias("verdict"), "score")


RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), RULES)
