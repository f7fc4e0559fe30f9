"""Text operators as column expressions and joins (no per-row Python).

Three tokenizers are kept separate because results depend on them:

- :func:`word_tokens`     delete ASCII punctuation, lowercase, split on white
  space; tokens holding a digit fold to ``NOMBER`` (corpus word counts).
- :func:`clean_tokens`    lowercase, keep ASCII letters and white space only,
  split, drop stop words, map through a lemma lexicon (message cleaning).
- :func:`regex_tokens`    runs of a character class (term vectors, n-grams).

Whole texts are processed; nothing is truncated. Vocabulary-sized state (a
capped vocabulary, a lemma table) is the only thing shipped to executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters (Java's \p{Punct} without Unicode mode).
ASCII_PUNCT = r"\p{Punct}"
# Unicode letters and decimal digits.
LETTERS_DIGITS = r"[\p{L}\p{Nd}]+"
# One Unicode word character: letters, marks, decimal digits, underscore.
WORD_CHAR = r"[\p{L}\p{M}\p{Nd}_]"
# Two or more word characters, as a maximal run.
WORD2 = WORD_CHAR + r"{2,}"
WORD1 = WORD_CHAR + r"+"
NUMBER_TOKEN = "NOMBER"

# English stop words (the common NLTK list), in its usual order.
ENGLISH_STOPWORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "you're", "you've", "you'll", "you'd",
    "your", "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she", "she's", "her", "hers",
    "herself", "it", "it's", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "that'll", "these", "those", "am", "is", "are", "was", "were", "be", "been",
    "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if",
    "or", "because", "as", "until", "while", "of", "at", "by", "for", "with", "about", "against", "between",
    "into", "through", "during", "before", "after", "above", "below", "to", "from", "up", "down", "in", "out",
    "on", "off", "over", "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not",
    "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don", "don't",
    "should", "should've", "now", "d", "ll", "m", "o", "re", "ve", "y", "ain", "aren", "aren't", "couldn",
    "couldn't", "didn", "didn't", "doesn", "doesn't", "hadn", "hadn't", "hasn", "hasn't", "haven", "haven't",
    "isn", "isn't", "ma", "mightn", "mightn't", "mustn", "mustn't", "needn", "needn't", "shan", "shan't",
    "shouldn", "shouldn't", "wasn", "wasn't", "weren", "weren't", "won", "won't", "wouldn", "wouldn't",
]

# A small default noun lemma table (plural form -> singular); callers pass
# their own lexicon for full morphology.
DEFAULT_LEMMAS = {
    "messages": "message", "texts": "text", "calls": "call", "friends": "friend", "days": "day",
    "minutes": "minute", "prizes": "prize", "numbers": "number", "tones": "tone", "nights": "night",
    "phones": "phone", "words": "word", "weeks": "week", "hours": "hour", "years": "year", "things": "thing",
    "cars": "car", "girls": "girl", "guys": "guy", "pics": "pic", "mins": "min", "awards": "award",
    "offers": "offer", "rates": "rate", "claims": "claim", "wives": "wife", "men": "man", "women": "woman",
    "children": "child", "feet": "foot", "people": "person",
}


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text) -> Column:
    """Corpus word tokens: delete ASCII punctuation, lowercase, split on white
    space, drop empties; a token with an ASCII digit becomes ``NOMBER``."""
    stripped = F.lower(F.regexp_replace(_c(text), ASCII_PUNCT, ""))
    parts = F.filter(F.split(stripped, r"(?U)\s+"), lambda t: t != "")
    return F.transform(parts, lambda t: F.when(t.rlike("[0-9]"), F.lit(NUMBER_TOKEN)).otherwise(t))


def regex_tokens(text, pattern: str = WORD1, lowercase: bool = True) -> Column:
    """All non-overlapping matches of ``pattern`` in (lowercased) text, in order."""
    t = F.lower(_c(text)) if lowercase else _c(text)
    return F.regexp_extract_all(t, F.lit(pattern), 0)


def keep_letters(text) -> Column:
    """Lowercase and delete everything but ASCII letters and white space."""
    return F.regexp_replace(F.lower(_c(text)), r"(?U)[^a-z\s]", "")


def remove_stopwords(tokens: Column, words: Sequence[str]) -> Column:
    """Drops listed words, keeping order and repeats."""
    stop = F.lit(list(words)) if words else F.array().cast("array<string>")
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))


def lemmatize(tokens: Column, lexicon: dict[str, str]) -> Column:
    """Maps tokens through a ``form -> lemma`` table; unknown tokens stay."""
    if not lexicon:
        return tokens
    forms = F.lit(list(lexicon.keys()))
    lemmas = F.lit(list(lexicon.values()))
    table = F.map_from_arrays(forms, lemmas)
    return F.transform(tokens, lambda t: F.coalesce(F.try_element_at(table, t), t))


def clean_tokens(text, stopwords: Sequence[str] = ENGLISH_STOPWORDS,
                 lexicon: dict[str, str] | None = None) -> Column:
    """Lowercase, keep ASCII letters and white space, split, drop stop words, lemmatize."""
    parts = F.filter(F.split(keep_letters(text), r"(?U)\s+"), lambda t: t != "")
    parts = remove_stopwords(parts, stopwords)
    return lemmatize(parts, DEFAULT_LEMMAS if lexicon is None else lexicon)


def ngrams(tokens: Column, n: int) -> Column:
    """Contiguous n-grams of one document, tokens joined by one space."""
    if n == 1:
        return tokens
    size = F.size(tokens)

    def gram(_x, i):
        return F.array_join(F.slice(tokens, i + 1, n), " ")

    return F.when(size >= n, F.transform(F.slice(tokens, 1, F.greatest(size - n + 1, F.lit(1))), gram)).otherwise(
        F.array().cast("array<string>"))


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank",
                    spread: str | None = None, buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with a 1-based ``rank``.

    Two stages keep every window small: candidates are cut to ``k`` inside each
    ``(group, hash bucket of spread)`` slice, then the final ranking sees at most
    ``buckets * k`` rows per group.
    """
    by = list(by)
    if spread is not None:
        b = F.pmod(F.hash(F.col(spread)), F.lit(buckets))
        staged = df.withColumn("_tb", b)
        w1 = Window.partitionBy(*by, "_tb").orderBy(*order)
        staged = staged.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k).drop("_r1", "_tb")
    else:
        staged = df
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return staged.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= k)


def term_counts(docs: DataFrame, key: str, tokens: str = "tokens") -> DataFrame:
    """``(key, term, count)`` per document and term."""
    return (
        docs.select(key, F.explode(tokens).alias("term"))
        .groupBy(key, "term").agg(F.count(F.lit(1)).alias("count"))
    )


def capped_vocabulary(counts: DataFrame, max_features: int | None) -> DataFrame:
    """Terms by total count (descending, ties by term), with document frequency.

    The cap makes the vocabulary model-sized; ``orderBy().limit()`` runs as a
    per-partition top-k and a merge.
    """
    totals = counts.groupBy("term").agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("df"))
    if max_features is None:
        return totals
    return totals.orderBy(F.col("total").desc(), F.col("term")).limit(max_features)


def smooth_idf(n_docs: int) -> Column:
    """Inverse document frequency of a vocabulary row: ``ln((1 + N) / (1 + df)) + 1``."""
    return F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + 1.0


def smooth_tfidf(counts: DataFrame, key: str, vocab: DataFrame, n_docs: int, normalize: bool = True) -> DataFrame:
    """``count * (ln((1 + N) / (1 + df)) + 1)`` over the vocabulary, rows scaled to unit length."""
    idf = vocab.select("term", smooth_idf(n_docs).alias("idf"))
    weighted = counts.join(F.broadcast(idf), "term").select(key, "term", (F.col("count") * F.col("idf")).alias("w"))
    if not normalize:
        return weighted.withColumnRenamed("w", "weight")
    norms = weighted.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("_norm"))
    return weighted.join(norms, key).select(key, "term", (F.col("w") / F.col("_norm")).alias("weight"))


def fit_tfidf(docs: DataFrame, key: str, tokens: str = "tokens", max_features: int | None = 5000):
    """Vocabulary and document count fitted on ``docs``: ``(vocab, n_docs)``."""
    counts = term_counts(docs, key, tokens)
    vocab = capped_vocabulary(counts, max_features).cache()
    return vocab, docs.count()


def apply_tfidf(docs: DataFrame, key: str, vocab: DataFrame, n_docs: int, tokens: str = "tokens") -> DataFrame:
    return smooth_tfidf(term_counts(docs, key, tokens), key, vocab, n_docs)


def url_pattern() -> str:
    """Maximal non-space runs starting with ``http://``, ``https://`` or ``www.`` (any case)."""
    return r"(?i)(?:https?://|www\.)\S*"


def url_host(url: Column) -> Column:
    """The part after the scheme up to the first ``/``, ``?``, ``#`` or ``:``, lowercased."""
    return F.lower(F.regexp_extract(url, r"(?i)^(?:https?://)?([^/?#:]*)", 1))


def host_domain(host: Column, suffixes: Sequence[str]) -> Column:
    """The host label just before the longest matching suffix, joined with it.

    A host equal to its longest suffix, or matching none, has no domain (null).
    """
    expr = None
    for s in sorted(suffixes, key=lambda x: (-len(x), x)):
        tail = "." + s
        cond_equal = host == F.lit(s)
        cond_end = host.endswith(tail)
        prefix = host.substr(F.lit(1), F.length(host) - F.lit(len(tail)))
        value = F.concat(F.substring_index(prefix, ".", -1), F.lit(tail))
        if expr is None:
            expr = F.when(cond_equal, F.lit(None).cast("string")).when(cond_end, value)
        else:
            expr = expr.when(cond_equal, F.lit(None).cast("string")).when(cond_end, value)
    return expr if expr is not None else F.lit(None).cast("string")


def extract_domains(text, suffixes: Sequence[str]) -> Column:
    """Domains of the URLs in order of appearance, repeats kept (empty array if none)."""
    urls = F.regexp_extract_all(_c(text), F.lit(url_pattern()), 0)
    doms = F.transform(urls, lambda u: host_domain(url_host(u), suffixes))
    return F.filter(doms, lambda d: d.isNotNull() & (F.length(d) > 0))


def remove_urls(text) -> Column:
    """The text with every URL deleted and everything else unchanged."""
    return F.regexp_replace(_c(text), url_pattern(), "")
