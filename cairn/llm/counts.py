"""Token counts of texts under a unigram vocabulary, without writing any tokens.

The best split of a word into pieces is found by dynamic programming over its prefixes.
Words that begin alike share this work: the distinct words of a batch are visited in
the order of a trie, so the scores of every shared prefix are computed once. The count at
the end of each word is kept for later texts.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
CACHE_WORDS = 800_000


def unigram_scores(model_file: str) -> dict[str, float]:
    """Piece scores from a SentencePiece file whose pieces are in order of frequency.

    The file's own scores are merge ranks, so each piece gets the log-probability that Zipf's
    law gives its rank. Control and byte pieces are left out.
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    pieces = [model.id_to_piece(i) for i in range(size)
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


class WordCounts(dict):
    """Number of pieces in the best split of each word, grown as new words arrive.

    A character that no piece covers is spelled as its UTF-8 bytes, each scored below the
    rarest piece. Among equally good splits the one with the longer last piece wins.
    """

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte = min(scores.values(), default=0.0) - 10

    def learn(self, words: Iterable[str]) -> None:
        """Visit ``words`` in trie order and store the count at the end of each."""
        scores, longest, byte = self.scores, self.longest, self.byte
        best, count, last = [0.0], [0], ""
        for word in sorted(words):
            path = SPACE + word
            shared = len(os.path.commonprefix((last, path)))
            del best[shared + 1:], count[shared + 1:]
            for end in range(shared + 1, len(path) + 1):
                width = len(path[end - 1].encode("utf-8", "replace"))
                top, pieces = best[end - 1] + byte * width, count[end - 1] + width
                for start in range(max(0, end - longest), end):
                    score = scores.get(path[start:end])
                    if score is not None and best[start] + score > top:
                        top, pieces = best[start] + score, count[start] + 1
                best.append(top)
                count.append(pieces)
            self[word] = count[-1]
            last = path

    def count(self, texts: list[str | None]) -> list[int]:
        """Pieces in each text; words are separated by white space."""
        split = [(text or "").split() for text in texts]
        if len(self) > CACHE_WORDS:
            self.clear()
        self.learn({word for words in split for word in words if word not in self})
        return [sum(map(self.__getitem__, words)) for words in split]


def count_tokens(docs: DataFrame, scores: dict[str, float], text_column: str = "text", count_column: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of every text. Null and empty texts have none."""
    handle = docs.sparkSession.sparkContext.broadcast(scores)
    held: list[WordCounts] = []

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        if not held:
            held.append(WordCounts(handle.value))
        values = texts.tolist()
        return pd.Series([n for at in range(0, len(values), 500) for n in held[0].count(values[at:at + 500])], dtype="int64")

    return docs.withColumn(count_column, count(F.col(text_column).cast("string")))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    scores = unigram_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), scores).drop("text")
