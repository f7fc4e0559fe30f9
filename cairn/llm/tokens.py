"""Token ids of a corpus as Parquet files made for selective reads.

A token file holds its documents in ascending id order, or in the order of a given column. Ids lie in a list column of
32-bit integers with a dictionary, the numbers about a document in delta-encoded
columns. Small pages with page indexes let a reader skip to a range of documents, and
readers of the numbers alone never touch the ids.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from array import array
from codecs import utf_32_le_decode
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from cairn.llm.words import Remembered, part_ids, slices
from cairn.session import scratch_path

END_ID = 2
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 128 << 10
PAGE_ROWS = 2000
SLICE_BYTES = 1_000_000
BROADCAST_FILES = 1_000_000
# The rule of the tokenizers whose words can be encoded one by one.
WORD_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# All that the rule takes for white space. Python adds the separators U+001C to U+001F.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
SPACE, LETTER, NUMBER, OTHER, NEWER = range(5)
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
# Byte-level BPE writes each byte as a letter: visible ones as themselves, the others as the letters from U+0100 on.
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


@cache
def character_classes() -> np.ndarray:
    """The class of each code point for splitting words: white space, letter, number, other or, after Unicode 3.2, newer.

    Python and the tokenizer library agree on the characters of Unicode 3.2. Both know later ones, but not the same.
    """
    old = unicodedata.ucd_3_2_0
    classes = np.array([NEWER if old.category(c) == "Cn" else {"L": LETTER, "N": NUMBER}.get(unicodedata.category(c)[0], OTHER)
                        for c in map(chr, range(0x110000))], np.uint8)
    classes[[ord(c) for c in WHITE_SPACE]] = SPACE
    return classes


class WordEncoder(Remembered):
    """Exact ids of whole texts, one tokenizer call for each distinct word.

    This holds for tokenizers that normalize with NFC and lower case, cut the text
    into words by ``WORD_RULE``, and then run BPE over the bytes of each word.
    Texts that hold special tokens or characters newer than Unicode 3.2, and all texts under other tokenizers, are
    encoded as a whole. The dictionary holds the ids of the words met so far, which are in UTF-32.
    """

    limit = 100_000

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenize = self.tokenizer.model.tokenize
        config = json.loads(definition)
        self.special = [t["content"] for t in config.get("added_tokens") or []]
        self.by_word = self._cuts_words(config)

    @staticmethod
    def _cuts_words(config: dict) -> bool:
        steps = ((config.get("normalizer") or {}).get("normalizers") or [])
        cuts = ((config.get("pre_tokenizer") or {}).get("pretokenizers") or [])
        return ([s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"] and steps[1]["pattern"] == {"Regex": "\\s+"}
                and steps[1]["content"] == " " and [c["type"] for c in cuts] == ["Split", "ByteLevel"]
                and (cuts[0]["behavior"], cuts[0]["invert"]) == ("Removed", True) and cuts[0]["pattern"] == {"Regex": WORD_RULE}
                and not cuts[1]["use_regex"] and not cuts[1]["add_prefix_space"] and config["model"]["type"] == "BPE")

    def make(self, key: bytes) -> bytes:
        word = utf_32_le_decode(key)[0]
        plain = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("i", [t.id for t in self.tokenize(plain)]).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text."""
        lower = [self._normalized(text) for text in texts] if self.by_word else [None] * len(texts)
        codes = np.frombuffer("\n".join([text or "" for text in lower] + [""]).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(text or "") + 1 for text in lower])  # one past the line break behind each text
        classes = character_classes()[codes]
        starts = classes != SPACE
        starts[1:] &= (classes[1:] != classes[:-1]) | (classes[1:] == NUMBER)
        self._cut_endings(codes, classes, starts)
        kept = classes != SPACE
        ids, bounds = part_ids(codes[kept], np.flatnonzero(starts[kept]), self.__getitem__)
        starts = np.flatnonzero(starts)
        cuts = np.concatenate([[0], bounds[np.searchsorted(starts, ends)]])
        newer = np.add.reduceat(classes == NEWER, np.concatenate([[0], ends[:-1]])) > 0
        return [np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32) if plain is None or new else ids[a:b]
                for text, plain, new, a, b in zip(texts, lower, newer, cuts[:-1], cuts[1:])]

    def _normalized(self, text: str) -> str | None:
        """``text`` in lower case, or None if it must be encoded as a whole."""
        if any(s in text for s in self.special):
            return None
        if text.isascii():
            return text.lower()
        if (character_classes()[np.frombuffer(text.encode("utf-32-le"), np.uint32)] == NEWER).any():
            return None
        # The final form of sigma depends on its neighbours in str.lower() alone.
        return unicodedata.normalize("NFC", text).replace("\N{GREEK CAPITAL LETTER SIGMA}", "\N{GREEK SMALL LETTER SIGMA}").lower()

    @staticmethod
    def _cut_endings(codes: np.ndarray, classes: np.ndarray, starts: np.ndarray) -> None:
        """Let an apostrophe that is a word of its own take an ending such as s or re from the letters behind it."""
        for at in np.flatnonzero((codes[:-1] == ord("'")) & starts[:-1] & (classes[1:] == LETTER)).tolist():
            behind = "".join(map(chr, codes[at + 1:at + 3].tolist()))
            ending = next((e for e in ENDINGS if behind.startswith(e)), None)
            if ending:
                starts[at + 1] = False
                starts[at + 1 + len(ending)] = classes[at + 1 + len(ending)] != SPACE


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, order: str = "doc_id") -> None:
    """Encode (doc_id, text) and write token files to ``path`` in ascending order of the column ``order``.

    Columns: doc_id, part (number of the file's range), first (ids before the document
    in its range), n_tokens, ids. ``end_id`` ends every document, so a null or empty
    text has that id alone. Nulls come first; rows with equal values are ordered by doc_id and text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col(order).alias("order"))
    end = np.array([end_id], np.int32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = WordEncoder(definition.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for start, piece in slices(batch.column("text"), SLICE_BYTES):
                ids = encoder.encode(piece.to_pylist())
                sizes = np.array([len(x) + 1 for x in ids], np.int64)
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(start, len(piece)), pa.array(np.full(len(piece), part, np.int32)),
                    pa.array(first + bounds[:-1]), pa.array(sizes),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(np.concatenate([x for own in ids for x in (own, end)]))),
                ], names=["doc_id", "part", "first", "n_tokens", "ids"])
                first += int(bounds[-1])

    ordered = docs.repartitionByRange("order", "doc_id", F.length("text")).sortWithinPartitions("order", "doc_id", "text").drop("order")
    kind = docs.schema["doc_id"].dataType.simpleString()
    (ordered.mapInArrow(encode, f"doc_id {kind}, part int, first bigint, n_tokens bigint, ids array<int>").write
     .option("parquet.writer.version", "v2").option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.size", PAGE_BYTES).option("parquet.page.row.count.limit", PAGE_ROWS)
     .parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: doc_id, start (ids of all documents before it), n_tokens, ids.

    Filters on doc_id and column selections reach the files.
    """
    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    if len(files.inputFiles()) <= BROADCAST_FILES:  # one row for each file; without a broadcast, all ids would be shuffled
        before = F.broadcast(before)
    return files.join(before, "part").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``ids`` replaced by ``ids_crc32``: the CRC-32 of the ids as little-endian 32-bit integers."""
    others = [f for f in tokens.schema if f.name != "ids"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            data = memoryview(np.ascontiguousarray(ids.values.to_numpy(), "<i4")).cast("B")
            bounds = ids.offsets.to_numpy()
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), pa.array(sums, pa.int64())],
                                             names=[*(f.name for f in others), "ids_crc32"])

    return tokens.mapInArrow(check, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in others) + ", ids_crc32 bigint")


def token_dataset(docs: DataFrame, tokenizer_file: str | None = None, order: str = "doc_id") -> DataFrame:
    """Write the token files of ``docs`` to the shared scratch folder and return them as read back."""
    path = scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), order=order)
    return read_tokens(docs.sparkSession, path)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of the token ids of every document, read back from its token files."""
    return with_checksums(token_dataset(spark.read.parquet(f"{data_dir}/documents.parquet")))
