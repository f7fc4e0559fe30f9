"""SentencePiece BPE ids of texts, and texts from ids.

BPE merges neighbours in order of score, so its result for a text looks global. Yet the
tokens of a prefix end in one piece only, and a piece t may follow the piece before it
exactly if BPE keeps the two apart when it meets them alone. Encoding therefore needs one
pass: an automaton names the pieces that end at each place, and the one that may follow
the last piece of the prefix before it goes into a table. The tokens are read off
the table from its end.

BPE never joins two characters that stand next to each other in no piece, such as a letter and the space mark of the next
word. Texts are cut there, and the short parts between the cuts are encoded once and remembered.
"""

from __future__ import annotations

import os
from codecs import utf_32_le_decode
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor

from cairn.llm.words import Remembered, part_ids, slices

NEVER = float("inf")
SLICE_BYTES = 1_000_000


class PieceEncoder(Remembered):
    """Ids of texts under a BPE model of SentencePiece.

    The dictionary holds the ids of the parts met so far, which are in UTF-32. Characters without a piece are spelled as their UTF-8 bytes,
    or as the unknown id where the model has no bytes.
    """

    limit = 100_000

    def __init__(self, model: bytes):
        super().__init__()
        self.model = SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        pieces = {self.model.id_to_piece(i): i for i in range(size)
                  if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))}
        if any(self.model.is_unused(i) for i in pieces.values()):
            raise ValueError("the model has unused pieces")
        #: When BPE makes a piece of two symbols: the higher its score, the sooner.
        self.turn = {piece: -self.model.get_score(i) for piece, i in pieces.items() if len(piece) > 1}
        inner = {c for piece in self.turn for c in piece}
        self.automaton = ahocorasick.Automaton()
        self.pieces, self.ids = [""], [b""]  # by number; 0 stands for the beginning of a part
        self.edges: dict[str, tuple[list, list]] = {}
        self.apart: dict[int, bool] = {}
        for piece in [*inner, *sorted(self.turn, key=len)]:
            parts = self._merge(piece)
            if len(parts) <= 2:  # else BPE never makes it of its own characters
                self._note_edges(piece, parts)
                self.automaton.add_word(piece, (len(self.pieces), len(piece)))
                self.pieces.append(piece)
                self.ids.append(self._ids(piece, pieces))
        self.automaton.make_automaton()
        self.single = pieces
        #: Number of each character of longer pieces, 0 for others, and which of them ever stand next to each other in a piece.
        self.number = np.zeros(0x110000, np.uint16)
        self.number[sorted(map(ord, inner))] = np.arange(1, len(inner) + 1)
        self.adjacent = np.zeros((len(inner) + 1, len(inner) + 1), bool)
        for piece in self.turn:
            numbers = self.number[[ord(c) for c in piece]]
            self.adjacent[numbers[:-1], numbers[1:]] = True

    def _ids(self, piece: str, pieces: dict[str, int]) -> bytes:
        if piece in pieces:
            return np.array([pieces[piece]], "<i4").tobytes()
        spelled = [self.model.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode()]
        return np.array(spelled if self.model.is_byte(spelled[0]) else [self.model.unk_id()], "<i4").tobytes()

    def _merge(self, text: str) -> list[str]:
        """The two symbols that BPE joins last to make ``text``; more if it doesn't make it."""
        symbols = list(text)
        while len(symbols) > 2:
            turn, k = min((self.turn.get(a + b, NEVER), k) for k, (a, b) in enumerate(zip(symbols, symbols[1:])))
            if turn == NEVER:
                break
            symbols[k:k + 2] = [symbols[k] + symbols[k + 1]]
        return symbols

    def _note_edges(self, piece: str, parts: list[str]) -> None:
        """Keep the symbols at both edges of ``piece`` while BPE makes it, each with the turn that ends it."""
        self.edges[piece] = tuple([*self.edges[parts[k]][k][:-1], (parts[k], self.turn[piece]), (piece, NEVER)]
                                  if len(parts) == 2 else [(piece, NEVER)] for k in (0, -1))

    def _stay_apart(self, first: int, second: int) -> bool:
        """Whether BPE leaves two pieces, given by number, as two tokens where they meet."""
        if first == 0:
            return True
        a, b, i, j = self.edges[self.pieces[first]][-1], self.edges[self.pieces[second]][0], 0, 0
        while True:
            (left, left_turn), (right, right_turn) = a[i], b[j]
            joined = self.turn.get(left + right, NEVER)
            # Of equal turns, the merge further left goes first.
            if joined < left_turn and joined <= right_turn:
                return False
            if left_turn == right_turn == NEVER:
                return True
            if left_turn <= right_turn:
                i += 1
            else:
                j += 1

    def _encode_part(self, part: str) -> bytes:
        """Ids of ``part``, all of whose characters occur in longer pieces."""
        last, apart = [0] * (len(part) + 1), self.apart
        for end, (piece, size) in self.automaton.iter(part):
            end += 1
            if not last[end]:
                key = last[end - size] << 32 | piece
                may_follow = apart.get(key)
                if may_follow is None:
                    may_follow = apart[key] = self._stay_apart(last[end - size], piece)
                if may_follow:
                    last[end] = piece
        found, end = [], len(part)
        while end:
            found.append(self.ids[last[end]])
            end -= len(self.pieces[last[end]])
        return b"".join(reversed(found))

    def make(self, key: bytes) -> bytes:
        part = utf_32_le_decode(key)[0]
        return self._encode_part(part) if self.number[ord(part[0])] else self._ids(part, self.single)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text. Texts are cut into parts wherever no piece holds the two characters next to each other."""
        texts = [self.model.normalize(text) for text in texts]
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(text) for text in texts])
        numbers = self.number[codes]
        cut = np.ones(len(codes) + 1, bool)
        cut[1:-1] = ~self.adjacent[numbers[:-1], numbers[1:]]
        cut[ends] = True
        starts = np.flatnonzero(cut[:-1])
        ids, bounds = part_ids(codes, starts, self.__getitem__)
        cuts = bounds[np.searchsorted(starts, np.concatenate([[0], ends]))]
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


@lru_cache(maxsize=2)
def _library(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _model_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _mapped(rows: DataFrame, source: str, kind: str, target: str, result: str, convert: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``rows`` with a last column ``target`` made by ``convert`` from ``source`` as ``kind``."""
    others = [f for f in rows.schema if f.name != target]
    taken = [*(F.col(f"`{f.name}`") for f in others), F.col(source).cast(kind).alias("_" + max(rows.columns, key=len))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, piece in slices(batch.column(len(others)), SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([*(c.slice(start, len(piece)) for c in batch.columns[:-1]), convert(piece)],
                                                 names=[*(f.name for f in others), target])

    return rows.select(*taken).mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), f"`{target}` {result}"]))


def encode_pieces(docs: DataFrame, model_file: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """``docs`` with the ids of every text, begin and end ids included, as little-endian 32-bit integers in one binary value.

    A null text counts as empty. A column named ``ids_column`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(_model_bytes(model_file))

    def convert(texts: pa.Array) -> pa.Array:
        encoder = _encoder(model.value)
        begin, end = (np.array([i], "<i4").tobytes() for i in (encoder.model.bos_id(), encoder.model.eos_id()))
        return pa.array([begin + ids.tobytes() + end for ids in encoder.encode(texts.fill_null("").to_pylist())], pa.binary())

    return _mapped(docs, text_column, "string", ids_column, "binary", convert)


def decode_pieces(tokens: DataFrame, model_file: str, ids_column: str = "ids", text_column: str = "text") -> DataFrame:
    """``tokens`` with the text of each value made by :func:`encode_pieces`. Null ids give an empty text."""
    model = tokens.sparkSession.sparkContext.broadcast(_model_bytes(model_file))

    def convert(ids: pa.Array) -> pa.Array:
        library = _library(model.value)
        return pa.array([library.decode(np.frombuffer(value or b"", "<i4").tolist()) for value in ids.to_pylist()], pa.string())

    return _mapped(tokens, ids_column, "binary", text_column, "string", convert)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of the SentencePiece ids of every document, and checksum of the text they decode to."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    read_back = decode_pieces(encode_pieces(docs, model_file).drop("text"), model_file)
    return read_back.select("doc_id", F.expr("cast(length(ids) div 4 AS bigint)").alias("n_tokens"),
                            F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
