"""Vectorized 64-bit hashes of the words of many texts.

A word is a maximal run of ASCII letters, ASCII digits and non-ASCII characters,
compared in lower case. One call handles a batch of texts with a few passes over
their bytes; nothing loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BYTE_VALUE = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_IN_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])

# Powers of the base and of its inverse, grown on demand and kept for later batches.
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

BATCH_BYTES = 2_000_000
_NOTHING, _BREAK = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the hash base, and of its inverse."""
    if len(_powers[0]) < n:
        size = max(n, BATCH_BYTES + 1)
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the n + 1 bounds of each text's words.

    A null text counts as empty.
    """
    if len(texts) == 0:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    lower = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    ended = pc.binary_join_element_wise(lower, _NOTHING, _BREAK)  # words never run on into the next text
    if isinstance(ended, pa.ChunkedArray):
        ended = ended.combine_chunks()
    _, offsets, data = ended.buffers()
    offsets = np.frombuffer(offsets, np.int64)[ended.offset:ended.offset + len(ended) + 1]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    inside = _IN_WORD[raw]
    turns = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        turns = np.concatenate([[0], turns])
    starts, ends = turns[0::2], turns[1::2]
    power, inverse = power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[raw] * power[:len(raw)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return hashes, np.searchsorted(starts, offsets - offsets[0])


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words that lies inside one text, and the bounds per text.

    A text of fewer words has one shingle made of all its words; a text without
    words has none.
    """
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    per_text = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    out_bounds = np.concatenate([[0], np.cumsum(per_text)])
    rolling = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for j in range(size):
        rolling = rolling * _BASE + words[j:j + len(rolling)]
    first = np.repeat(bounds[:-1] - out_bounds[:-1], per_text) + np.arange(out_bounds[-1])
    if len(rolling):
        out = rolling[np.minimum(first, len(rolling) - 1)]
    else:
        out = np.zeros(len(first), np.uint64)
    for i in short:
        value = np.uint64(0)
        with np.errstate(over="ignore"):
            for word in words[bounds[i]:bounds[i + 1]]:
                value = value * _BASE + word
        out[out_bounds[i]] = value + np.uint64(counts[i])
    return mix(out), out_bounds


class Remembered(dict):
    """Results of ``make`` by key. Once ``limit`` are held, those not asked for since the last such time are forgotten."""

    limit, longest_key = 250_000, 256

    def __init__(self):
        super().__init__()
        self.before: dict[bytes, bytes] = {}

    def __missing__(self, key: bytes) -> bytes:
        found = self.before.get(key)
        if found is None:
            found = self.make(key)
        if len(key) <= self.longest_key:
            if len(self) >= self.limit:
                self.before = dict(self)
                self.clear()
            self[key] = found
        return found

    def make(self, key: bytes) -> bytes:
        raise NotImplementedError


def part_ids(codes: np.ndarray, starts: np.ndarray, ids_of: Callable[[bytes], bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the parts into which ``starts`` cuts a text of code points, and the bounds of each part's ids.

    ``ids_of`` gives the ids of a part, in UTF-32, as little-endian 32-bit integers; it is called once for each distinct part.
    """
    offsets = np.append(starts, len(codes)).astype(np.int64) * 4
    parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(codes)]).dictionary_encode()
    found = list(map(ids_of, parts.dictionary.to_numpy(zero_copy_only=False)))
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    which = parts.indices.to_numpy()
    counts = sizes[which]
    bounds = np.concatenate([[0], np.cumsum(counts)])
    from_ = np.arange(bounds[-1]) + np.repeat((np.cumsum(sizes) - sizes)[which] - bounds[:-1], counts)
    ids = np.frombuffer(b"".join(found), "<i4")[from_]
    del parts, found, from_
    return_memory()
    return ids, bounds


def return_memory() -> None:
    """Give freed memory back to the system. Arrow and the C library keep it otherwise, in every Python worker, long after its task."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slices(texts: pa.Array, limit: int = BATCH_BYTES):
    """Cut a column of texts into consecutive pieces of about ``limit`` bytes, one text at least."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes) // limit
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(piece)) + 1, [len(texts)]])
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield int(a), texts.slice(int(a), int(b - a))
    return_memory()
