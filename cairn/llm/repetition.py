"""Periodic runs in texts: passages that repeat themselves back to back.

A run is a stretch of words that keeps one period (words that far apart are
identical) over at least two periods and ``LEAST_LENGTH`` words, and that no
neighbouring word extends. Runs are found by block convolution:

- At scale s, blocks of up to s words stand every s words. Periods from 2s - 1 to
  4s - 2 belong to this scale: such a run is long enough to hold a whole block and
  its copy one period later.
- The squared differences between a block and every place of the window after it are
  sums of products, so one convolution gives them all. A number-theoretic transform
  computes them exactly; a sum of zero marks a copy of the block.
- Each copy found is compared word by word and extended to both sides. What meets at
  the same distance is one run.

All texts of a batch are searched together, with a word of its own between any two, so
that no run crosses texts. Doubles hold the transform's integers: every sum stays below
2 ** 53 and is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cairn.llm.words import slices

LEAST_LENGTH = 12
FIRST_SCALE = 3
LONGEST_BLOCK = 24
LONGEST_TRANSFORM = 64
PRIME = 2**23 - 2**13 + 1  # has roots of unity of every order that is a power of two up to 2 ** 13
SYMBOLS = 512  # LONGEST_BLOCK * (SYMBOLS - 1) ** 2 < PRIME, so that a sum of zero is a true zero
ROWS_AT_ONCE = 4096
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _reduced(values: np.ndarray) -> np.ndarray:
    """``values`` modulo the prime, in place, as the remainders nearest to zero."""
    values -= np.rint(values * (1 / PRIME)) * PRIME
    return values


@cache
def _transforms(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matrices of the transform of ``size`` values, of the one with inverse roots, and of the way back."""
    root = next(r for g in range(2, PRIME) if pow(r := pow(g, (PRIME - 1) // size, PRIME), size // 2, PRIME) == PRIME - 1)
    powers = [pow(root, k, PRIME) for k in range(size)]
    grid = np.outer(np.arange(size), np.arange(size)) % size
    there, inverse = np.array(powers, float)[grid], np.array(powers, float)[-grid % size]
    back = np.array([p * pow(size, -1, PRIME) % PRIME for p in powers], float)[-grid % size]
    return tuple(_reduced(m) for m in (there, inverse, back))


def _copies(symbols: np.ndarray, squares: np.ndarray, at: np.ndarray, first: np.ndarray, block: int,
            size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks at ``at`` occur in the windows that start at ``first``: (row, place in its window).

    ``squares`` holds the sum of squares of the block at each place.
    """
    there, inverse, back = _transforms(size)
    places = size - block + 1
    blocks, windows = (np.lib.stride_tricks.sliding_window_view(symbols, n) for n in (block, size))
    around = np.lib.stride_tricks.sliding_window_view(squares, places)
    rows, found = [], []
    for k in range(0, len(at), ROWS_AT_ONCE):
        i, w = at[k:k + ROWS_AT_ONCE], first[k:k + ROWS_AT_ONCE]
        product = _reduced(_reduced(windows[w] @ there) * _reduced(blocks[i] @ inverse[:block]))
        apart = around[w] + squares[i][:, None] - 2 * _reduced(product @ back[:, :places])
        row, place = np.nonzero(_reduced(apart) == 0)
        rows.append(row + k)
        found.append(place)
    return np.concatenate(rows), np.concatenate(found)


def _inside_known(runs: np.ndarray, at: np.ndarray, until: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Which stretches lie in a run whose period divides theirs, and so belong to that run.

    It looks at the run that reaches furthest among those that start before a stretch. Others may
    hold it as well; such stretches are merely looked at again.
    """
    if not len(runs):
        return np.zeros(len(at), bool)
    start, end, known = runs[np.argsort(runs[:, 0], kind="stable")].T
    furthest = np.maximum.accumulate(end)
    which = np.maximum.accumulate(np.where(end == furthest, np.arange(len(end)), 0))
    k = np.searchsorted(start, at, "right") - 1
    return (k >= 0) & (furthest[k] >= until) & (period % known[which[k]] == 0)


def _equal_words(ids: np.ndarray, at: np.ndarray, period: np.ndarray, step: int, limit: int) -> np.ndarray:
    """How many words from ``at`` on, going by ``step``, equal those one period later; ``limit`` at most."""
    count, going = np.zeros(len(at), np.int64), np.arange(len(at))
    for width in range(0, limit, 16):
        ahead = at[going, None] + step * np.arange(width, min(width + 16, limit))
        same = ids[ahead] == ids[ahead + period[going, None]]
        count[going] += np.where(same.all(axis=1), same.shape[1], same.argmin(axis=1))
        going = going[same.all(axis=1)]
        if not len(going):
            break
    return count


def find_runs(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Runs (start, end, period) in texts of word numbers, sorted by start and period.

    Text k has the words ``ids[bounds[k]:bounds[k + 1] - 1]``; the last place of each text must hold
    a number found nowhere else, so that no run crosses texts.
    """
    margin = LONGEST_TRANSFORM + 1
    longest = int(np.diff(bounds).max(initial=1)) - 1
    scales = []
    while 2 * (2 * (FIRST_SCALE << len(scales)) - 1) <= longest or not scales:
        scales.append(FIRST_SCALE << len(scales))
    # Neighbouring numbers get unrelated symbols. The margin on both sides lets windows reach beyond the texts.
    table = np.random.default_rng(7).integers(0, SYMBOLS, int(ids.max(initial=0)) + 1)
    symbols = np.pad(table[ids].astype(float), (0, margin + 4 * scales[-1]))
    padded = np.concatenate([np.full(scales[-1] + 1, -1), ids, np.full(margin + 5 * scales[-1], -2)])
    shift = scales[-1] + 1
    starts, ends = bounds[:-1], bounds[1:] - 1
    runs = np.zeros((0, 3), np.int64)
    for scale in scales:
        least, most = (2 * scale - 1 if scale > FIRST_SCALE else 1), 4 * scale - 2
        block = min(scale, LONGEST_BLOCK)
        size = min(LONGEST_TRANSFORM, 1 << (most - least + block - 1).bit_length())
        per_text = np.where(ends - starts >= max(2 * least, LEAST_LENGTH), (ends - starts - least - block) // scale + 1, 0)
        per_text = np.maximum(per_text, 0)
        text = np.repeat(np.arange(len(starts)), per_text)
        at = starts[text] + scale * (np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text))
        squares = np.concatenate([[0.0], np.cumsum(symbols * symbols)])
        squares = squares[block:] - squares[:-block]
        nearest = np.arange(least, most + 1, size - block + 1)
        together = ROWS_AT_ONCE // max(1, len(at)) + 1
        seeds = []
        for k in range(0, len(nearest), together):
            near = nearest[k:k + together]
            b, w = np.nonzero((at[:, None] + near + block <= ends[text][:, None]) & (2 * near <= (ends - starts)[text][:, None]))
            if not len(b):
                continue
            row, place = _copies(symbols, squares, at[b], at[b] + near[w], block, size)
            i, end, period = at[b[row]], ends[text[b[row]]], near[w[row]] + place
            good = (period <= most) & (i + period + block <= end)
            i, period = i[good], period[good]
            good = ~_inside_known(runs, i, i + period + block, period)
            seeds.append(np.stack([i[good], period[good]]))
        if not seeds:
            continue
        i, period = np.concatenate(seeds, axis=1)
        good = _equal_words(padded, i + shift, period, 1, block) == block
        i, period = i[good], period[good]
        if not len(i):
            continue
        # A stretch that goes on beyond the next block has that block as a seed too, so one scale to each side is enough.
        left = i - _equal_words(padded, i + shift - 1, period, -1, scale)
        right = i + block + _equal_words(padded, i + shift + block, period, 1, scale)
        lane = period * np.int64(len(ids) + 1)
        order = np.lexsort((left, period))
        left, right, lane, period = left[order], right[order], lane[order], period[order]
        reach = np.maximum.accumulate(right + lane)
        new = np.concatenate([[True], left[1:] + lane[1:] > reach[:-1]])
        last = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(new) - 1]])
        left, right, period = left[new], reach[last] - lane[last], period[new]
        good = right - left >= np.maximum(period, LEAST_LENGTH - period)
        runs = np.concatenate([runs, np.stack([left, right + period, period], axis=1)[good]])
        # The same stretch may have been found under multiples of its period.
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def text_runs(texts: list[bytes]) -> tuple[list[np.ndarray], list[bytes]]:
    """Runs (start, length, period) of every UTF-8 text, and the texts with each run cut down to its first period."""
    words = [text.split() for text in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes + 1)])
    flat = pa.array([word for w in words for word in w], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    ids = np.insert(flat, np.cumsum(sizes), flat.max(initial=0) + 1 + np.arange(len(sizes)))
    runs = find_runs(ids, bounds)
    change = np.zeros(len(ids) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change) == 0
    of = np.searchsorted(bounds, runs[:, 0], "right") - 1
    first = np.searchsorted(of, np.arange(len(texts) + 1))
    out, collapsed = [], []
    for k, own in enumerate(words):
        found = runs[first[k]:first[k + 1]]
        out.append(np.stack([found[:, 0] - bounds[k], found[:, 1] - found[:, 0], found[:, 2]], axis=1))
        if len(found):
            own = [own[i] for i in np.flatnonzero(kept[bounds[k]:bounds[k + 1] - 1])]
        collapsed.append(b" ".join(own))
    return out, collapsed


def periodic_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the columns ``runs`` and ``collapsed`` in place of the text.

    ``runs`` lists (start, length, period) in words numbered from 0, by start and period. Words are separated by
    ASCII white space and compared exactly. ``collapsed`` is the text with single spaces and without the words that
    only repeat: those a run holds after its first period. A null or empty text has no runs and collapses to
    an empty text. Columns of ``docs`` named ``runs`` or ``collapsed`` are replaced.
    """
    others = [f for f in docs.schema if f.name not in (text_column, "runs", "collapsed")]
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, piece in slices(batch.column(len(others))):
                runs, collapsed = text_runs(piece.fill_null("").cast(pa.binary()).to_pylist())
                flat = np.concatenate(runs)
                offsets = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int32)
                entries = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in flat.T], fields=list(kind.value_type))
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(start, len(piece)) for c in batch.columns[:-1]),
                     pa.ListArray.from_arrays(pa.array(offsets), entries), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    names=[*(f.name for f in others), "runs", "collapsed"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), f"runs {RUNS}", "collapsed string"])
    text = F.col(text_column).cast("string").alias("_" + max(docs.columns, key=len))
    return docs.select(*(f"`{f.name}`" for f in others), text).mapInArrow(search, schema)


def summarize_runs(found: DataFrame) -> DataFrame:
    """Number of runs, the longest run, and checksums of all runs and of the collapsed text, one row per document.

    Of equally long runs the one with the smallest start, then period, counts. ``exponent_milli`` is the
    number of its periods in thousandths. All four are null without a run.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"), (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
