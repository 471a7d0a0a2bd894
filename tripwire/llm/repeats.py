"""Stretches of a text that repeat with a period.

A run is a stretch of words in which words one period apart are equal, as long
as it can be.  Comparing a text with itself at every distance would take time in
proportion to its square, so only promising distances are tried.  At each scale
a few positions are picked by the hashes of what follows them: where the same
words stand, the same positions are picked.  Two neighbouring picks with equal
surroundings propose their distance as a period, and hashes of doubling length
tell how far it holds.  Short periods make all surroundings alike, so up to
``SHORT`` words every distance is compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A run repeats its period at least so often, and has at least so many words.
TIMES, LEAST_WORDS = 4, 6
#: Periods of up to so many words are found by direct comparison; a power of two.
SHORT = 8
#: Words looked at together; one longer text is still taken whole.
TOGETHER = 1 << 17
_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()),
    ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
    ("text", pa.string())])


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(29))


class _Hashes:
    """Hashes of all stretches of 1, 2, 4, 8, ... words, made when asked for."""

    def __init__(self, words: np.ndarray):
        self.levels = [_mixed(words.astype(np.uint64) + np.uint64(1))]

    def __getitem__(self, level: int) -> np.ndarray:
        while len(self.levels) <= level:
            h, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(_mixed(h[:-half] * np.uint64(0x100000001B3) + h[half:])
                               if len(h) > half else h[:0])
        return self.levels[level]


def _picked(hashes: _Hashes, level: int) -> np.ndarray:
    """Positions whose following ``2 ** level`` words hash lowest among their neighbours.

    Whether a position is picked depends on the twice as many words from it on
    alone, and among as many positions in a row at least one is.
    """
    h, far = hashes[level], 1 << level
    least = h
    for k in range(level):
        least = np.minimum(least[:-(1 << k)], least[1 << k:])
    n = len(h) - far
    least = np.minimum(least[:n], h[far:])
    return np.flatnonzero((least == h[:n]) | (least == h[far:]))


def _equal(hashes: _Hashes, levels: int, at: np.ndarray, distance: np.ndarray, step: int) -> np.ndarray:
    """For how many words from ``at`` on (``step`` 1) or before it (-1) the words ``distance`` later are equal."""
    n, gone = len(hashes[0]), np.zeros_like(at)
    for level in range(levels, -1, -1):
        h, long = hashes[level], 1 << level
        here = at + gone if step > 0 else at - gone - long
        fits = (here >= 0) & (here + distance + long <= n)
        same = np.zeros(len(at), dtype=bool)
        same[fits] = h[here[fits]] == h[(here + distance)[fits]]
        gone += same * long
    return gone


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """``start, length, period`` of every run in ``words`` (integers), by start and then period.

    ``longest`` bounds the length of a run, if the words are several texts with a
    number of its own between each two.
    """
    longest = longest or len(words)
    found = []
    for period in range(1, min(SHORT, longest // TIMES) + 1):
        same = np.flatnonzero(np.diff(np.r_[False, words[:-period] == words[period:], False]))
        start, end = same[::2], same[1::2] + period
        keep = end - start >= max(LEAST_WORDS, TIMES * period)
        found.append((start[keep], end[keep], np.full(keep.sum(), period)))
    hashes = _Hashes(words)
    level = SHORT.bit_length() - 1
    while TIMES * (1 << level) < longest:  # periods of more than 2 ** level words, up to twice that
        at = _picked(hashes, level)
        around = hashes[level + 1]
        at = at[at < len(around)]
        at = at[np.argsort(around[at], kind="stable")]
        distance = np.diff(at)
        pair = np.flatnonzero((around[at[1:]] == around[at[:-1]])
                              & (distance > 1 << level) & (distance <= 2 << level))
        if len(pair):
            at, distance = at[pair], distance[pair]
            levels = longest.bit_length()
            start = at - _equal(hashes, levels, at, distance, -1)
            end = at + _equal(hashes, levels, at, distance, 1) + distance
            keep = end - start >= TIMES * distance
            found.append((start[keep], end[keep], distance[keep]))
        level += 1
    start, end, period = (np.concatenate(c) for c in zip(*found, strict=True)) if found else [np.zeros(0, int)] * 3
    # A stretch that repeats with a period does so with its multiples; the smallest one counts.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][:len(start)]
    start, end, period = start[first], end[first], period[first]
    order = np.lexsort((period, start))
    return np.stack([start, end - start, period], 1)[order]


def _of_texts(texts: list[bytes | None]) -> Iterator[tuple[int, list[tuple[int, int, int]], bytes]]:
    """For each text its number of words, its runs, and the words left when each run keeps one period."""
    split = [(t or b"").split() for t in texts]
    sizes = np.array([len(w) for w in split])
    known: dict[bytes, int] = {}
    for words in split:
        known |= dict.fromkeys(words, 0)
    known = {w: i for i, w in enumerate(known)}
    parts = []
    for i, words in enumerate(split):  # a number of its own ends each text
        parts += [np.fromiter(map(known.__getitem__, words), np.int64, len(words)),
                  np.array([len(known) + i])]
    runs = find_runs(np.concatenate(parts), int(sizes.max(initial=0)))
    starts = np.cumsum(np.r_[0, sizes + 1])
    cuts = np.searchsorted(runs[:, 0], starts)
    for i, words in enumerate(split):
        own = runs[cuts[i]:cuts[i + 1]] - [starts[i], 0, 0]
        if len(own):
            covered = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(covered, own[:, 0] + own[:, 2], 1)
            np.add.at(covered, own[:, 0] + own[:, 1], -1)
            words = [words[k] for k in np.flatnonzero(np.cumsum(covered[:-1]) == 0)]
        yield int(sizes[i]), list(map(tuple, own.tolist())), b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs in each text of ``docs`` (``doc_id, text``), and the text without their repeats.

    Words are what ASCII white space separates.  Returns ``doc_id``, ``n_words``,
    ``runs`` (an array of ``start, length, period`` in words, by start and then
    period) and ``text``: the words joined by one space, of each run only the
    first period.  A null or empty text has no words and no runs; every row gives
    a row, also those that repeat an id or have none.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes = np.cumsum(b.column(2).to_numpy())
            at = 0
            while at < b.num_rows:
                before = sizes[at - 1] if at else 0
                stop = max(at + 1, int(np.searchsorted(sizes, before + 6 * TOGETHER, side="right")))
                part = b.slice(at, stop - at)
                got = list(_of_texts(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([n for n, _, _ in got], pa.int64()),
                     pa.array([[{"start": s, "length": n, "period": p} for s, n, p in runs] for _, runs, _ in got],
                              _SCHEMA.field("runs").type),
                     pa.array([t for _, _, t in got], pa.binary()).cast(pa.string())], schema=_SCHEMA)
                at = stop

    return (docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as binary) text",
                            "coalesce(octet_length(text), 0) size")
            .mapInArrow(find, "doc_id long, n_words long,"
                              " runs array<struct<start:long,length:long,period:long>>, text string"))
