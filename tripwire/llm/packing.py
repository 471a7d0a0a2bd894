"""Packing documents into fixed-length sequences.

How documents pack depends only on how many pieces there are of each length,
and there are at most ``capacity`` lengths.  So the packing is worked out on that
small table of counts, for any number of documents: first Martello and Toth's
dominance rules fix sets of pieces that no better packing needs otherwise, then
the rest goes best-fit by decreasing length.  Spark then numbers the pieces of
each length and looks up the place that each number has.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm import prefix, token_ids

#: Like sequences: the lengths in one of them, longest first, and how many there are.
Pattern = tuple[tuple[int, ...], int]


class _Lengths:
    """How many pieces are left of each length, with the lengths in order."""

    def __init__(self, counts: dict[int, int]):
        self.left = Counter({s: n for s, n in counts.items() if n > 0})
        self.order = sorted(self.left)

    def take(self, lengths: tuple[int, ...]) -> int:
        """Take as many sets of ``lengths`` as there are; returns their number."""
        need = Counter(lengths)
        sets = min(self.left[s] // n for s, n in need.items())
        for s, n in need.items():
            self.left[s] -= n * sets
            if not self.left[s]:
                del self.left[s]
                self.order.pop(bisect_left(self.order, s))
        return sets

    def smallest(self, n: int, above: int = 0, without: int = 0) -> list[int]:
        """The ``n`` shortest pieces longer than ``above``, one piece of length ``without`` apart."""
        out: list[int] = []
        for i in range(bisect_right(self.order, above), len(self.order)):
            s = self.order[i]
            out += [s] * min(n, self.left[s] - (s == without))
            if len(out) >= n:
                break
        return out[:n]

    def longest(self, most: int, without: Counter) -> int:
        """The longest piece of at most ``most``, or 0, the pieces in ``without`` apart."""
        for i in range(bisect_right(self.order, most) - 1, -1, -1):
            if self.left[self.order[i]] > without[self.order[i]]:
                return self.order[i]
        return 0


def _dominating(lengths: _Lengths, s: int, capacity: int) -> tuple[int, ...] | None:
    """A set with a piece of length ``s`` that can replace any other such set, if one is known.

    A set dominates another if each piece of the other, or a group of them, fits
    in the place of one of its own.
    """
    room = capacity - s
    few = lengths.smallest(3, without=s)
    if not few or few[0] > room:
        return (s,)
    a = lengths.longest(room, Counter([s]))
    if a == room or len(few) < 2 or few[0] + few[1] > room:
        return (s, a)  # it fills the sequence, or no two pieces fit beside s
    if len(few) < 3 or sum(few) > room:  # at most two fit
        b = lengths.longest(room - a, Counter([s, a]))
        if b:
            above = lengths.smallest(2, above=b, without=s)
            if len(above) < 2 or sum(above) > room:
                return (s, a, b)  # of any two that fit, the shorter is at most b
    return None


def pack_counts(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Pack ``counts`` pieces of each length into few sequences of at most ``capacity``."""
    lengths, patterns = _Lengths(counts), Counter()
    again = True
    while again:  # fixing one set may let another dominate
        again = False
        for s in reversed(lengths.order[:]):
            while lengths.left[s] and (fixed := _dominating(lengths, s, capacity)):
                patterns[tuple(sorted(fixed, reverse=True))] += lengths.take(fixed)
                again = True
    rooms: list[int] = []  # of open sequences, in order
    opened: dict[int, Counter] = defaultdict(Counter)  # room: lengths in such a sequence: how many
    for s in reversed(lengths.order[:]):
        n = lengths.left[s]
        while n:
            i = bisect_left(rooms, s)
            if i == len(rooms):  # none has room for it
                fit = capacity // s
                sets, rest = divmod(n, fit)
                new = [((s,) * fit, sets), ((s,) * rest, 1 if rest else 0)]
                n = 0
            else:
                room = rooms[i]
                held, there = opened[room].popitem()
                fit = min(room // s, n)
                sets = min(there, n // fit)
                new = [(held + (s,) * fit, sets), (held, there - sets)]
                n -= sets * fit
                if not opened[room]:
                    del opened[room]
                    rooms.pop(i)
            for held, sets in new:
                if sets:
                    room = capacity - sum(held)
                    if room not in opened:
                        insort(rooms, room)
                    opened[room][held] += sets
    for by_lengths in opened.values():
        patterns.update(by_lengths)
    return sorted(patterns.items(), reverse=True)


def token_pieces(spark: SparkSession, docs: DataFrame, tokenizer_path: str, capacity: int,
                 end_id: int = 0) -> DataFrame:
    """Encode texts and cut those of over ``capacity`` ids: ``doc_id, piece, start, length, ids_crc32``."""
    name = token_ids.ship(spark, tokenizer_path)
    end = int(end_id).to_bytes(4, "little")
    step = capacity * 4

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids.encoder(name)
        for b in batches:
            rows = []
            for doc_id, ids in zip(b.column(0).to_pylist(), encode.encode(b.column(1).to_pylist()),
                                   strict=True):
                ids += end
                rows += [(doc_id, k, k * capacity, len(p) // 4, zlib.crc32(p)) for k, p in
                         enumerate(ids[at:at + step] for at in range(0, len(ids), step))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(
                    zip(*rows, strict=True) if rows else [[]] * 5,
                    [pa.int64(), pa.int32(), *[pa.int64()] * 3], strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(spark: SparkSession, pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences of at most ``capacity``, gapless.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and is
    read three times, so pass a stored table.  Repeated rows are packed like any
    others; an empty table gives an empty result.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, first = [], 0
    taken: Counter = Counter()
    for held, sets in pack_counts(counts, capacity):
        offset = 0
        for s, n in sorted(Counter(held).items(), reverse=True):
            places.append((s, taken[s], taken[s] + n * sets, n, first, offset))
            taken[s] += n * sets
            offset += n * s
        first += sets
    columns = ["_length", "_low", "_high", "_each", "_first", "_offset"]
    rows = np.array(places or np.zeros((0, 6)), dtype=np.int64)
    table = spark.createDataFrame(pa.table(dict(zip(columns, rows.T, strict=True))))
    numbered = prefix.running_total(pieces, "length", [F.col("doc_id"), F.col("piece")],
                                    F.lit(1), "_number")
    # At most a few rows for each length up to the capacity, however many pieces there are.
    found = numbered.join(F.broadcast(table), (F.col("length") == F.col("_length"))
                          & (F.col("_number") >= F.col("_low"))
                          & (F.col("_number") < F.col("_high")))
    at = F.col("_number") - F.col("_low")
    return found.select(
        *pieces.columns, (F.col("_first") + F.floor(at / F.col("_each"))).cast("long")
        .alias("sequence_id"),
        (F.col("_offset") + at % F.col("_each") * F.col("length")).cast("long").alias("offset"))
