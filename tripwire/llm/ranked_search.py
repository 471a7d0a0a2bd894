"""The best documents for each of many queries, by the words they share.

Queries have many words in common, so their sums over a document do too.  Words
that occur in the same queries are one sum from the start.  Of the rest, the two
sums that most queries need together become a new one, again and again: a graph
in which every sum is made of two earlier ones.  Each document's sums are worked
out once, in that order, and the queries add up the few that are left to them.

Two passes: the first reads the texts and stores how often each document has the
queries' words; the second turns these counts into scores.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwire.llm.storage import stored

#: Queries answered in one pass over the documents; their words are sent to all tasks.
QUERIES_AT_ONCE = 1_000
#: Longest text of a query that is sent along, in characters; longer ones are refused.
QUERY_CHARACTERS = 1_000_000
_DOCUMENTS = 256
#: ASCII letters become lower case, all other ASCII characters but digits separate words.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | bytes | None) -> list[bytes]:
    """The words of a text: runs of digits, lower-cased ASCII letters and all characters beyond ASCII."""
    data = text.encode() if isinstance(text, str) else text or b""
    return data.translate(_FOLD).split()


class SharedSums:
    """How to add up the terms of many queries, what several of them need only once.

    ``groups`` are lists of terms, the first sums; ``steps`` are pairs of earlier
    sums, each of which makes a new one; ``needs`` are the sums each query adds up.
    """

    def __init__(self, queries: list[set[int]]):
        users: dict[int, list[int]] = {}
        for q, wanted in enumerate(queries):
            for term in wanted:
                users.setdefault(term, []).append(q)
        same: dict[tuple[int, ...], list[int]] = {}
        for term in sorted(users):
            same.setdefault(tuple(users[term]), []).append(term)
        self.groups = list(same.values())
        self.needs: list[set[int]] = [set() for _ in queries]
        for group, shared_by in enumerate(same):
            for q in shared_by:
                self.needs[q].add(group)
        self.steps: list[tuple[int, int]] = []
        self._share()

    def _share(self) -> None:
        together = Counter(p for wanted in self.needs for p in combinations(sorted(wanted), 2))
        heap = [(-n, p) for p, n in together.items() if n > 1]
        heapq.heapify(heap)
        while heap:
            n, pair = heapq.heappop(heap)
            if together[pair] != -n:  # an old figure; the present one is looked at in its turn
                if together[pair] > 1:
                    heapq.heappush(heap, (-together[pair], pair))
                continue
            new = len(self.groups) + len(self.steps)
            self.steps.append(pair)
            changed = set()
            for wanted in self.needs:
                if wanted.issuperset(pair):
                    wanted.difference_update(pair)
                    for other in wanted:
                        for old in pair:
                            together[min(old, other), max(old, other)] -= 1
                        together[other, new] += 1
                        changed.add((other, new))
                    wanted.add(new)
            del together[pair]
            for p in changed:
                if together[p] > 1:
                    heapq.heappush(heap, (-together[p], p))

    def __call__(self, values: np.ndarray) -> np.ndarray:
        """A row of sums for each query, from a row of ``values`` for each term."""
        sums = np.empty((len(self.groups) + len(self.steps), values.shape[1]), dtype=values.dtype)
        for i, group in enumerate(self.groups):
            np.add.reduce(values[group], axis=0, out=sums[i])
        for i, (a, b) in enumerate(self.steps, len(self.groups)):
            np.add(sums[a], sums[b], out=sums[i])
        return np.stack([np.add.reduce(sums[list(wanted)], axis=0) for wanted in self.needs])


def _counted(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, times``: the words of each text, and how often it has those in ``numbers``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, _DOCUMENTS):
                part = b.slice(at, _DOCUMENTS)
                sizes, found = [], []
                for i, text in enumerate(part.column(1).to_pylist()):
                    words = terms(text)
                    sizes.append(len(words))
                    own = np.fromiter((numbers.get(w, -1) for w in words), np.int64, len(words))
                    found.append(own[own >= 0] + i * len(numbers))
                keys, times = np.unique(np.concatenate(found), return_counts=True)
                ends = np.searchsorted(keys, np.arange(len(sizes) + 1) * len(numbers))
                ends = pa.array(ends, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.array(keys % max(1, len(numbers)), pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))],
                    ["doc_id", "n", "terms", "times"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as binary) text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, times array<int>")


class _Best:
    """The ``k`` best rows of each query so far."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.rows = np.zeros((0, 3), dtype=np.int64)  # query, -score, doc_id
        self.least = np.ones(queries, dtype=np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        query, doc = np.nonzero(scores >= self.least[:, None])
        rows = np.concatenate([self.rows, np.stack([query, -scores[query, doc], ids[doc]], 1)])
        rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
        first = np.searchsorted(rows[:, 0], np.arange(len(self.least) + 1))
        rank = np.arange(len(rows)) - first[rows[:, 0]]
        full = np.flatnonzero(np.diff(first) >= self.k)
        self.least[full] = -rows[first[full] + self.k - 1, 1]
        self.rows = rows[rank < self.k]


def _best_of(docs: DataFrame, queries: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    numbers = {t: i for i, t in enumerate(sorted({t for _, wanted in queries for t in wanted}))}
    counted = stored(_counted(docs, numbers), "query_terms")
    total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    n_docs, n_words = int(total[0]), int(total[1])
    weights = np.zeros(len(numbers), dtype=np.int64)
    for term, df in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        weights[term] = floor(1000 * log((2 * n_docs + 2) / (2 * df + 1)))
    sums = SharedSums([{numbers[t] for t in wanted} for _, wanted in queries])
    ids = np.array([q for q, _ in queries], dtype=np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(ids), k)
        for b in batches:
            for at in range(0, b.num_rows, _DOCUMENTS):
                part = b.slice(at, _DOCUMENTS)
                per_doc = np.diff(part.column(2).offsets.to_numpy())
                doc = np.repeat(np.arange(part.num_rows), per_doc)
                term, times = (part.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                length = 100 - 50 + 50 * part.column(1).to_numpy() * n_docs // max(1, n_words)
                values = np.zeros((len(numbers), part.num_rows), dtype=np.int64)
                values[term, doc] = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
                best.add(sums(values), part.column(0).to_numpy())
        query, score_, found = best.rows.T
        yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(found), pa.array(-score_)],
                                         ["item_id", "doc_id", "score"])

    return counted.where("doc_id is not null and size(terms) > 0").mapInArrow(
        score, "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents of ``docs`` (``doc_id, text``) that score highest for each of ``items`` (``item_id, text``).

    A document scores for every different word that it shares with the item: more
    if few documents have the word, if it has it often, and if it is short.  All
    scores are whole numbers.  Returns ``item_id, rank`` (from 1), ``doc_id, score``;
    equal scores are ranked by ``doc_id``, and only those above 0 at all.

    Null and empty texts have no words.  Documents without an id count in the
    statistics but aren't returned.  Rows of ``items`` that share an id are one
    item with the words of all; those without an id are left out.
    """
    rows = stored(items.where("item_id is not null and text is not null")
                  .select(F.col("item_id").cast("long"), "text").distinct(), "queries")
    parts = max(1, -(-rows.select("item_id").distinct().count() // QUERIES_AT_ONCE))
    found = None
    for part in range(parts):  # so many passes; what reaches the driver at once is bounded
        wanted: dict[int, dict[bytes, None]] = {}
        for r in rows.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toLocalIterator():
            if len(r.text) > QUERY_CHARACTERS:
                raise ValueError(f"the text of item {r.item_id} is too long for a query")
            wanted.setdefault(r.item_id, {}).update(dict.fromkeys(terms(r.text)))
        queries = [(q, list(w)) for q, w in sorted(wanted.items()) if w]
        if queries:
            best = _best_of(docs, queries, k)
            found = best if found is None else found.union(best)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
