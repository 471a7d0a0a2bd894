"""Near-copies among texts, by Order MinHash and banded alignment.

A text is its row of five-word shingles, each labelled with how often it has
occurred before.  A sketch takes the few labelled shingles with the smallest
hashes and keeps them in text order, so two texts share it only if they have
these shingles, as often, in the same order.  Texts that share a sketch meet in
a bucket, where each is aligned with one pivot; those that don't match it go on
under a longer key, so most links cost a bucket's rows and not its pairs.

Texts that share a form can be alike without matching the same pivot.  So all
texts of a bucket that isn't one group of copies meet again by their rarest
shingles: two texts can't be similar without sharing one of these.  They are
compared with a few texts of the largest group first, then with all texts of
other groups.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.llm import token_ids
from tripwire.llm.components import components
from tripwire.llm.storage import batches_of, result_of, stored

WORDS = 5
SIMILAR = 0.8
#: Sketches of a text, and labelled shingles in each.  Texts of similarity 0.8 share a given
#: sketch with a probability of about 0.8 ** 3, and none of them with one of under one in a million.
SKETCHES = 20
SHINGLES = 3
#: Neighbouring sketches that texts must share to meet, round by round.  Later rounds find large
#: groups of copies early, so that fewer pairs are left to meet by their rarest shingles.
RUNS = (1, 2, 3, 4, 6, 9, 14, SKETCHES)
#: Words whose hashes a worker keeps.
KEPT_WORDS = 200_000
#: Parts into which the texts that met one pivot are dealt.
PARTS = 16
#: Texts of the largest group that has a rare shingle with which others are compared first.
PIVOTS = 4
#: Texts, or pairs of them, that a task hands to Python at once.
BATCH = 512
_WORD = re.compile(r"\w+")
_SEEDS = (np.arange(1, SKETCHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[:, None]


class Shingles:
    """Hashes of the shingles of texts; a text of fewer than five words is one shingle."""

    def __init__(self) -> None:
        token_ids.forget()  # what this worker still keeps of texts it encoded earlier
        self.hashes: dict[str, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = _WORD.findall((text or "").lower())
        try:
            h = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        except KeyError:
            if len(self.hashes) > KEPT_WORDS:
                self.hashes.clear()
            self.hashes |= {w: zlib.crc32(w.encode()) for w in words}
            h = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        if not len(h):
            return h
        n = max(1, len(h) - WORDS + 1)
        out = np.zeros(n, dtype=np.uint64)
        for k in range(min(WORDS, len(h))):
            out = out * np.uint64(0x100000001B3) + _mixed(h[k:k + n])
        return _mixed(out)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(29))


def labelled(h: np.ndarray) -> np.ndarray:
    """Hashes that also tell how often the same shingle came before."""
    order = np.argsort(h, kind="stable")
    s = h[order]
    at = np.arange(len(h))
    first = np.maximum.accumulate(np.where(np.r_[True, s[1:] != s[:-1]], at, 0))
    out = h.copy()
    again = at > first
    out[order[again]] = _mixed(s[again] + (at - first)[again].astype(np.uint64))
    return out


def sketches(h: np.ndarray) -> np.ndarray:
    """The keys of a text: for each sketch a hash of its smallest labelled shingles in text order."""
    h = labelled(h)
    few = min(SHINGLES, len(h))
    rows = []
    for seeds in np.array_split(_SEEDS, 1 if len(h) < 50_000 else SKETCHES):
        values = _mixed(h[None, :] ^ seeds)
        chosen = np.empty((len(seeds), few), dtype=np.int64)
        for k in range(few):  # the next smallest; for so few this is faster than to partition
            chosen[:, k] = values.argmin(axis=1) if few < len(h) else k
            values[np.arange(len(seeds)), chosen[:, k]] = np.iinfo(np.uint64).max
        rows.append(h[np.sort(chosen, axis=1)])
    key = _SEEDS[:, 0].copy()
    for k in range(few):
        key = _mixed(key * np.uint64(0x100000001B3) ^ np.concatenate(rows)[:, k])
    return key


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles that align, as a share of all in either text; 0 if that is below ``least``.

    At a similarity of ``least`` only so many shingles can be without a partner,
    so partners are never further apart than that: the alignment stays in a band.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    total = len(a) + len(b)

    def share(n: int) -> float:
        return n / (total - n)

    _, i, j = np.intersect1d(labelled(a), labelled(b), assume_unique=True, return_indices=True)
    if share(len(i)) < least:  # no alignment can have more
        return 0.0
    ends: list[int] = []  # of the increasing runs of each length
    for place in j[np.argsort(i)].tolist():
        if not ends or place > ends[-1]:
            ends.append(place)
        else:
            ends[bisect_left(ends, place)] = place
    if share(len(ends)) >= least:
        return share(len(ends))
    band = int(total * (1 - least) / (1 + least)) + 1
    n = aligned(a, b, band)
    return share(n) if share(n) >= least else 0.0


def aligned(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """The longest common subsequence whose partners are at most ``band`` places apart."""
    best = np.zeros(len(b) + 1, dtype=np.int32)  # best[j]: of the rows so far and b[:j]
    for i, shingle in enumerate(a):
        low, high = max(0, i - band), min(len(b), i + band + 1)
        if low >= high:
            continue
        row = np.maximum(best[low + 1:high + 1], best[low:high] + (b[low:high] == shingle))
        best[low + 1:high + 1] = np.maximum.accumulate(np.maximum(row, best[low]))
        best[high + 1:high + 2] = np.maximum(best[high + 1:high + 2], best[high])
    return int(best.max())


def _sketched(docs: DataFrame) -> DataFrame:
    """``doc_id, copy, keys``: equal texts have equal ``copy``, a text without words no keys."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = Shingles()
        for b in batches:
            keys = []
            for text in b.column(2).to_pylist():
                h = of(text)
                keys.append(sketches(h).astype(np.int64) if len(h) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "copy", "keys"])

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.substring(F.sha1(text.cast("binary")), 1, 24).alias("copy"),
                       text.alias("text")).mapInArrow(sketch, "doc_id long, copy string, keys array<long>")


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``pairs`` (``a, b``) with ``similar``: whether their texts are."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, pivots = Shingles(), {}
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                out = []
                for b, left, right in zip(*(part.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
                    if b not in pivots:
                        if len(pivots) > 50:
                            pivots.clear()
                        pivots[b] = of(right)
                    out.append(similarity(of(left), pivots[b], least) >= least)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(out, pa.bool_())],
                                                 ["a", "b", "similar"])

    # Only texts of these pairs travel.  They are never broadcast, so the plan is the same for few and for many.
    own, pivot = (texts.join(pairs.select(F.col(side).alias("doc_id")).distinct(), "doc_id", "left_semi")
                  .select(F.col("doc_id").alias(side), F.col("text").alias(f"_{side}")) for side in ("a", "b"))
    return (pairs.join(own.hint("merge"), "a").join(pivot.hint("merge"), "b").select("a", "b", "_a", "_b")
            .mapInArrow(compare, "a long, b long, similar boolean"))


def _shingled(texts: DataFrame) -> DataFrame:
    """``doc_id, n, shingle``: a row for each of the ``n`` labelled shingles of a text."""
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = Shingles()
        for b in batches:
            for at in range(0, b.num_rows, 256):
                part = b.slice(at, 256)
                found = [labelled(of(text)).astype(np.int64) for text in part.column(1).to_pylist()]
                sizes = np.array([len(h) for h in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(part.column(0).to_numpy(), sizes)), pa.array(np.repeat(sizes, sizes)),
                     pa.array(np.concatenate(found))], ["doc_id", "n", "shingle"])

    return texts.select("doc_id", "text").mapInArrow(shingles, "doc_id long, n long, shingle long")


def _rare_shingles(texts: DataFrame, least: float) -> DataFrame:
    """``doc_id, n, rest, shingle``: the rarest shingles of each text, of which similar texts share one.

    Shingles are ranked from rare to common.  If the first one that two texts
    share has ``i`` others before it in a text of ``n``, they share at most
    ``rest = n - i``.
    """
    shingles = stored(_shingled(texts), "shingles")
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    # Windows sort rows in memory that Spark can spill; collected lists would be objects on the heap.
    rarest = Window.partitionBy("doc_id").orderBy("texts", "shingle")
    whole = rarest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = shingles.join(counts.hint("merge"), "shingle").select(
        "doc_id", "n", "shingle", (F.row_number().over(rarest) - 1).alias("pos"), F.count("*").over(whole).alias("shared"))
    alone = F.col("n") - F.col("shared")  # shingles that no other text has come first
    first = F.floor(F.col("n") * (1 - least) + 1e-6) + 1 - alone
    rare = ranked.where(F.col("pos") < first).select("doc_id", "n", (F.col("shared") - F.col("pos")).alias("rest"), "shingle")
    return stored(rare, "rare_shingles")


def _shared_by_groups(rare: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``rare`` whose shingle several ``groups`` (``node, component``) have.

    Adds ``component`` and ``in_largest``: whether that is the largest group with the shingle.
    """
    rare = (rare.join(groups.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id")))
    largest = (rare.groupBy("shingle", "component").count().groupBy("shingle")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("groups"))
               .where("groups > 1").drop("groups"))
    return stored(rare.join(largest.hint("merge"), "shingle")
                  .withColumn("in_largest", F.col("component") == F.col("largest")).drop("largest"), "rare_shared")


def _can_be_similar(s: str, t: str, least: float) -> Column:
    """Whether two rows of one shingle leave enough others to share."""
    return F.least(f"{s}.rest", f"{t}.rest") + 1e-6 >= (F.col(f"{s}.n") + F.col(f"{t}.n")) * (least / (1 + least))


def _pairs_with_largest(shared: DataFrame, least: float) -> DataFrame:
    """Pairs (``a, b``) of texts with a few of the largest group that has their shingle.

    A group that many texts belong to is so completed by a number of pairs in
    proportion to the texts.
    """
    rows = shared.withColumn("length", F.floor(F.log("n") / -math.log(least)))  # similar texts differ by one at most
    few = (rows.where("in_largest")
           .groupBy("shingle", "length", F.pmod(F.xxhash64("doc_id"), F.lit(PIVOTS)).alias("nth"))
           .agg(F.max_by(F.struct("doc_id", "n", "rest"), F.struct(F.col("rest") / F.col("n"), "doc_id")).alias("p"))
           .select("shingle", F.explode(F.array(*(F.col("length") + k for k in (-1, 0, 1)))).alias("length"), "p.*")).alias("p")
    others = rows.where("not in_largest").alias("s")
    return (others.join(few.hint("merge"), (F.col("s.shingle") == F.col("p.shingle"))
                        & (F.col("s.length") == F.col("p.length")) & _can_be_similar("s", "p", least))
            .select(F.greatest("s.doc_id", "p.doc_id").alias("a"), F.least("s.doc_id", "p.doc_id").alias("b"))
            .distinct())


def _pairs_between_groups(shared: DataFrame, least: float) -> DataFrame:
    """Pairs (``a, b``) of texts of different groups among which are all similar ones.

    The largest group that has a shingle isn't joined to itself.
    """
    short = (shared.where(F.col("rest") + 1e-6 >= F.col("n") * (2 * least / (1 + least)))
             .withColumn("side", F.explode(F.when(F.col("in_largest"), F.array(F.lit(0)))
                                           .otherwise(F.array(F.lit(0), F.lit(1)))))).alias("s")
    long = shared.withColumn("side", F.col("in_largest").cast("int")).alias("l")
    return (short.join(long.hint("merge"), (F.col("s.shingle") == F.col("l.shingle")) & (F.col("s.side") == F.col("l.side"))
                       & (F.col("s.component") != F.col("l.component"))
                       & (F.struct("s.n", "s.doc_id") < F.struct("l.n", "l.doc_id"))
                       & _can_be_similar("s", "l", least))
            .select(F.greatest("s.doc_id", "l.doc_id").alias("a"), F.least("s.doc_id", "l.doc_id").alias("b"))
            .distinct())


def near_copies(docs: DataFrame, least: float = SIMILAR) -> DataFrame:
    """Groups of documents (``doc_id, text``) that are copies of each other, or nearly so.

    Two texts are linked if at least ``least`` of their five-word shingles align;
    links of links are one group.  Returns ``doc_id``, ``group_id`` (the smallest
    id of the group) and ``kept`` (the document has that id).  Null and empty
    texts are copies of each other.  Rows with a null id are kept and have no
    group; rows that repeat an id and its text are one document.  An empty table
    gives an empty result, and texts of any length are compared whole.
    """
    with batches_of(docs.sparkSession, BATCH):
        return result_of(lambda: _near_copies(docs, least), "near_copies")


def _near_copies(docs: DataFrame, least: float) -> DataFrame:
    rows = stored(_sketched(docs.where(F.col("doc_id").isNotNull())), "sketches")
    classes = stored(rows.groupBy("copy").agg(F.min("doc_id").alias("first"),
                                              F.first("keys").alias("keys")), "text_classes")
    members = classes.select("first", F.posexplode("keys").alias("sketch", "key"))
    met, texts, compared, mixed = None, None, None, None
    for run in RUNS:
        if compared is not None:  # those that don't match their pivot meet again if they share more
            matched = compared.where("similar")
            members = (met.join(matched, (met["first"] == matched["a"]) & (met["pivot"] == matched["b"]), "left_anti")
                       .join(texts.select(F.col("doc_id").alias("first"), "keys"), "first")
                       .select("first", "sketch", F.xxhash64(F.slice(
                           F.concat("keys", "keys"), F.col("sketch") + 1, F.lit(run))).alias("key")))
        pivots = (members.groupBy("key").agg(F.min("first").alias("pivot"), F.max("first").alias("_last"))
                  .where("pivot < _last").drop("_last"))
        met = stored(members.join(pivots, "key").where("first != pivot").select("first", "sketch", "pivot"),
                     "bucket_members")
        if met.isEmpty():
            break
        if texts is None:  # the texts that meet others at all; later rounds need no more
            involved = met.select("first").union(met.select("pivot")).distinct().toDF("doc_id")
            keys = classes.select(F.col("first").alias("doc_id"), "keys").join(involved, "doc_id", "left_semi")
            texts = stored(docs.select("doc_id", "text").join(keys.hint("merge"), "doc_id")
                           .dropDuplicates(["doc_id"]), "candidate_texts")
        pairs = met.select(F.col("first").alias("a"), F.col("pivot").alias("b")).distinct()
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        now = stored(_verified(pairs, texts, least), "compared_pairs")
        if mixed is None:  # the texts of buckets that aren't one group of copies
            unlike = now.where("not similar").select(F.col("b").alias("pivot")).distinct()
            # A pivot may have met a great many texts, so these are dealt into parts.
            parts = unlike.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
            mixed = (met.withColumn("part", F.pmod(F.xxhash64("first"), F.lit(PARTS)).cast("int"))
                     .join(parts, ["pivot", "part"], "left_semi").select("first").union(unlike)
                     .distinct().toDF("doc_id"))
        compared = now if compared is None else compared.union(now)
    groups = None
    if compared is not None:
        groups = stored(components(compared.where("similar")), "groups")
        rare = _rare_shingles(texts.join(mixed, "doc_id", "left_semi"), least)
        for pairs_of in (_pairs_with_largest, _pairs_between_groups):
            pairs = pairs_of(_shared_by_groups(rare, groups), least).join(compared, ["a", "b"], "left_anti")
            now = stored(_verified(pairs, texts, least), "compared_pairs")
            compared = compared.union(now)
            groups = stored(components(groups.toDF("a", "b").union(now.where("similar").select("a", "b"))), "groups")
    named = classes.select("copy", "first")
    if groups is not None:
        named = named.join(groups, named["first"] == groups["node"], "left").select(
            "copy", F.coalesce("component", "first").alias("first"))
    known = rows.select("doc_id", "copy").join(named, "copy").select(
        "doc_id", F.col("first").alias("group_id"), (F.col("doc_id") == F.col("first")).alias("kept"))
    unknown = docs.where(F.col("doc_id").isNull()).select(
        "doc_id", F.lit(None).cast("long").alias("group_id"), F.lit(True).alias("kept"))
    return known.union(unknown)


def without_near_copies(docs: DataFrame, least: float = SIMILAR) -> DataFrame:
    """``docs`` with one document of each group of near-copies, the one with the smallest id."""
    found = near_copies(docs, least).where("doc_id is not null")
    kept = found.groupBy("doc_id").agg(F.every("kept").alias("kept")).where("kept").select("doc_id")
    # Texts are dealt by id once; rows that repeat an id are then side by side.
    known = (docs.join(kept.hint("merge"), "doc_id", "left_semi")
             .withColumn("_nth", F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id")))
             .where("_nth = 1"))
    return known.select(*docs.columns).union(docs.where(F.col("doc_id").isNull()))
