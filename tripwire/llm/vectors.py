"""Links between vectors, and their nearest neighbours, without approximation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.llm.components import components
from tripwire.llm.storage import stored

#: Vectors in a block; a task holds two blocks.
BLOCK_ROWS = 8192
#: Products looked at together.
STRIP_ROWS = 512


def is_sound(vector: str) -> Column:
    """The vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                               & (F.abs(x) < float("inf"))), F.lit(False)) & (F.size(vector) > 0)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Arrow lists of one length as a matrix."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


class Quantised:
    """Unit vectors in steps of 1/127, with what that takes from each.

    For unit vectors x and y with quantised forms x' and y' and errors
    e = |x - x'| and f = |y - y'|, the product x.y differs from x'.y' by at most
    |x.(y - y')| + |(x - x').y'| <= f + e (1 + f).
    """

    def __init__(self, vectors: np.ndarray):
        v = vectors.astype(np.float64)
        v = v / np.abs(v).max(axis=1, keepdims=True)  # neither squares nor their sum overflow then
        self.exact = v / np.linalg.norm(v, axis=1, keepdims=True)
        steps = np.rint(self.exact * 127).astype(np.int8)
        self.error = np.linalg.norm(self.exact - steps / 127.0, axis=1) + 1e-12
        # Sums of products of such steps are whole numbers that 32-bit floats hold exactly up to
        # 1,000 dimensions; matrix products in them are much faster than in bytes.
        self.steps = steps.astype(np.float32 if v.shape[1] <= 1000 else np.float64)


def linked(a: Quantised, b: Quantised, least: float, strip: int = STRIP_ROWS):
    """For each strip of ``a``: its first row, then the rows and columns of pairs with cosine >= ``least``."""
    loose = a.error.max() + b.error.max() * (1 + a.error.max())
    for at in range(0, len(a.steps), strip):
        products = a.steps[at:at + strip] @ b.steps.T
        i, j = np.nonzero(products >= (least - loose) * 127 * 127 - 1e-3)
        near = products[i, j].astype(np.float64) / (127 * 127)
        bound = b.error[j] + a.error[at + i] * (1 + b.error[j])
        sure = near - bound >= least
        ask = np.flatnonzero(~sure & (near + bound >= least))
        for k in range(0, len(ask), 1 << 16):  # these alone need full precision
            part = ask[k:k + (1 << 16)]
            sure[part] = np.einsum("nd,nd->n", a.exact[at + i[part]], b.exact[j[part]]) >= least
        yield at, i[sure], j[sure]


def near_duplicates(vectors: DataFrame, least: float = 0.9, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links between vectors (``vec_id, embedding``) with a cosine of at least ``least``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id that links lead to) and ``kept`` (it is the
    component's own).  Every pair of different vectors of equal length is looked
    at, in tiles of two blocks; equal vectors are one, with a count.  Vectors
    that are null, empty, zero or hold null or non-finite components link with
    nothing.  Ids should be unique; rows that repeat an id count as vectors of
    their own and share its result.
    """
    rows = vectors.select("vec_id", "embedding")
    sound = rows.where(F.col("vec_id").isNotNull() & is_sound("embedding")
                       & F.exists("embedding", lambda x: x != 0))
    # One row for each different vector.  Copies link with each other and share the rest.
    classes = stored(sound.groupBy("embedding").agg(F.min("vec_id").alias("first"),
                                                    F.count("*").alias("copies")), "vector_classes")
    blocks = max(1, -(-classes.count() // block_rows))
    own = F.pmod(F.xxhash64("first"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    tiles = (classes.withColumn("block", own).withColumn("_other", other)
             .withColumn("low", F.least("block", "_other"))
             .withColumn("high", F.greatest("block", "_other"))
             .withColumn("length", F.size("embedding")).drop("_other"))

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        low, high = key[1].as_py(), key[2].as_py()
        ids, copies, block = (table.column(c).to_numpy() for c in ("first", "copies", "block"))
        parts = [np.flatnonzero(block == low), np.flatnonzero(block == high)]
        quantised = Quantised(matrix(table.column("embedding")))
        a, b = (_part(quantised, p) for p in parts)
        links, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        for at, i, j in linked(a, b, least) if len(parts[0]) and len(parts[1]) else ():
            i, j = parts[0][at + i], parts[1][j]
            if low == high:  # each pair comes twice, and each vector with itself
                i, j = i[i != j], j[i != j]
            np.add.at(links, i, copies[j])
            if low != high:
                np.add.at(links, j, copies[i])
            _join(root, i, j)
        touched = links > 0
        smallest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(smallest, root, ids)
        return pa.table({"vec_id": ids[touched], "links": links[touched],
                         "with": smallest[root][touched]})

    found = stored(tiles.groupBy("length", "low", "high").applyInArrow(
        compare, "vec_id long, links long, with long"), "vector_links")
    counts = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("vec_id").alias("a"), F.col("with").alias("b")))
    classes = (classes.join(counts, "first", "left")
               .join(joined.withColumnRenamed("node", "first"), "first", "left")
               .select("embedding", "copies", "links", F.coalesce("component", "first").alias("component")))
    members = sound.join(classes, "embedding").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component")
    alone = (rows.where(~(F.col("vec_id").isNotNull() & is_sound("embedding")
                          & F.exists("embedding", lambda x: x != 0)) | F.col("vec_id").isNull()
                        | F.col("embedding").isNull())
             .select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component")))
    return members.union(alone).select(
        "vec_id", "n_links", F.col("component").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.col("component")).alias("kept"))


def _part(q: Quantised, rows: np.ndarray) -> Quantised:
    part = object.__new__(Quantised)
    part.exact, part.error, part.steps = q.exact[rows], q.error[rows], q.steps[rows]
    return part


def _join(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give the ends of all pairs (sorted by ``i``) one root, and what was joined to them too."""
    starts = np.flatnonzero(np.r_[True, i[1:] != i[:-1]]) if len(i) else []
    for row, others in zip(i[starts], np.split(j, starts[1:]), strict=True) if len(i) else ():
        there = np.unique(np.append(root[others], root[row]))
        if len(there) > 1:
            root[np.isin(root, there)] = there[0]


class BallTree:
    """Balls around ever smaller groups of vectors; bounds hold for inner products."""

    def __init__(self, points: np.ndarray, leaf: int = 256):
        self.levels: list[list[np.ndarray]] = [[np.arange(len(points))]]
        while max(map(len, self.levels[-1])) > leaf:
            self.levels.append([half for g in self.levels[-1] for half in self._halves(points, g)])
        self.balls = []
        for groups in self.levels:
            centre = np.stack([points[g].mean(axis=0) for g in groups])
            radius = np.array([np.linalg.norm(points[g] - c, axis=1).max()
                               for g, c in zip(groups, centre, strict=True)])
            self.balls.append((centre, radius * (1 + 1e-9)))

    @staticmethod
    def _halves(points: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split at the median of the line between two far points."""
        p = points[group]
        a = p[np.linalg.norm(p - p[0], axis=1).argmax()]
        b = p[np.linalg.norm(p - a, axis=1).argmax()]
        order = group[np.argsort(p @ (b - a), kind="stable")]
        return order[:len(order) // 2], order[len(order) // 2:]

    def leaves(self, queries: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """The bound of each leaf for each query; minus infinity below a ball that can't reach ``floor``."""
        norms = np.linalg.norm(queries, axis=1)[:, None]
        bounds = np.full((len(queries), 1), np.inf)
        for depth, (centre, radius) in enumerate(self.balls):
            if depth:
                bounds = np.repeat(bounds, 2, axis=1)
            here = queries @ centre.T + norms * radius
            bounds = np.minimum(bounds, here + 1e-6 * np.abs(here) + 1e-6)
            bounds[bounds < floor[:, None]] = -np.inf
        return bounds


def search(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
           floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of ``points`` for each query that may reach its ``floor``: rows, ids, scores."""
    order = np.argsort(ids, kind="stable")
    ids, points = ids[order], points[order]
    tree = BallTree(points)
    bounds = tree.leaves(queries, floor)
    visits = np.argsort(-bounds, axis=1, kind="stable")
    kth = floor.astype(np.float64).copy()
    best = np.full((len(queries), k), -np.inf)
    whose = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for turn in range(visits.shape[1]):
        leaf = visits[active, turn]
        alive = (bounds[active, leaf] >= kth[active]) & (bounds[active, leaf] > -np.inf)
        active, leaf = active[alive], leaf[alive]
        if not len(active):
            break
        for at in np.unique(leaf):
            rows, members = active[leaf == at], np.sort(tree.levels[-1][at])
            scores = queries[rows] @ points[members].T
            scores[ids[members][None, :] == query_ids[rows][:, None]] = -np.inf
            scores = np.concatenate([best[rows], scores], axis=1)
            names = np.concatenate([whose[rows], np.broadcast_to(ids[members], (len(rows), len(members)))], axis=1)
            top = np.lexsort((names, -scores), axis=1)[:, :k]
            best[rows] = np.take_along_axis(scores, top, axis=1)
            whose[rows] = np.take_along_axis(names, top, axis=1)
            kth[rows] = np.maximum(kth[rows], best[rows, -1])
    row, place = np.nonzero(best > -np.inf)
    return row, whose[row, place], best[row, place]


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, shard_rows: int = BLOCK_ROWS,
                 query_rows: int = 4096) -> DataFrame:
    """The ``k`` other vectors with the highest inner product for each row where ``is_query``.

    ``vectors`` has ``vec_id`` (unique) and ``vector``, whole numbers whose products
    stay below 2^53.  Returns ``query_id, rank, vec_id, score``; ties go to the
    smaller id, and only vectors of the query's length are compared.  A shard of
    the vectors is searched as one ball tree.  Each query first searches the
    shard that it lies in; the k-th score found there is its floor in all others.
    """
    rows = stored(vectors.withColumn("is_query", is_query), "search_vectors")
    n, m = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, groups = max(1, -(-n // shard_rows)), max(1, -(-m // query_rows))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    group = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int")
    length = F.size("vector").alias("length")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    there = rows.select(shard.alias("shard"), every(groups).alias("group"), length, "vec_id",
                        "vector", F.lit(None).cast("double").alias("floor"))
    asked = rows.where("is_query").withColumn("own", shard)

    def look(table: pa.Table) -> pa.Table:
        floor = table.column("floor").to_pandas().to_numpy()
        ids, points = table.column("vec_id").to_numpy(), matrix(table.column("vector")).astype(np.float64)
        q = ~np.isnan(floor)
        out = ([], [], [])
        if q.any() and not q.all():
            row, found, score = search(ids[~q], points[~q], ids[q], points[q], floor[q], k)
            out = (ids[q][row], found, score.astype(np.int64))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(c, pa.int64()) for c in out),
                                 strict=True)))

    def searched(queries: DataFrame) -> DataFrame:
        return there.unionByName(queries).groupBy("shard", "group", "length").applyInArrow(
            look, "query_id long, vec_id long, score long")

    lowest = F.lit(float("-inf"))
    own = stored(searched(asked.select(F.col("own").alias("shard"), group.alias("group"), length,
                                       "vec_id", "vector", lowest.alias("floor"))), "own_shard")
    floors = (own.groupBy(F.col("query_id").alias("vec_id"))
              .agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("found")))
    others = (asked.join(floors, "vec_id", "left").withColumn("shard", every(shards))
              .where("shard != own")
              .select("shard", group.alias("group"), length, "vec_id", "vector",
                      F.coalesce("found", lowest).alias("floor")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (own.union(searched(others)).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
