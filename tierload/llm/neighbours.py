"""Nearest neighbours of query vectors along shifted space-filling curves, followed by an exact check.

Vectors are projected to a few dimensions and ordered along several Hilbert curves, each with its own rotation and shift.
Range-partitioned tiles of a curve hold neighbours in its order; a query's neighbours in its tiles are merged over the curves and
ranked on the original vectors. That gives a radius within which the true neighbours lie; tiles whose bounding ball reaches into it are then
searched too, so recall is complete.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierload.llm.common import map_rows, read_table, store
from tierload.llm.vectors import cut_tiles, matrix, rotation, tile_batches, usable_vectors

CURVES = 4
AXES = 4
BITS = 15
FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions along the Hilbert curve of whole-numbered points (rows, axes) below 2**bits."""
    x = points.T.astype("i8").copy()
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            inside = (x[i] & bit) != 0
            swap = np.where(inside, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inside, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> level & 1
    return key


def curve_keys(vectors: np.ndarray, curve: int, scale: float) -> np.ndarray:
    """Hilbert positions of projected vectors on one rotated and shifted curve."""
    axes = min(AXES, vectors.shape[1])
    spread = vectors @ rotation(vectors.shape[1], curve + 1)[:, :axes] / scale
    shift = np.random.default_rng(curve).uniform(-0.25, 0.25, axes)
    inside = np.clip(np.tanh(spread) * 0.7 + shift, -1, 1)
    return hilbert_keys(((inside + 1) / 2 * (2**BITS - 1)).astype("i8"))


def nearest(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows nearest to ``query``, smaller ids first among equals, without the query's own id."""
    score = np.sqrt(((vectors - query) ** 2).sum(1))
    score[ids == own] = np.inf
    if len(ids) > k:
        near = np.flatnonzero(score <= np.partition(score, k - 1)[k - 1])
    else:
        near = np.arange(len(ids))
    near = near[np.lexsort((ids[near], score[near]))][:k]
    near = near[score[near] < np.inf]
    return ids[near], score[near]


def nearest_neighbours(table: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): for each vec_id divisible by ``every`` its ``k`` nearest other rows.

    Score is the Euclidean distance of the original vectors in double precision; ties go to the smaller vec_id. Vectors that are null, zero
    or hold null or non-finite components take no part, and vectors of different length are never compared. With fewer other rows than ``k``, all are returned.
    """
    spark = table.sparkSession
    usable = store(usable_vectors(table, "vec_id"), "vectors")

    def sizes(dims, vectors):
        yield [float(np.square(np.frombuffer(v, "f8")).mean()) for v in vectors],

    scale = map_rows(usable.select("dims", "vector"), sizes, "s double").agg(F.sqrt(F.avg("s"))).first()[0] or 1.0

    def place(ids, dims, vectors):
        for d in sorted(set(dims)):
            rows = [i for i, x in enumerate(dims) if x == d]
            points = matrix(b"".join(vectors[i] for i in rows), d)
            for curve in range(CURVES):
                keys = curve_keys(points, curve, scale).astype("f8")
                n = len(rows)
                yield [curve] * n, keys, [d] * n, [ids[i] for i in rows], [1] * n, [vectors[i] for i in rows]

    placed = map_rows(usable, place, "curve int, at double, dims int, id long, copies long, vector binary")

    def around(dims, ids, vectors):
        for d, i, v in zip(dims, ids, vectors):
            i, points = np.array(i), matrix(v, d)
            for q in np.flatnonzero(i % every == 0):
                near, score = nearest(points[q], i[q], i, points, k)
                yield np.full(len(near), i[q]), near, score

    def ball(tiles, dims, ids, vectors):
        centres = [matrix(v, d).mean(0) for v, d in zip(vectors, dims)]
        radii = [float(np.sqrt(((matrix(v, d) - c) ** 2).sum(1)).max()) for v, d, c in zip(vectors, dims, centres)]
        yield tiles, dims, [c.tobytes() for c in centres], radii

    def reached(query_ids, query_tiles, queries, limits, tiles, centres, radii):
        keep = []
        for i in range(len(tiles)):
            gap = np.sqrt(((np.frombuffer(queries[i], "f8") - np.frombuffer(centres[i], "f8")) ** 2).sum()) - radii[i]
            if limits[i] is None or gap <= limits[i] * (1 + 1e-9):
                keep.append(i)
        yield [query_ids[i] for i in keep], [queries[i] for i in keep], [tiles[i] for i in keep]

    def search(dims, ids, vectors, query_ids, queries):
        for d, i, v, own, asked in zip(dims, ids, vectors, query_ids, queries):
            i, points = np.array(i), matrix(v, d)
            for q, query in zip(own, asked):
                near, score = nearest(np.frombuffer(query, "f8"), q, i, points, k)
                yield np.full(len(near), q), near, score

    with tile_batches(spark):
        tiles = store(cut_tiles(placed, ["curve"], "at"), "curve-tiles")
        found = store(map_rows(tiles.select("dims", "ids", "vectors"), around, FOUND), "curve-neighbours")
        balls = store(map_rows(tiles.where("curve = 0").select("tile", "dims", "ids", "vectors"), ball, "tile long, dims int, centre binary, radius double"), "tile-balls")

    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    merged = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select("query_id", F.col("score").alias("limit"))
    queries = usable.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id").join(merged, "query_id", "left")
    # The stated queries against one row per tile, not per vector.
    reach = queries.join(balls, "dims").select("query_id", "dims", "vector", "limit", "tile", "centre", "radius")
    reach = map_rows(reach, reached, "query_id long, query binary, tile long")
    # At most TILE_ROWS queries meet a tile at once.
    reach = reach.withColumn("part", F.floor(F.col("query_id") / (every * 512))).groupBy("tile", "part").agg(F.collect_list("query_id").alias("query_ids"), F.collect_list("query").alias("queries"))
    with tile_batches(spark):
        asked = tiles.where("curve = 0").join(reach, "tile").select("dims", "ids", "vectors", "query_ids", "queries")
        exact = store(map_rows(asked, search, FOUND), "exact-neighbours")
    ranked = found.union(exact).distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def neighbours_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest_neighbours(read_table(spark, sf_dir, "embeddings"))
