"""Near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors are rotated and split into blocks of a few dimensions. If two vectors lie within a squared distance D of each other, then
in at least one of B blocks they lie within D / B. So each block is range-joined under its share of the
distance, and every pair that any block lets through is compared exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierload.llm.common import map_rows, read_table, store
from tierload.llm.components import connected_components
from tierload.llm.vectors import cut_tiles, matrix, rotation, tile_batches, usable_vectors

MIN_COSINE = 0.98
BLOCK_DIMS = 8


def blocks_of(vectors: np.ndarray) -> np.ndarray:
    """Rotated unit vectors as (rows, blocks, dimensions of a block), the last block filled up with zeros.

    Sums run over one column after another, so a vector gets the same numbers to the last bit in whatever tile it stands.
    """
    n, dims = vectors.shape
    blocks = -(-dims // BLOCK_DIMS)
    out = np.zeros((n, blocks * BLOCK_DIMS))
    for column, turned in zip(vectors.T, rotation(dims)):
        out[:, :dims] += column[:, None] * turned
    out /= np.sqrt(sum(column * column for column in vectors.T))[:, None]
    return out.reshape(n, blocks, BLOCK_DIMS)


def gaps(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of blocks, the same for a pair in every tile and order."""
    apart = (x - y) ** 2
    return sum(apart[..., i] for i in range(BLOCK_DIMS))


def block_budget(dims: int, min_cosine: float) -> float:
    """A block's share of the squared distance between unit vectors, with room for rounding."""
    return (2 - 2 * min_cosine) / -(-dims // BLOCK_DIMS) + 1e-9


def local_links(a: np.ndarray, b: np.ndarray, block: int, min_cosine: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the linked pairs of two tiles, each pair in the first block that lets it through only."""
    x, y = blocks_of(a), blocks_of(b)
    budget = block_budget(a.shape[1], min_cosine)
    u, v = x[:, block], y[:, block]
    near = (u * u).sum(1)[:, None] + (v * v).sum(1) - 2 * u @ v.T <= budget + 1e-9
    i, j = np.nonzero(np.triu(near, 1) if same else near)
    keep = []
    for at in range(0, len(i), 65536):  # bounds the memory of tiles full of near copies
        s, t = i[at : at + 65536], j[at : at + 65536]
        cosine = (a[s] * b[t]).sum(1) / (np.linalg.norm(a, axis=1)[s] * np.linalg.norm(b, axis=1)[t])
        let_through = gaps(x[s, : block + 1], y[t, : block + 1]) <= budget
        keep.append((cosine >= min_cosine) & let_through[:, block] & ~let_through[:, :block].any(1))
    keep = np.concatenate(keep) if keep else np.zeros(0, bool)
    return i[keep], j[keep]


def near_vector_groups(table: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept) for every row of ``table`` (vec_id, embedding, label).

    Rows link if their labels are equal and not null and their cosine is at least ``min_cosine``. Vectors that are null, zero or hold null or
    non-finite components link with nothing, and so do vectors of different length. Links between a tile's
    vectors are counted where they are found and passed on as a spanning forest, so that a large group of near copies gives no more rows than members.
    """
    spark = table.sparkSession
    usable = store(usable_vectors(table.where("label is not null"), "vec_id", "label"), "vectors")
    members = usable.groupBy("label", "dims", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))

    def dealt(labels, dims, vectors, ids, copies):
        out = [[] for _ in range(7)]
        for row in zip(labels, dims, vectors, ids, copies):
            for block, first in enumerate(blocks_of(matrix(row[2], row[1]))[0, :, 0].tolist()):
                for column, value in zip(out, (row[0], block, first, row[1], row[3], row[4], row[2])):
                    column.append(value)
        yield out

    kind = dict(table.dtypes)["label"]
    rows = map_rows(members, dealt, f"label {kind}, block int, at double, dims int, id long, copies long, vector binary")

    def compare(dims, blocks, tile_a, tile_b, ids_a, ids_b, copies_a, copies_b, vectors_a, vectors_b):
        for d, block, s, t, ia, ib, ca, cb, va, vb in zip(dims, blocks, tile_a, tile_b, ids_a, ids_b, copies_a, copies_b, vectors_a, vectors_b):
            i, j = local_links(matrix(va, d), matrix(vb, d), block, min_cosine, s == t)
            if not len(i):
                continue
            ids, copies = (np.array(ia), np.array(ca)) if s == t else (np.array(ia + ib), np.array(ca + cb))
            j = j if s == t else j + len(ia)
            links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
            root = ids.copy()
            while True:
                least = root.copy()
                np.minimum.at(least, i, root[j])
                np.minimum.at(least, j, root[i])
                if (least == root).all():
                    break
                root = least
            linked = np.flatnonzero(links)
            yield ids[linked], root[linked], links[linked].astype("i8")

    with tile_batches(spark):
        tiles = store(cut_tiles(rows, ["label", "block"], "at"), "vector-tiles")
        ends = tiles.select("label", "block", "dims", "tile", "lo", "hi")
        other = ends.select("label", "block", "dims", F.col("tile").alias("tile_b"), F.col("lo").alias("lo_b"), F.col("hi").alias("hi_b"))
        reach = F.sqrt(F.lit(2 - 2 * min_cosine) / F.ceil(F.col("dims") / BLOCK_DIMS) + 2e-9)
        pairs = ends.join(other, ["label", "block", "dims"]).where("tile <= tile_b").where((F.col("lo_b") <= F.col("hi") + reach) & (F.col("hi_b") >= F.col("lo") - reach))
        a = tiles.select("tile", F.col("ids").alias("ids_a"), F.col("copies").alias("copies_a"), F.col("vectors").alias("vectors_a"))
        b = tiles.select(F.col("tile").alias("tile_b"), F.col("ids").alias("ids_b"), F.col("copies").alias("copies_b"), F.col("vectors").alias("vectors_b"))
        pairs = pairs.select("dims", "block", "tile", "tile_b").join(a, "tile").join(b, "tile_b")
        columns = ["dims", "block", "tile", "tile_b", "ids_a", "ids_b", "copies_a", "copies_b", "vectors_a", "vectors_b"]
        found = store(map_rows(pairs.select(*columns), compare, "id long, root long, links long"), "vector-links")

    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = members.join(counts, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("label", "dims", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    result = usable.join(named, ["label", "dims", "vector"]).select(F.col("vec_id").alias("_id"), "n_links", "component_id").dropDuplicates(["_id"])
    result = table.select("vec_id").join(result, F.col("vec_id") == F.col("_id"), "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def near_vectors_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of at least 0.98."""
    return near_vector_groups(read_table(spark, sf_dir, "embeddings"))
