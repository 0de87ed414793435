"""Embedding vectors in tiles: bounded stretches of a sorted order that tasks compare as matrices."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierload.llm.common import map_rows, small_batches

TILE_ROWS = 512
#: Tile rows handed to Python at once; a tile of 64 dimensions takes a quarter of a megabyte.
TILES_PER_BATCH = 16


@contextmanager
def tile_batches(spark: SparkSession) -> Iterator[None]:
    """Small Arrow batches while tiles are computed."""
    small_batches(spark, TILES_PER_BATCH)
    try:
        yield
    finally:
        small_batches(spark)


def usable_vectors(table: DataFrame, *columns: str) -> DataFrame:
    """``columns`` plus ``dims`` and ``vector`` (float64 in binary form), without vectors that are null, zero or hold null or non-finite components."""

    def run(*values):
        *rest, vectors = values
        arrays = [np.array(v if v is not None else [], "f8") for v in vectors]
        keep = [i for i, v in enumerate(arrays) if v.any() and np.isfinite(v).all()]
        yield [*([c[i] for i in keep] for c in rest), [len(arrays[i]) for i in keep], [arrays[i].tobytes() for i in keep]]

    kinds = dict(table.dtypes)
    schema = ", ".join(f"{c} {kinds[c]}" for c in columns)
    return map_rows(table.select(*columns, "embedding"), run, f"{schema}, dims int, vector binary")


def rotation(dims: int, seed: int = 0) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng([dims, seed]).normal(size=(dims, dims)))
    return q * np.sign(np.diag(r))


def matrix(data: bytes, dims: int) -> np.ndarray:
    return np.frombuffer(data, "f8").reshape(-1, dims)


def cut_tiles(rows: DataFrame, group: list[str], at: str) -> DataFrame:
    """Cut rows (group..., at, dims, id, copies, vector), sorted by ``at`` within a group, into tiles of at most ``TILE_ROWS``.

    A group of any size is range-partitioned over many tasks.
    """
    kinds = dict(rows.dtypes)
    keys = [*group, "dims"]
    schema = ", ".join(f"{c} {kinds[c]}" for c in keys)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def tile() -> pd.DataFrame:
            t = pd.concat(held)
            held.clear()
            head = t.iloc[[0]][keys].reset_index(drop=True)
            return head.assign(lo=t[at].iloc[0], hi=t[at].iloc[-1], ids=[t["id"].to_numpy()], copies=[t["copies"].to_numpy()], vectors=[b"".join(t["vector"])])

        for frame in frames:
            for _, part in frame.groupby(keys, sort=False, dropna=False):
                if held and (held[-1][keys].iloc[0].tolist() != part[keys].iloc[0].tolist()):
                    yield tile()
                for i in range(0, len(part), TILE_ROWS):
                    held.append(part.iloc[i : i + TILE_ROWS])
                    if sum(map(len, held)) >= TILE_ROWS:
                        yield tile()
        if held:
            yield tile()

    tiles = rows.repartitionByRange(*keys, at).sortWithinPartitions(*keys, at)
    tiles = tiles.mapInPandas(run, f"{schema}, lo double, hi double, ids array<long>, copies array<long>, vectors binary")
    return tiles.withColumn("tile", F.monotonically_increasing_id())
