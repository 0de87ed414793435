"""Whitened principal components of embeddings, found by contour integration.

The covariance is summed up by Spark and is small: one row per dimension. Its largest eigenvalues are fenced in by
counting how many lie above a bound (the signs of a symmetric factorisation tell). Complex shifted solves at points around that interval then filter random vectors down to the
eigenvectors inside it (the FEAST method), a Rayleigh-Ritz step separates them, and the count shows that none was missed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierload.llm.common import map_rows, read_table, store

COMPONENTS = 4
#: Embedding entries are kept in so many steps per unit.
STEPS_PER_UNIT = 256
#: Points of the quadrature on the half circle, and passes of the filter at most.
POINTS = 8
PASSES = 50
#: Eigenvalues below this share of the largest are rounding errors of zero.
ZERO_SHARE = 1e-12
LARGEST_LONG = 2**63 - 1


class Whitening(NamedTuple):
    """Fitted on ``n`` different vectors with the exact sums ``sums``; ``components`` holds one unit vector per column."""

    n: int
    sums: tuple[int, ...]
    variances: np.ndarray
    components: np.ndarray
    total: float
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean, exact, then divided by ``n``."""
        exact = vectors.astype(object) * self.n - np.array(self.sums, object) if self.wide(vectors) else vectors * self.n - np.array(self.sums, "i8")
        return exact.astype("f8") / self.n

    def wide(self, vectors: np.ndarray) -> bool:
        """Whether products with these vectors could exceed 64 bits."""
        largest = max(int(np.abs(vectors).max(initial=0)), -(-max(map(abs, self.sums), default=0) // self.n))
        return 4 * len(self.sums) * (2 * largest * self.n + 2) ** 2 > LARGEST_LONG

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """The exact sum of squares of ``n`` times each distance from the mean; None where it needs more than 64 bits."""
        kind = object if self.wide(vectors) else "i8"
        squares = ((vectors.astype(kind) * self.n - np.array(self.sums, kind)) ** 2).sum(1).tolist()
        return [int(s) if s <= LARGEST_LONG else None for s in squares]


def count_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``bound``: the positive pivots of its factorisation, with pivots of one or two rows."""
    left = matrix - bound * np.eye(len(matrix))
    above = 0
    while len(left):
        diagonal = np.abs(np.diag(left))
        i = int(diagonal.argmax())
        beside = np.abs(left - np.diag(np.diag(left)))
        p, q = np.unravel_index(beside.argmax(), left.shape)
        rows = [i] if diagonal[i] >= 0.64 * beside[p, q] else [int(p), int(q)]
        pivot = left[np.ix_(rows, rows)]
        if len(rows) == 1 and pivot[0, 0] == 0:
            return above  # all that is left is zero
        above += int(pivot[0, 0] > 0) if len(rows) == 1 else 1  # a pair of rows has one eigenvalue of each sign
        rest = np.delete(np.arange(len(left)), rows)
        across = left[np.ix_(rest, rows)]
        left = left[np.ix_(rest, rest)] - across @ np.linalg.solve(pivot, across.T)
    return above


def fence(matrix: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """An interval with the ``wanted`` largest eigenvalues, as few others as its lower end can keep out, and how many that are."""
    high = float(np.abs(matrix).sum(1).max()) * 1.01
    low, above = 0.0, high  # at least ``wanted`` exceed low, fewer exceed above
    most = count_above(matrix, high * ZERO_SHARE)
    if most <= wanted:
        return high * ZERO_SHARE, high, most
    while above - low > 1e-9 * high:
        middle = (low + above) / 2
        n = count_above(matrix, middle)
        if n == wanted:
            return middle, high, n
        low, above = (middle, above) if n > wanted else (low, middle)
    return low, high, count_above(matrix, low)


def largest_components(matrix: np.ndarray, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns; fewer if the others are zero.

    Equal eigenvalues have no eigenvectors of their own; any that are orthogonal are given.
    """
    size = len(matrix)
    low, high, inside = fence(matrix, wanted) if size and matrix.any() else (0.0, 0.0, 0)
    if not inside:
        return np.zeros(0), np.zeros((size, 0))
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    angles = np.pi / 2 * (1 - nodes)  # the upper half; the lower one gives the conjugates
    centre, radius = (low + high) / 2, (high - low) / 2
    points = centre + radius * np.exp(1j * angles)
    basis = np.random.default_rng(size).normal(size=(size, min(size, 2 * inside + 8)))
    solved = [(w * radius * np.exp(1j * a) / 2, np.linalg.inv(z * np.eye(size) - matrix)) for w, a, z in zip(weights, angles, points)]
    for _ in range(PASSES):
        filtered = sum((factor * (inverse @ basis)).real for factor, inverse in solved)
        orthogonal, _ = np.linalg.qr(filtered)
        values, turn = np.linalg.eigh(orthogonal.T @ matrix @ orthogonal)
        basis, values = orthogonal @ turn[:, ::-1], values[::-1]
        error = np.abs(matrix @ basis[:, :inside] - basis[:, :inside] * values[:inside]).max()
        if error <= 4e-15 * high:
            break
    if int((values > low).sum()) < inside:
        raise ArithmeticError(f"{inside} eigenvalues lie above {low}, but fewer were found")
    found = min(wanted, inside)
    return values[:found], basis[:, :found] / np.linalg.norm(basis[:, :found], axis=0)


def whole_steps(table: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id``, ``dims`` and ``steps``: each entry as a whole number of steps, rounded down; vectors that are null or hold null or non-finite entries go."""
    entry = F.transform(column, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT))
    usable = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return table.where(F.col(column).isNotNull() & usable).select("vec_id", F.size(column).alias("dims"), entry.alias("steps"))


def covariance(vectors: DataFrame, centre, size: int) -> np.ndarray:
    """Sum over all rows (steps) of the outer product of ``centre(rows)`` with itself; Spark adds up the tasks' matrices entry by entry."""

    def run(steps):
        rows = centre(np.array(steps, "i8").reshape(len(steps), -1))
        product = rows.T @ rows
        yield np.repeat(np.arange(size), size), np.tile(np.arange(size), size), product.ravel()

    total = np.zeros((size, size))
    for r in map_rows(vectors.select("steps"), run, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
        total[r["i"], r["j"]] = r["v"]
    return total


def fit_whitening(different: DataFrame, dims: int, components: int = COMPONENTS) -> Whitening:
    """Fit on rows (steps) of ``dims`` entries each, which should be different from each other and stored, as they are read four times."""
    sums = different.select(F.posexplode("steps").alias("at", "x")).groupBy("at").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n")).collect()
    n = sums[0]["n"]
    first = Whitening(n, tuple(int(r["s"]) for r in sorted(sums, key=lambda r: r["at"])), np.ones(dims), np.eye(dims), 0.0)
    matrix = covariance(different, first.centred, dims) / n
    values, vectors = largest_components((matrix + matrix.T) / 2, components)
    fitted = first._replace(variances=values, components=vectors, total=float(np.trace(matrix)))
    if not len(values):
        return fitted
    error = np.abs(covariance(different, fitted.whiten, len(values)) / n - np.eye(len(values))).max()
    return fitted._replace(identity_error=float(error))


def whiten_vectors(table: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Rows (vec_id, component, n, deviation, whitened, explained, identity_error) for every usable vector of ``table`` (vec_id, embedding).

    The fit counts equal vectors once; repeated rows still give repeated rows. Vectors of different lengths are fitted apart. Components with no
    variance are left out, so a single vector gives no rows. A ``deviation`` beyond 64 bits is null.
    """
    rows = store(whole_steps(table).where("dims > 0"), "vector-steps")
    different = store(rows.select("dims", "steps").distinct(), "different-vectors")
    models = {r["dims"]: fit_whitening(different.where(F.col("dims") == r["dims"]), r["dims"], components) for r in different.select("dims").distinct().collect()}

    def run(ids, dims, steps):
        for size in set(dims):
            model = models[size]
            own = [i for i, d in enumerate(dims) if d == size]
            vectors = np.array([steps[i] for i in own], "i8")
            k = len(model.variances)
            repeat = [i for i in own for _ in range(k)]
            deviations = [d for d in model.deviations(vectors) for _ in range(k)]
            explained = np.tile(model.variances / model.total, len(own)) if k else []
            yield [ids[i] for i in repeat], [*range(1, k + 1)] * len(own), [model.n] * len(repeat), deviations, model.whiten(vectors).ravel(), explained, [model.identity_error] * len(repeat)

    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return map_rows(rows.select("vec_id", "dims", "steps"), run, schema)


def whitened_vectors_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whiten_vectors(read_table(spark, sf_dir, "embeddings"))
