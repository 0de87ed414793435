"""Vector operators against comparisons of all pairs; the vectors are made up for the test."""

import numpy as np

from tierload.llm import near_vectors, neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def table(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + 0.04 * rng.normal(size=16)).astype("f4").tolist(), int(i % 6 > 2), "x") for i in range(240)]
    rows += [(1000 + i, rows[5][1], rows[5][2], "x") for i in range(30)]  # exact copies
    rows += [(2000, None, 1, "x"), (2001, [0.0] * 16, 1, "x"), (2002, [None] + [1.0] * 15, 1, "x"), (2003, [float("nan")] * 16, 1, "x"), (2004, rows[5][1], None, "x")]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_near_vectors(spark):
    rows, frame = table(spark)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vector_groups(frame).collect()}
    usable = [r for r in rows if r[0] < 2000]
    v = np.array([r[1] for r in usable])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    labels, ids = np.array([r[2] for r in usable]), np.array([r[0] for r in usable])
    linked = (v @ v.T >= 0.98) & (labels[:, None] == labels)
    group = ids.copy()
    for _ in ids:
        group = np.where(linked, group, 10**6).min(1)
    want = {int(i): (int(n) - 1, int(g), bool(i == g)) for i, n, g in zip(ids, linked.sum(1), group)}
    assert found == want | {i: (0, i, True) for i in range(2000, 2005)}
    assert near_vectors.near_vector_groups(frame.limit(0)).count() == 0


def test_links_at_the_edge_of_a_block_count_once():
    """Pairs whose distance in a block is the block's share of the budget, give or take a rounding error."""
    rng = np.random.default_rng(8)
    budget, turn = near_vectors.block_budget(16, 0.98), near_vectors.rotation(16)
    vectors = []
    for i in range(200):
        a = rng.normal(size=16)
        a /= np.linalg.norm(a)
        step = rng.normal(size=(2, 8)) * [[1], [0.5]]
        step[0] *= np.sqrt(budget + (i - 100) * 1e-11) / np.linalg.norm(step[0])
        step[1] *= 0.9 * np.sqrt(budget) / np.linalg.norm(step[1])
        vectors += [a, a + turn @ step.ravel()]
    v = np.array(vectors)
    exact = v / np.linalg.norm(v, axis=1, keepdims=True)
    want = (np.triu(exact @ exact.T, 1) >= 0.98).sum()
    found = sum(len(near_vectors.local_links(v, v, block, 0.98, True)[0]) for block in range(2))
    halves = [(v[:200], v[:200], True), (v[200:], v[200:], True), (v[200:], v[:200], False)]
    # One block compares the vectors as one tile, the other as two.
    split = sum(len(near_vectors.local_links(a, b, 1, 0.98, same)[0]) for a, b, same in halves)
    assert found == want == len(near_vectors.local_links(v, v, 0, 0.98, True)[0]) + split


def test_neighbours_equal_brute_force(spark):
    rows, frame = table(spark)
    found = {(r.query_id, r["rank"]): r.vec_id for r in neighbours.nearest_neighbours(frame, every=20, k=5).collect()}
    usable = [r for r in rows if r[0] < 2000 or r[0] == 2004]
    v, ids = np.array([r[1] for r in usable]), np.array([r[0] for r in usable])
    want = {}
    for q in np.flatnonzero(ids % 20 == 0):
        distance = np.sqrt(((v - v[q]) ** 2).sum(1))
        distance[q] = np.inf
        want |= {(int(ids[q]), rank): int(ids[i]) for rank, i in enumerate(np.lexsort((ids, distance))[:5], 1)}
    assert found == want


def test_hilbert_curve_visits_neighbouring_cells():
    points = np.array([(x, y) for x in range(16) for y in range(16)])
    keys = neighbours.hilbert_keys(points, bits=4)
    assert sorted(keys) == [*range(256)]
    steps = np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1)
    assert (steps == 1).all()
