"""Exact self-join of documents on the Jaccard similarity of their word n-grams, and the groups it forms.

The join is size-aware. Each set is ordered with widely shared n-grams last, so that two similar sets must share
n-grams near the front. Small sets enumerate all pairs of their front n-grams (subsets of a fixed size), which match only sets
that share both. Large sets scan the inverted lists of single front n-grams. The boundary between small and large is the
one of least estimated cost.

Fronts are a little longer than one common n-gram asks for, so that similar sets must share several. Most documents that share
an n-gram by chance share too few, and are left out before any text is looked at.

A list with many near copies of one text would give a quadratic number of pairs. So long lists first compare their members with
one leader only; members already connected need no comparison with each other. Only lists with members not yet connected go on to
the next round. What is left in the end is compared pair by pair, so no connection is lost.
"""

from __future__ import annotations

from hashlib import blake2b
from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierload.llm.common import ROWS_PER_BATCH, WordTable, map_rows, read_table, small_table, store
from tierload.llm.components import connected_components

#: An n-gram is widely shared if so many documents are seen to hold it. Only the most shared ones are told to every task; which ones
#: they are changes the work to be done, never the result.
COMMON_DOCUMENTS = 16
COMMON_LIMIT = 500_000
#: Small sets never have more n-grams than this: the number of front pairs grows with the square of the size.
SMALL_LIMIT = 64
#: For each so many n-grams of a set, its front is one n-gram longer, and a similar set must share one more of them.
SPARE_SIZE = 64
#: The order of n-grams is learned from about so many documents.
SURVEYED = 60_000
#: Lists with so many members at most are compared pair by pair at once.
SHORT_LIST = 4
LEADER_ROUNDS = 6
#: After the first round, lists differ in their leaders: copies that differ from one leader are often near another.
LEADERS = 16
PAIRS_PER_ENTRY = 2


def hash_word(word: bytes) -> int:
    return int.from_bytes(blake2b(word, digest_size=8).digest(), "little")


HASHES = WordTable(hash_word)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word n-grams, ASCII letters in lower case.

    Fewer words than ``size`` form one n-gram together; no words form none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if len(words) < size:
        return np.array([hash_word(b" ".join(words))] if words else [], "u8").view("i8")
    hashes = np.fromiter(map(HASHES.__getitem__, words), "u8", len(words))
    n = len(words) - size + 1
    mixed = hashes[:n].copy()
    for i in range(1, size):
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        mixed += hashes[i : i + n]
    return np.unique(mixed.view("i8"))


def set_id(shingles: np.ndarray) -> int:
    """One id for all texts with the same n-grams."""
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


class Similarity:
    """Jaccard similarity of at least ``percent`` / 100, in whole numbers."""

    def __init__(self, percent: int):
        self.percent = percent

    def front(self, n: int) -> int:
        """How many n-grams of a set of ``n`` must be looked at to meet one that a similar set has at its front too."""
        return n + (-self.percent * n // 100) + 1

    def long_front(self, n: int) -> int:
        return self.front(n) + n // SPARE_SIZE

    def shares_enough(self) -> str:
        """A condition on a set of ``n`` n-grams with ``shared`` ones at its long front. It is false only if no other set can be similar."""
        return f"shared > floor(floor({self.percent} * n / 100) / {SPARE_SIZE})"

    def unshared(self) -> str:
        """How many n-grams at the long front of such a set no other set has there."""
        return f"n + floor(-{self.percent} * n / 100) + 1 + floor(n / {SPARE_SIZE}) - shared"

    def may_hold(self, a: bytes, b: bytes, sizes: int) -> bool:
        """False only if the parities show that the sets, of ``sizes`` n-grams together, differ too much."""
        x, y = sorted((np.frombuffer(a, "u1"), np.frombuffer(b, "u1")), key=len)
        while len(y) > len(x):
            y = y[: len(y) // 2] ^ y[len(y) // 2 :]
        return int(np.bitwise_count(x ^ y).sum()) * (100 + self.percent) <= (100 - self.percent) * sizes

    def pair_fits(self, bits: bool) -> str:
        """A condition on two entries of a list, the second with names ending in 2, that all similar pairs meet in one of their lists.

        Neither what comes before the first n-gram they share nor the bins of different parity (looked at with ``bits``) may exceed the n-grams in which they can differ.
        """
        differ = f"{100 - self.percent} * (n + n2)"
        fits = f"100 * least(n, n2) >= {self.percent} * greatest(n, n2) and {100 + self.percent} * (place + place2) <= {differ}"
        odd = " + ".join(f"bit_count({b} ^ {b}2)" for b in BITS)
        return f"{fits} and {100 + self.percent} * ({odd}) <= {differ}" if bits else fits

    def holds(self, a: np.ndarray, b: np.ndarray) -> bool:
        both = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * both >= self.percent * (len(a) + len(b) - both)


def parities(shingles: np.ndarray) -> bytes:
    """Whether an odd number of n-grams falls in each bin; there are half to one times as many bins as n-grams.

    Two sets differ in at least as many n-grams as they have bins of different parity.
    """
    bins = 1 << max(6, (len(shingles) - 1).bit_length() - 1)
    return np.packbits((np.bincount(shingles & (bins - 1), minlength=bins) & 1).astype(bool)).tobytes()


def signed_sets(docs: DataFrame, size: int, similar: Similarity, common: np.ndarray, boundary: int) -> DataFrame:
    """Rows (doc_id, node, n, pairs, sigs): the id and size of each document's set, and what it must share with a similar one.

    The first ``pairs`` of ``sigs`` stand for pairs of n-grams, the others for single ones in their order. A batch gives them once for each different set.
    """
    shared = docs.sparkSession.sparkContext.broadcast(np.sort(common))

    def sign(s: np.ndarray) -> tuple[int, np.ndarray]:
        n = len(s)
        wide = np.isin(s, shared.value, assume_unique=True)
        s = np.concatenate([s[~wide], s[wide]])
        own = [s[:0]]
        if n <= boundary:
            front = s[: similar.front(n) + 1].view("u8")
            first, second = np.array([*combinations(range(len(front)), 2)], int).T
            a, b = np.minimum(front[first], front[second]), np.maximum(front[first], front[second])
            own.append((a * np.uint64(0x9E3779B97F4A7C15) ^ b).view("i8"))
        pairs = len(own[-1])
        if 100 * n > similar.percent * boundary:  # it can be similar to a large set
            own.append(s[: similar.long_front(n)])
        return pairs, np.concatenate(own)

    def run(doc_ids, texts):
        nodes, sizes, pairs, sigs = [], [], [], []
        seen = set()
        for text in texts:
            s = shingle_set(text, size)
            nodes.append(set_id(s) if len(s) else None)
            sizes.append(len(s))
            new = len(s) > 1 and nodes[-1] not in seen
            seen.add(nodes[-1])
            count, own = sign(s) if new else (0, None)
            pairs.append(count)
            sigs.append(own)
        yield doc_ids, nodes, sizes, pairs, sigs

    return map_rows(docs.select("doc_id", "text"), run, "doc_id long, node long, n int, pairs int, sigs array<long>")


def shared_lists(signed: DataFrame) -> DataFrame:
    """Rows (sig, node, n, place) for what several different sets have. ``place`` is the number of n-grams of the set that come before; for pairs of n-grams it is 0."""
    entries = signed.select("node", "n", "pairs", F.posexplode("sigs").alias("at", "sig"))
    entries = entries.select("sig", "node", "n", F.greatest(F.col("at") - F.col("pairs"), F.lit(0)).alias("place"))
    members = Window.partitionBy("sig")
    entries = entries.select("*", F.min("node").over(members).alias("lo"), F.max("node").over(members).alias("hi"))
    return entries.where("lo < hi").select("sig", "node", "n", "place").distinct()


def survey(docs: DataFrame, size: int, similar: Similarity, share: float) -> DataFrame:
    """Rows (kind, a, b, c): ``common`` = n-gram, documents; ``cost`` = set size, documents, list entries. Only a share of the batches is looked at."""

    def run(texts):
        if not texts or hash_word((texts[0] or "").encode("utf-8", "replace")) >= share * 2**64:
            return
        sets = [s for s in (shingle_set(t, size) for t in {*texts}) if len(s)]
        distinct = {set_id(s): s for s in sets}
        if not distinct:
            return
        values, counts = np.unique(np.concatenate([*distinct.values()]), return_counts=True)
        wide = counts >= 2
        rows = [("common", v, n, 0) for v, n in zip(values[wide].tolist(), counts[wide].tolist())]
        costs: dict[int, list[int]] = {}
        for s in distinct.values():
            if 1 < len(s) <= SMALL_LIMIT:
                at = np.searchsorted(values, s)
                cost = costs.setdefault(len(s), [0, 0])
                cost[0] += 1
                cost[1] += int(np.sort(counts[at])[: similar.front(len(s))].sum())
        rows += [("cost", n, d, e) for n, (d, e) in costs.items()]
        if rows:
            yield [*zip(*rows)]

    return map_rows(docs.select("text"), run, "kind string, a long, b long, c long")


def list_entries(sets: int, entries: int, size: int, scale: float, similar: Similarity) -> float:
    """About how many entries the lists of so many sets' front n-grams hold in the whole table.

    ``entries`` counts them within batches, where each set meets itself and, of those that share the n-gram, one in ``scale``.
    """
    own = sets * similar.front(size)
    return own + (entries - own) * scale


def cheapest_boundary(costs: dict[int, tuple[int, float]], similar: Similarity) -> int:
    """The largest size of small sets, so that enumerated pairs of small sets and list entries of large ones are fewest together."""
    total = {0: sum(entries for _, entries in costs.values())}
    pairs = scanned = 0
    for n in sorted(costs):
        pairs += costs[n][0] * comb(similar.front(n) + 1, 2)
        scanned += costs[n][1]
        total[n] = pairs + total[0] - scanned
    return min(total, key=lambda n: (total[n], n))


BITS = [f"bits{i}" for i in range(8)]


def sets_of(docs: DataFrame, size: int) -> DataFrame:
    """Rows (node, size, parities, text, bits0 to bits7) for documents (node, text). The text takes less room than the set, which is soon built again.

    The eight whole numbers hold the parities of 512 bins, for a first look at pairs. Texts whose id
    belongs to another text too are told apart by the set, and rows repeated within a batch count once.
    """

    def run(nodes, texts):
        found = {}
        for node, text in zip(nodes, texts):
            if node not in found and set_id(s := shingle_set(text, size)) == node:
                found[node] = s, text
        nodes, sets, texts = [*found], [s for s, _ in found.values()], [t for _, t in found.values()]
        odd = np.array([np.bincount(s & 511, minlength=512) & 1 for s in sets], bool).reshape(-1, 512)
        yield nodes, [*map(len, sets)], [*map(parities, sets)], texts, *np.packbits(odd, axis=1).view("i8").T

    return map_rows(docs.select("node", "text"), run, "node long, size int, parities binary, text string, " + ", ".join(f"{b} long" for b in BITS))


def verified(pairs: DataFrame, sets: DataFrame, size: int, similar: Similarity) -> DataFrame:
    """Those (a, b) pairs whose sets are similar. Parities sort out most others before whole texts are moved."""

    def sift(a, b, size_a, size_b, first, second):
        keep = [i for i in range(len(a)) if similar.may_hold(first[i], second[i], size_a[i] + size_b[i])]
        yield [a[i] for i in keep], [b[i] for i in keep]

    def run(a, b, first, second):
        built = {node: shingle_set(text, size) for node, text in {**dict(zip(a, first)), **dict(zip(b, second))}.items()}
        keep = [similar.holds(built[x], built[y]) for x, y in zip(a, b)]
        yield [x for x, k in zip(a, keep) if k], [x for x, k in zip(b, keep) if k]

    first = sets.select(F.col("node").alias("a"), F.col("size").alias("n_a"), F.col("parities").alias("x"))
    second = sets.select(F.col("node").alias("b"), F.col("size").alias("n_b"), F.col("parities").alias("y"))
    pairs = map_rows(pairs.join(second, "b").join(first, "a").select("a", "b", "n_a", "n_b", "x", "y"), sift, "a long, b long")
    # Stored, so that no task runs both functions at once, each in a Python process of its own.
    pairs = store(pairs, "likely-pairs")
    first = sets.select(F.col("node").alias("a"), F.col("text").alias("x"))
    second = sets.select(F.col("node").alias("b"), F.col("text").alias("y"))
    return map_rows(pairs.join(second, "b").join(first, "a").select("a", "b", "x", "y"), run, "a long, b long")


def different_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("node", "node2").alias("a"), F.greatest("node", "node2").alias("b")).distinct()


def first_pairs(lists: DataFrame, similar: Similarity) -> DataFrame:
    """Pairs (a, b) that may be similar: all of short lists; of others, each member and the leader.

    The leader is the member with the fewest n-grams of its own, as a text is nearer to its altered copies than they are to each other.
    """
    members = Window.partitionBy("sig")
    entry = F.struct("node", "n", "place")
    later = F.array_compact(F.array(*(F.lead(entry, i).over(members.orderBy("node")) for i in range(1, SHORT_LIST))))
    leader = F.min(F.struct("own", F.xxhash64("node").alias("h"), entry.alias("entry"))).over(members)["entry"]
    met = lists.select("*", later.alias("later"), leader.alias("leader"), F.count("*").over(members).alias("m"))
    met = met.select("node", "n", "place", F.explode(F.when(F.col("m") <= SHORT_LIST, F.col("later")).otherwise(F.array("leader"))).alias("other"))
    met = met.select("node", "n", "place", *(F.col("other")[c].alias(f"{c}2") for c in ("node", "n", "place")))
    return different_pairs(met.where("node != node2").where(similar.pair_fits(bits=False)))


def open_lists(lists: DataFrame, components: DataFrame) -> DataFrame:
    """The long lists whose members are not all connected, with each member's component and the ``main`` one, which has most members."""
    known = components.withColumnRenamed("component", "found")
    lists = lists.join(known, "node", "left").withColumn("component", F.coalesce("found", "node")).drop("found")
    parts = lists.groupBy("sig", "component").agg(F.count("*").alias("k")).groupBy("sig")
    parts = parts.agg(F.sum("k").alias("m"), F.sum(F.col("k") * F.col("k")).alias("k2"), F.max(F.struct("k", "component"))["component"].alias("main"))
    return lists.join(parts.where(f"m > {SHORT_LIST} and k2 < m * m"), "sig")


def connect(lists: DataFrame, sets: DataFrame, size: int, similar: Similarity) -> DataFrame:
    """Components (node, component) of the similar sets among the members of ``lists``."""
    components = connected_components(store(verified(first_pairs(lists, similar), sets, size, similar), "similar-sets"))
    columns = ["node", "n", "place", "component", *BITS]
    lists = lists.select("sig", "node", "n", "place")
    before = float("inf")
    for turn in range(1, LEADER_ROUNDS + 1):
        left = open_lists(lists, components)
        left = store(left.join(sets.select("node", *BITS), "node") if turn == 1 else left, "open-lists")
        entries, promised = left.agg(F.count("*"), F.sum((F.col("m") * F.col("m") - F.col("k2")) / (2 * F.col("m")))).first()
        if not entries:
            break
        last = promised <= PAIRS_PER_ENTRY * entries or promised > before / 2 or turn == LEADER_ROUNDS
        before = promised
        if last:
            pairs = left.join(left.select("sig", *(F.col(c).alias(f"{c}2") for c in columns)), "sig").where("component < component2")
        else:
            order = F.struct(F.xxhash64("node", F.lit(turn), F.pmod("sig", F.lit(LEADERS))).alias("h"), *(F.col(c).alias(f"{c}2") for c in columns))
            leader = F.min(F.when(F.col("component") == F.col("main"), order)).over(Window.partitionBy("sig"))
            pairs = left.withColumn("leader", leader).select("*", "leader.*").where("component != component2")
        found = store(verified(different_pairs(pairs.where(similar.pair_fits(bits=True))), sets, size, similar), "similar-sets")
        components = connected_components(found.union(components))
        if last:
            break
        lists = left.select("sig", "node", "n", "place", *BITS)
    return components


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id) for every document.

    Documents link when the Jaccard similarity of their sets of ``size``-word n-grams is at least ``percent`` / 100; component_id is
    the smallest doc_id reachable by links, itself included. A document without words links with nothing. Repeated rows link
    with each other; a null doc_id never becomes a component_id of others unless the group has no other id.
    """
    similar = Similarity(percent)
    total = docs.count()
    seen = store(survey(docs, size, similar, SURVEYED / max(1, total)), "set-survey", "kind")
    common = seen.where("kind = 'common'").groupBy("a").agg(F.sum("b").alias("docs")).where(F.col("docs") >= COMMON_DOCUMENTS)
    common = common.orderBy(F.desc("docs"), "a").limit(COMMON_LIMIT).select("a").toPandas()["a"].to_numpy("i8")
    scale = max(1.0, total / ROWS_PER_BATCH)
    costs = {r["a"]: (r["d"], list_entries(r["d"], r["e"], r["a"], scale, similar)) for r in seen.where("kind = 'cost'").groupBy("a").agg(F.sum("b").alias("d"), F.sum("c").alias("e")).collect()}

    signed = store(signed_sets(docs, size, similar, common, cheapest_boundary(costs, similar)), "signed-sets")
    rows = signed.select("doc_id", "node", F.col("n").cast("long").alias("n_shingles"))
    nodes = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))

    lists = store(shared_lists(signed), "shared-lists")
    likely = lists.groupBy("node", "n").agg(F.count("*").alias("shared")).where(similar.shares_enough())
    likely = store(likely.select("node", F.expr(similar.unshared()).alias("own")).join(nodes, "node"), "likely-sets")
    texts = docs.select("doc_id", "text").join(likely.select("node", F.col("doc_id").alias("_id")), F.col("doc_id") == F.col("_id")).select("node", "text")
    lists = store(lists.join(likely.select("node", "own"), "node"), "likely-lists")
    components = connect(lists, store(sets_of(texts, size), "likely-texts"), size, similar)

    grouped = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(least, "component").select("node", "component_id")
    return rows.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copies_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies: 4-word n-grams, Jaccard similarity of 0.85 or more."""
    return similar_groups(read_table(spark, sf_dir, "documents"), size=4, percent=85)
