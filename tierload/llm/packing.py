"""Packing tokenized documents into fixed-length training sequences by bin completion.

Only the number of pieces of each length matters to the plan, so the search works on a histogram with one
entry per possible length, however many documents there are. For the largest piece left it enumerates the
undominated fillings of the remaining room, prunes by waste against the best filling so far, starts from the
best-fit filling, and repeats the winner as often as its lengths last. If that takes more sequences than a lower bound, branch and
bound across sequences packs the worst ones anew. Spark numbers the pieces of each length
and gives each its place in the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierload.llm.bpe import codec, vocabulary_path
from tierload.llm.common import map_rows, read_table, small_table, store

SEQUENCE_LENGTH = 2048
#: Fillings looked at for one sequence before the best so far is taken.
SEARCH_STEPS = 2000
#: How many of the worst sequences are packed anew together, and the branches looked at each time.
REPACKED = (4, 8, 16, 32)
REPACK_STEPS = 5000


def best_fit(room: int, counts: dict[int, int], lengths: list[int]) -> list[int]:
    """Fill ``room`` with the longest piece that still fits, again and again."""
    filling, used = [], {}
    at = bisect_right(lengths, room) - 1
    while at >= 0 and room:
        length = lengths[at]
        if length <= room and used.get(length, 0) < counts[length]:
            filling.append(length)
            used[length] = used.get(length, 0) + 1
            room -= length
        else:
            at -= 1
    return filling


def complete(room: int, counts: dict[int, int], lengths: list[int], steps: int = SEARCH_STEPS) -> list[int]:
    """The undominated filling of ``room`` with the least waste, long pieces first among equals.

    It starts from the best-fit filling and takes each better one that ``fillings`` finds. ``lengths`` is sorted and holds the keys of
    ``counts`` above 0.
    """
    best = best_fit(room, counts, lengths)
    waste = room - sum(best)
    for filling in fillings(room, counts, lengths, lambda: waste - 1, steps) if waste else ():
        best, waste = list(filling), room - sum(filling)
        if not waste:
            break
    return best


def fillings(room: int, counts: dict[int, int], lengths: list[int], spare: Callable[[], int], steps: int) -> Iterator[tuple[int, ...]]:
    """Undominated fillings of ``room`` that waste at most ``spare()``, which may fall meanwhile; long pieces come first.

    A filling that leaves room for a piece still to hand is dominated by the one with that piece added.
    """
    stack = [(bisect_right(lengths, room) - 1, room, ())]
    smallest = lengths[0] if lengths else room + 1
    while stack and steps:
        steps -= 1
        at, free, filling = stack.pop()
        if at < 0 or free < smallest:
            if free <= spare() and not any(x <= free and filling.count(x) < counts[x] for x in lengths[: bisect_right(lengths, free)]):
                yield filling
            continue
        length = lengths[at]
        # Pushed last, so tried first: one more piece of this length; then the next shorter length.
        stack.append((at - 1, free, filling))
        if length <= free and filling.count(length) < counts[length]:
            stack.append((min(at, bisect_right(lengths, free - length)), free - length, (*filling, length)))


def fewest_sequences(histogram: dict[int, int], capacity: int = SEQUENCE_LENGTH) -> int:
    """A number of sequences that no packing can go below.

    Pieces of more than half a sequence need one each; those of at least ``k`` tokens share only what room is left beside the large ones
    that have so much.
    """
    lengths = sorted(histogram)
    half = bisect_right(lengths, capacity // 2)
    large = lengths[half:]
    least = 0
    for k in (0, *lengths[:half]):
        roomy = [x for x in large if x <= capacity - k]
        small = sum(x * histogram[x] for x in lengths[:half] if x >= k)
        free = sum((capacity - x) * histogram[x] for x in roomy)
        least = max(least, sum(histogram[x] for x in large) + max(0, -(-(small - free) // capacity)))
    return least


def search(counts: Counter[int], sequences: int, capacity: int, steps: int = REPACK_STEPS) -> list[list[int]] | None:
    """Pack all pieces into so many sequences by branch and bound, or None if that is impossible or not found in ``steps``.

    Each sequence takes the largest piece left and one undominated filling of its remaining room, the fullest first. A branch ends when
    its sequences waste more than all of them may together, or when the same pieces were left before.
    """
    failed = set()
    left = steps

    def branches(counts: Counter[int], spare: int) -> Iterator[tuple[list[int], Counter[int], int]]:
        largest = max(counts)
        others = counts - Counter([largest])
        room = capacity - largest
        for filling in sorted(fillings(room, others, sorted(others), lambda: spare, SEARCH_STEPS), key=sum, reverse=True):
            yield [largest, *filling], others - Counter(filling), spare - room + sum(filling)

    spare = sequences * capacity - sum(x * n for x, n in counts.items())
    if spare < 0:
        return None
    if not counts:
        return []
    path: list[list[int]] = []
    stack = [branches(counts, spare)]
    while stack and left:
        left -= 1
        found = next(stack[-1], None)
        if found is None:
            stack.pop()
            if path:
                path.pop()
            continue
        filling, rest, spare = found
        if not rest:
            return [*path, filling]
        key = frozenset(rest.items())
        if len(path) + 1 < sequences and key not in failed:
            failed.add(key)
            path.append(filling)
            stack.append(branches(rest, spare))
    return None


def repack(plan: list[tuple[int, list[int]]], histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Save sequences by packing those with the most waste anew, until the plan is proven best or the search finds no better one."""
    least = fewest_sequences(histogram, capacity)
    while sum(times for times, _ in plan) > least:
        for most in REPACKED:
            taken, room = [], most
            worst = sorted(plan, key=lambda p: sum(p[1]))
            for times, _ in worst:
                taken.append(min(times, room))
                room -= taken[-1]
            better = search(Counter(x for k, (_, filling) in zip(taken, worst) for x in k * filling), most - room - 1, capacity)
            if better is not None:
                # What helps once helps as often as the same sequences are there.
                again = min(times // k for k, (times, _) in zip(taken, worst) if k)
                left = [(times - k * again, filling) for k, (times, filling) in zip(taken, worst)]
                plan = [p for p in left if p[0]] + [(again, filling) for filling in better]
                break
            if room:
                return plan
        else:
            return plan
    return plan


def plan_packing(histogram: dict[int, int], capacity: int = SEQUENCE_LENGTH) -> list[tuple[int, list[int]]]:
    """Sequences as (how many, lengths in each) that together use every piece of the histogram once.

    Sequences are completed one by one, and then the worst are packed anew. ``fewest_sequences`` tells how far the plan can be from the best.
    """
    counts = {length: n for length, n in histogram.items() if n > 0}
    lengths = sorted(counts)
    plan = []
    while lengths:
        largest = lengths[-1]
        counts[largest] -= 1
        if not counts[largest]:
            lengths.pop()
        filling = [largest, *complete(capacity - largest, counts, lengths)]
        counts[largest] += 1
        if not lengths or lengths[-1] != largest:
            lengths.append(largest)
        need = {x: filling.count(x) for x in filling}
        times = min(counts[x] // k for x, k in need.items())
        plan.append((times, filling))
        for x, k in need.items():
            counts[x] -= times * k
            if not counts[x]:
                del counts[x]
                lengths.remove(x)
    return repack(plan, {length: n for length, n in histogram.items() if n > 0}, capacity)


def stretches(plan: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first rank, last rank, pieces per sequence, first sequence, first offset) that place every rank of every length."""
    taken: dict[int, int] = {}
    rows = []
    sequence = 0
    for times, filling in plan:
        offset = 0
        for length in dict.fromkeys(filling):
            k = filling.count(length)
            first = taken.get(length, 0)
            taken[length] = first + times * k
            rows.append((length, first, taken[length] - 1, k, sequence, offset))
            offset += k * length
        sequence += times
    return rows


def cut_pieces(docs: DataFrame, path: str, capacity: int = SEQUENCE_LENGTH, with_ids: bool = False) -> DataFrame:
    """Token pieces of each whole text plus a closing id 0: (doc_id, piece, start, length, ids_crc32[, ids]).

    Only documents longer than ``capacity`` are cut. A null or empty text is the closing id alone.
    """

    def run(doc_ids, texts):
        coder, rows = codec(path, library=True), []
        for doc_id, text in zip(doc_ids, texts):
            ids = coder.encode(text) + bytes(4)
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at : at + 4 * capacity]
                rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), *([np.frombuffer(part, "<u4").astype("i4")] if with_ids else [])))
        yield [*zip(*rows)]

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return map_rows(docs.select("doc_id", "text"), run, schema)


def rank_within_length(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0 without gaps.

    A length can hold a large share of all pieces, so each is numbered in shares, and the shares' sizes are added up.
    """
    shares = max(8, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    sizes = dealt.groupBy("length", "share").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece")
    numbered = dealt.withColumn("nth", F.row_number().over(within) - 1)
    return numbered.join(first, ["length", "share"]).withColumn("rank", F.col("first") + F.col("nth")).drop("share", "first", "nth")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it; sequences are filled from 0 without gaps.

    ``pieces`` needs doc_id, piece and length (1 to ``capacity``) and should be stored, as it is read twice. The driver
    gets one count per length. Repeated rows are packed once each.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    schema = "length long, first_rank long, last_rank long, k long, first_sequence long, first_offset long"
    places = small_table(pieces.sparkSession, stretches(plan_packing(histogram, capacity)), schema)
    # The plan's size is bounded by the number of lengths, not of pieces, so it can go to every executor.
    placed = rank_within_length(pieces).join(F.broadcast(places), "length").where("rank between first_rank and last_rank")
    sequence_id = F.expr("first_sequence + (rank - first_rank) div k")
    offset = F.expr("first_offset + (rank - first_rank) % k * length")
    return placed.select(*pieces.columns, sequence_id.alias("sequence_id"), offset.alias("offset"))


def pack_documents(docs: DataFrame, path: str, capacity: int = SEQUENCE_LENGTH, with_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack ``docs``; one row per piece with its ids' checksum and, if asked for, the ids."""
    return pack(store(cut_pieces(docs, path, capacity, with_ids), "pieces"), capacity)


def packed_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces and their places in 2048-token training sequences."""
    return pack_documents(read_table(spark, sf_dir, "documents"), vocabulary_path())
