"""Spelling variants: words of a corpus that differ by one character, grouped under the most frequent form.

Two words one edit apart agree in everything but a short stretch. So every word is filed under what is left of it without its first or its
second half, and only words filed together are compared. Each such list is sorted and scanned with an edit matrix whose rows belong to the letters
of the listed word: words that begin alike share rows, only the band around the diagonal is kept, and when all of a row exceeds one edit, the scan
skips every word with that beginning. Lists that too many words share are filed anew with shorter stretches left out.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierload.llm.common import arrow_schema, read_table, store

MIN_LENGTH = 5
MIN_COUNT = 3
#: One in so many occurrences is misspelt on purpose.
MISSPELT = 97
#: A form is at least so many times as frequent as its variant.
FORM_RATIO = 2
#: Lists of more words are split before they are scanned.
LIST_WORDS = 200
#: Words that a task counts before it hands them on.
HELD_WORDS = 400_000

#: Latin-1 letters as they are, but A to Z in lower case; everything else becomes a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def misspell(prefix: int, word: bytes) -> bytes:
    """The word, without one of its characters where its hash, begun with ``prefix``, is divisible by ``MISSPELT``."""
    h = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), prefix)
    if h % MISSPELT:
        return word
    at = h % len(word)
    return word[:at] + word[at + 1 :]


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Rows (word, n): how often each word of at least ``min_length`` characters stands in ``docs`` (doc_id, text).

    Words are runs of Latin letters, A to Z in lower case, some of them misspelt: which ones follows from doc_id and word alone. Rarer words
    than ``min_count`` are left out. Null texts have no words; a null doc_id counts as an empty one. Repeated rows count each time.
    """
    schema = "word string, n long"
    arrow = arrow_schema(schema)

    def batch_of(held: Counter) -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in held], type=arrow[0].type)
        return pa.RecordBatch.from_arrays([words, pa.array(held.values(), type=arrow[1].type)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                prefix = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word, n in Counter((text or "").encode("latin-1", "replace").translate(LETTERS).split()).items():
                    word = misspell(prefix, word)
                    if len(word) >= min_length:
                        held[word] += n
                if len(held) > HELD_WORDS:
                    yield batch_of(held)
                    held.clear()
        yield batch_of(held)

    counts = docs.select("doc_id", "text").mapInArrow(run, schema)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def band_steps() -> list[int]:
    """The next row of the edit matrix for each row and each way in which the next letter matches.

    Row d holds the edits between d letters of one word and d - 1, d and d + 1 letters of the other, where 2 stands for more than one: three digits
    of base 3. The letter may match the other word's letters under the three new cells: three bits, added to 8 times the row.
    """
    steps = []
    for row, match in product(product(range(3), repeat=3), product(range(2), repeat=3)):
        below, cells = (*row[1:], 2), [2]
        for old, up, same in zip(row, below, match):
            cells.append(min(old + 1 - same, up + 1, cells[-1] + 1, 2))
        steps.append(cells[1] * 9 + cells[2] * 3 + cells[3])
    return steps


STEPS = band_steps()
FIRST_ROW, EQUAL_ROW, DEAD_ROW = 2 * 9 + 1, 9 + 1, 26


def one_edit_apart(words: list[str]) -> Iterator[tuple[int, int, int]]:
    """Pairs (i, j, place) of a sorted list of different words that differ by one edit, and the place of the first difference."""
    shared = [len(commonprefix(pair)) for pair in zip(words, words[1:])]
    n = len(words)
    for i, word in enumerate(words):
        size = len(word)
        under = f" {word}  "
        rows = [FIRST_ROW] + [EQUAL_ROW] * size
        alike = size  # letters that all words up to the next share with this one
        j = i + 1
        while j < n:
            good = shared[j - 1]
            if good < alike:
                alike = good
            del rows[good + 1 :]  # the others belong to letters that the next word doesn't share
            good = len(rows) - 1
            row = rows[good]
            other = words[j]
            for letter in other[good : size + 1]:
                row = STEPS[8 * row + 4 * (under[good] == letter) + 2 * (under[good + 1] == letter) + (under[good + 2] == letter)]
                rows.append(row)
                good += 1
                if row == DEAD_ROW:
                    break
            j += 1
            if row == DEAD_ROW:
                while j < n and shared[j - 1] >= good:
                    j += 1
            elif -2 < (longer := len(other) - size) < 2 and row // (3, 9, 1)[longer] % 3 == 1:
                yield i, j - 1, alike


LIST = ["size", "start", "stop", "rest"]


def file_under(words: DataFrame, stretches: F.Column) -> DataFrame:
    """File each word (word, n) under what is left of it without each of the given stretches (size, start, stop).

    ``size`` is the length of the shorter word of a pair, so a word may be one character longer; its stretch is then longer too.
    """
    rows = words.select("word", "n", F.explode(stretches).alias("s")).select("word", "n", "s.*")
    tail = F.col("size") - F.col("stop")
    end = F.length("word") - tail  # of the stretch in this word
    rest = F.concat(F.substring("word", F.lit(1), F.col("start")), F.lit(" "), F.substring("word", end + 1, tail))
    return rows.select("word", "n", "size", "start", "stop", rest.alias("rest"), F.substring("word", F.col("start") + 1, end - F.col("start")).alias("part"))


def halves(size: F.Column, start: F.Column, stop: F.Column) -> F.Column:
    middle = F.floor((start + stop) / 2).cast("int")
    return F.array(*(F.struct(size.alias("size"), a.alias("start"), b.alias("stop")) for a, b in ((start, middle), (middle, stop))))


def word_lists(words: DataFrame, min_length: int = MIN_LENGTH, most: int = LIST_WORDS) -> DataFrame:
    """Rows (size, start, stop, rest, part, word, n): lists of words that agree outside one stretch. Each pair one edit apart meets in the list of its first difference.

    A list of more than ``most`` words is replaced by two with half the stretch each, down to single characters,
    where the alphabet bounds it.
    """
    size, none = F.length("word"), F.lit(0)
    both = F.when(size > min_length, F.concat(halves(size, none, size), halves(size - 1, none, size - 1))).otherwise(halves(size, none, size))
    filed, done = file_under(words, both), None
    while True:
        large = store(filed.groupBy(*LIST).count().where((F.col("count") > most) & (F.col("stop") - F.col("start") > 1)).select(*LIST), "large-lists")
        if large.isEmpty():
            return filed if done is None else done.unionByName(filed)
        small = filed.join(large, LIST, "left_anti").select(*filed.columns)
        done = small if done is None else done.unionByName(small)
        split = filed.join(large, LIST, "left_semi").withColumn("s", F.explode(halves(F.col("size"), F.col("start"), F.col("stop")))).select("word", "n", "s")
        filed = store(file_under(split, F.array("s")), "split-lists")


def near_words(words: DataFrame, min_length: int = MIN_LENGTH, most: int = LIST_WORDS) -> DataFrame:
    """Rows (word, n_near, best) for the words of ``words`` (word, n) with words one edit away: how many, and the most frequent as (-n, word), ties to the smaller word."""
    lists = word_lists(words, min_length, most).groupBy(*LIST).agg(F.sort_array(F.collect_list(F.struct("part", "word", "n"))).alias("words")).where("size(words) > 1")
    schema = "word string, n_near long, other_n long, other string"
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            lists = batch.column("words")
            parts, words, counts = (lists.flatten().field(c).to_pylist() for c in ("part", "word", "n"))
            ends = np.cumsum(lists.value_lengths().to_numpy()).tolist()
            for size, start, stop, first, last in zip(*(batch.column(c).to_pylist() for c in ("size", "start", "stop")), [0, *ends], ends):
                near: dict[int, list[int]] = {}
                for i, j, place in one_edit_apart(parts[first:last]):
                    i, j = first + i, first + j
                    if (start + place < stop or stop == size) and min(len(words[i]), len(words[j])) == size:
                        near.setdefault(i, []).append(j)
                        near.setdefault(j, []).append(i)
                for i, others in near.items():
                    out.append((words[i], len(others), *min((-counts[j], words[j]) for j in others)))
            yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip([*zip(*out)] or [()] * 4, arrow)], schema=arrow)

    found = lists.select("size", "start", "stop", "words").mapInArrow(run, schema)
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("other_n", "other")).alias("best"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """Rows (word, root): the last form reached from each word of ``forms`` (word, form).

    Each round doubles the steps taken. A form is at least twice as frequent as its word, so the steps end after the logarithm of the largest count.
    """
    roots = store(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = store(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, most: int = LIST_WORDS) -> DataFrame:
    """Rows (word, form, root, n, n_near, form_n) for every word of ``words`` (word, n), which holds each word once.

    ``form`` is the most frequent word one edit away if it is at least twice as frequent, else null; ``root`` is the last of the forms that follow from
    there, or the word itself. The other columns count the word, the words one edit away, and the form.
    """
    near = words.join(near_words(words, min_length, most), "word", "left")
    form_n = F.when(-F.col("best.other_n") >= FORM_RATIO * F.col("n"), -F.col("best.other_n"))
    near = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form_n.alias("form_n"), F.when(form_n.isNotNull(), F.col("best.other")).alias("form"))
    near = store(near, "near-words")
    roots = follow_forms(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The spelling variants among all words of the documents."""
    return spelling_variants(store(count_words(read_table(spark, sf_dir, "documents")), "word-counts"))
