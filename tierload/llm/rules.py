"""Quality rules for whole texts: plain counts, and how far a text's letters and words are from those of its language.

Each language has two reference histograms, learnt from all of its different texts that pass the plain rules: kinds of characters, and the words that many texts
share. A text fits a language when the Jensen-Shannon distances to both are small. Histograms of short texts
say little, so each comparison asks for a minimum length. Any language may fit, whatever the text declares.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierload.llm.common import WordTable, arrow_schema, map_rows, read_table, store

WINDOW = 8
MIN_WORDS = 20
#: Share of the words, in percent, that may stand in repeated windows.
REPEATED_PERCENT = 30
WHITE_SPACE = b" \t\n\x0b\f\r"
SYMBOLS = b"#*$%&|<>"
MARKS = b".,;:!?\"'()[]{}-_/\\`~@^+="

#: Common words of each language that its reference counts one by one; all other words count together.
COMMON_WORDS = 40
#: A word is common only if so large a share of the texts hold it.
COMMON_SHARE = 0.1
#: Words of a language that a task counts before it drops those far below that share.
HELD_WORDS = 100_000
#: A language needs so many different texts for a reference.
REFERENCE_TEXTS = 20
#: Histograms of texts with fewer characters, or fewer words, are not compared.
COMPARED_CHARACTERS = 300
COMPARED_WORDS = 200
#: Largest Jensen-Shannon distances (0 to 1) of a text that fits a language.
CHARACTER_DISTANCE = 0.33
WORD_DISTANCE = 0.3


def character_kinds() -> np.ndarray:
    """The kind of character that each byte of UTF-8 begins: 0 for white space and for bytes inside a character."""
    kinds = np.zeros(256, "u1")
    for kind, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,", MARKS[2:], SYMBOLS), 1):
        kinds[[*members]] = kind
    kinds[0xC2] = 7  # signs of Latin-1
    kinds[0xC3] = 8  # its letters
    kinds[0xC4:0xCE] = 9  # other Latin letters
    kinds[0xCE:0xD0], kinds[0xD0:0xD3], kinds[0xD3:0xE0], kinds[0xE0:0xF0], kinds[0xF0:] = 10, 11, 12, 13, 14
    kinds[:32] = np.where(np.isin(np.arange(32), [*WHITE_SPACE]), 0, 15)
    return kinds


KINDS = character_kinds()


class Counts(NamedTuple):
    """The plain counts of one text; ``repeat_words`` are the words in windows of eight that the text holds twice or more."""

    words: int
    word_chars: int
    symbols: int
    dup_lines: int
    repeat_words: int

    @property
    def failed(self) -> bool:
        return self.words < MIN_WORDS or 100 * self.repeat_words > REPEATED_PERCENT * self.words


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words stand in a window of so many words that occurs more than once."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), "i8", len(words)).view("u8")
    mixed = codes[:n].copy()
    for i in range(1, window):
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        mixed += codes[i : i + n]
    order = np.argsort(mixed, kind="stable")
    same = mixed[order][1:] == mixed[order][:-1]
    if not same.any():
        return 0
    starts = np.zeros(len(words) + 1, "i8")
    again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(starts, again, 1)
    np.add.at(starts, again + window, -1)
    return int((np.cumsum(starts) > 0).sum())


def count_text(text: str | None) -> tuple[Counts, list[bytes], bytes]:
    """The counts of a whole text, its words and its bytes. Null counts as empty."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    spaces = len(data) - len(data.translate(None, WHITE_SPACE))
    lines = [line for line in data.split(b"\n") if line.strip(WHITE_SPACE)]
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return Counts(len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words)), words, data


def plain_word(chunk: bytes) -> bytes:
    """A word as the references know it: without marks at its ends, ASCII letters in lower case."""
    return chunk.strip(MARKS).lower()


PLAIN = WordTable(plain_word, 150_000)


class References(NamedTuple):
    """The languages' mean histograms: ``characters`` by kind, ``words`` by place in ``vocabulary`` with all other words last."""

    vocabulary: tuple[bytes, ...] = ()
    languages: tuple[str | None, ...] = ()
    characters: np.ndarray = np.zeros((0, 15))
    words: np.ndarray = np.zeros((0, 1))


def common_words(docs: DataFrame, size: int = COMMON_WORDS) -> dict[str | None, list[bytes]]:
    """For each language of ``docs`` (lang, text), the words that most of its texts hold; null is a language of its own.

    Copies that one task meets count once, so a text with very many copies cannot fill the list. Each task leaves out words far below the
    share asked for: a common word is common in most tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        texts: Counter = Counter()
        held: dict[str | None, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                if not text or (key := hash((lang, text))) in seen:
                    continue
                seen.add(key)
                texts[lang] += 1
                words = held.setdefault(lang, Counter())
                words.update({*map(PLAIN.__getitem__, {*text.encode("utf-8", "replace").split()})})
                if len(words) > HELD_WORDS:
                    held[lang] = Counter({w: n for w, n in words.items() if n >= COMMON_SHARE / 4 * texts[lang]})
        rows = [(lang, w, n) for lang, words in held.items() for w, n in words.items() if w and n >= COMMON_SHARE / 4 * texts[lang]]
        yield to_batch([*rows, *((lang, b"", n) for lang, n in texts.items())], arrow)

    schema = "lang string, word binary, texts long"
    arrow = arrow_schema(schema)
    found = docs.select("lang", "text").mapInArrow(run, schema).groupBy("lang", "word").agg(F.sum("texts").alias("texts"))
    total = F.max(F.when(F.col("word") == b"", F.col("texts"))).over(Window.partitionBy("lang"))
    shares = found.withColumn("total", total).where((F.col("total") >= REFERENCE_TEXTS) & (F.col("word") != b"") & (F.col("texts") >= COMMON_SHARE * F.col("total")))
    first = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("texts")).alias("n"), "word"))), 1, size)
    return {r["lang"]: [bytes(w["word"]) for w in r["words"]] for r in shares.groupBy("lang").agg(first.alias("words")).collect()}


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip([*zip(*rows)] or [()] * len(schema), schema)], schema=schema)


def describe_texts(docs: DataFrame, vocabulary: tuple[bytes, ...]) -> DataFrame:
    """For every row of ``docs`` (doc_id, lang, text): the plain counts, both histograms and a hash of the text."""
    places = {w: i for i, w in enumerate(vocabulary)}

    def run(doc_ids, langs, texts, keys):
        rows = []
        for doc_id, lang, text, key in zip(doc_ids, langs, texts, keys):
            counts, words, data = count_text(text)
            kinds = np.bincount(KINDS[np.frombuffer(data, "u1")], minlength=16)[1:]
            known = Counter(p for p in map(places.get, map(PLAIN.__getitem__, words)) if p is not None)
            rows.append((doc_id, lang, key, *counts, kinds, [*known], [*known.values()]))
        yield [*zip(*rows)]

    schema = "doc_id long, lang string, text_hash long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    rows = docs.select("doc_id", "lang", "text", F.xxhash64("text").alias("text_hash"))
    return map_rows(rows, run, f"{schema}, characters array<int>, places array<int>, times array<int>")


def histograms(characters: list, places: list, times: list, n_words: list, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Both histograms of a batch of described texts, as shares; the last word column holds all other words."""
    words = np.zeros((len(places), size + 1))
    for row, at, n in zip(words, places, times):
        row[at] = n
    words[:, -1] = np.array(n_words, "f8") - words.sum(1)
    kinds = np.array(characters, "f8").reshape(-1, 15)
    return kinds / np.maximum(1, kinds.sum(1, keepdims=True)), words / np.maximum(1, words.sum(1, keepdims=True))


def learn_references(described: DataFrame, common: dict[str | None, list[bytes]], vocabulary: tuple[bytes, ...]) -> References:
    """Average the histograms of each language's different texts that pass the plain rules; every copy after the first is left out."""
    languages = tuple(sorted(common, key=str))
    size = len(vocabulary)

    def run(langs, characters, places, times, n_words):
        kinds, words = histograms(characters, places, times, n_words, size)
        both = np.concatenate([kinds, words, np.ones((len(langs), 1))], 1)
        found = {i: both[[x == lang for x in langs]].sum(0) for i, lang in enumerate(languages) if lang in langs}
        yield [i for i in found for _ in found[i]], [at for i in found for at in range(len(found[i]))], [v for i in found for v in found[i]]

    rows = described.where(~failed()).dropDuplicates(["lang", "text_hash"]).select("lang", "characters", "places", "times", "n_words")
    sums = np.zeros((len(languages), 15 + size + 2))
    for r in map_rows(rows, run, "language int, at int, total double").groupBy("language", "at").agg(F.sum("total").alias("total")).collect():
        sums[r["language"], r["at"]] = r["total"]
    kept = sums[:, -1] >= REFERENCE_TEXTS
    means = sums[kept] / sums[kept, -1:]
    return References(vocabulary, tuple(x for x, k in zip(languages, kept) if k), means[:, :15], means[:, 15:-1])


def failed() -> F.Column:
    """Whether the plain rules reject a described text."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of ``p`` to the histogram ``q``."""
    middle = (p + q) / 2

    def part(a):
        return np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(middle > 0, middle, 1)), 0).sum(1)

    return np.sqrt(np.maximum(0, (part(p) + part(np.broadcast_to(q, p.shape))) / 2))


def fits(references: References, common: dict[str | None, list[bytes]], kinds: np.ndarray, words: np.ndarray, characters: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Which texts fit at least one language in every histogram that they are long enough for."""
    fit = np.zeros(len(kinds), bool)
    for i, lang in enumerate(references.languages):
        own = np.isin(references.vocabulary, common[lang])
        seen, reference = words[:, :-1][:, own], references.words[i, :-1][own]
        seen = np.concatenate([seen, 1 - seen.sum(1, keepdims=True)], 1)
        reference = np.append(reference, 1 - reference.sum())
        fit |= ((characters < COMPARED_CHARACTERS) | (distance(kinds, references.characters[i]) <= CHARACTER_DISTANCE)) & (
            (n_words < COMPARED_WORDS) | (distance(seen, reference) <= WORD_DISTANCE)
        )
    return fit


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_texts(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept), one for every row of ``docs``.

    ``docs`` needs doc_id, lang and text; other columns are ignored. ``base_failed`` is the verdict of the plain rules; ``kept`` also asks
    that the text fits a language. Null and empty texts have no words and fail. Repeated rows give repeated rows. Languages with too few texts
    have no reference; the plain rules alone decide on texts that declare them.
    """
    common = common_words(docs)
    vocabulary = tuple(sorted({w for words in common.values() for w in words}))
    described = store(describe_texts(docs, vocabulary), "described-texts")
    references = learn_references(described, common, vocabulary)

    def run(doc_ids, langs, *columns):
        counts, (characters, places, times) = columns[:5], columns[5:]
        kinds, words = histograms(characters, places, times, counts[0], len(vocabulary))
        bad = [Counts(*c).failed for c in zip(*counts)]
        fit = fits(references, common, kinds, words, np.array(counts[1]), np.array(counts[0])) | [x not in references.languages for x in langs]
        yield doc_ids, *counts, bad, (fit & ~np.array(bad, bool)).tolist()

    schema = ", ".join(f"{c} long" for c in ("doc_id", *COUNTS)) + ", base_failed boolean, kept boolean"
    return map_rows(described.select("doc_id", "lang", *COUNTS, "characters", "places", "times"), run, schema)


def text_rules_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The counts and the verdict for every document."""
    return judge_texts(read_table(spark, sf_dir, "documents"))
