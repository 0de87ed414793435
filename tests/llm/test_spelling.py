"""Spelling variants against a comparison of all words; the texts are made up for the test."""

import random
import re
import zlib
from collections import Counter

from tierload.llm import spelling

SCHEMA = "doc_id long, text string, word string, n string"


def made_up_rows() -> list[tuple]:
    draw = random.Random(3)
    stems = ["".join(draw.choices("abé", k=draw.randint(4, 8))) for _ in range(60)] + ["Straße", "ÉTUDE", "Étude", "étude", "a", "x" * 300, "x" * 301]
    texts = [" ".join(draw.choices(stems, k=draw.randint(1, 400))) for _ in range(60)]
    texts += ["chainaaa " * 4 + "chainaab " * 11 + "chainabb " * 40 + "chainbbb " * 99]
    texts += ["colour color; colors' colour\ncolor÷color 漢colour漢", None, "", "12 -- !"]
    return [(i * 7 - 3, t, "x", "y") for i, t in enumerate(texts)] + [(None, texts[0], None, None), (4, texts[1], None, None), (4, texts[1], None, None)]


def recount(rows: list[tuple]) -> dict[str, int]:
    counts: Counter = Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    rows = {}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows[w] = (form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w)))
    return rows


def test_equals_brute_force_with_whole_and_with_split_lists(spark):
    rows = made_up_rows()
    words = spelling.store(spelling.count_words(spark.createDataFrame(rows, SCHEMA)), "test-words")
    counts = recount(rows)
    assert {r.word: r.n for r in words.collect()} == counts
    want = brute_force(counts)
    assert any(v[1] != v[0] and v[0] for v in want.values())  # some roots are several steps away
    for most in (spelling.LIST_WORDS, 3):
        found = spelling.spelling_variants(words, most=most).collect()
        assert len(found) == len(want)
        assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == want


def test_empty_table(spark):
    words = spelling.count_words(spark.createDataFrame([], SCHEMA))
    assert spelling.spelling_variants(words).count() == 0
