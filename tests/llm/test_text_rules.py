"""Quality rules: counts against a plain recount, verdicts on texts made up for the test."""

import random
import re

from tierload.llm import rules

SCHEMA = "doc_id long, text string, lang string, n_words string, kept string"
WORDS = "the of and to in is that it for was on are as with by this river stone house green walks under morning quiet paper garden".split()


def prose(seed: int, words: int = 300) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choices(WORDS, [20] * 8 + [5] * (len(WORDS) - 8), k=words)) + "."


def recount(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed


def test_counts_and_verdicts(spark):
    texts = [prose(i) for i in range(40)]
    copied = " ".join(f"word{i}" for i in range(30))
    odd = [None, "", " \n\t ", "one", "a b é\x0bü 漢字 \U0001f600", "x y\nx y\n\nx y \n", f"{copied} gap {copied}", f"{prose(90, 100)}\n{copied}\n{copied}", "a " * 500]
    junk = [re.sub(r"(\w+)", r"\1&&&%%%", prose(70)), " | ".join(random.Random(5).choices([f"zq{i}x" for i in range(400)], k=400))]
    rows = [(i, t, "en", "x", "y") for i, t in enumerate(texts + odd + junk)] + [(0, texts[0], "en", "x", "y"), (None, texts[1], None, None, None), (900, junk[0], "rare", None, None)]
    found = rules.judge_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    want = [(r[0], *recount(r[1])) for r in rows]
    assert sorted((tuple(r)[:-1] for r in found), key=str) == sorted(want, key=str)
    kept = {r.doc_id: r.kept for r in found}
    assert all(kept[i] for i in range(40)) and kept[None] and kept[900]
    assert not any(kept[i] for i in range(49, 51))
    assert not any(r.kept for r in found if r.base_failed)


def test_very_many_copies_do_not_shape_the_reference(spark):
    other = " ".join(f"copied{i}" for i in range(250))
    rows = [(i, prose(i), "en") for i in range(30)] + [(1000 + i, other, "en") for i in range(300)]
    kept = {r.doc_id: r.kept for r in rules.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(kept[i] for i in range(30)) and not kept[1000]


def test_empty_table(spark):
    assert rules.judge_texts(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
