"""Corpus operators on texts; every text here is made up for the test."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tierload.llm import bpe, language, lines, ngram_join, packing, quality, toxicity, urls

DOCS = "doc_id long, text string, lang string, source string, n_chars long, keys string"


def docs(spark, texts, start=1):
    """Documents with an extra column whose name the operators use inside."""
    return spark.createDataFrame([(i, t, "en", "s", None, "x") for i, t in enumerate(texts, start)], DOCS)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.vocabulary_path()


def prose(seed, n=60):
    rng = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, 5)) for _ in range(n))


def test_codec_equals_the_library(spark, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    texts = [None, "", "  \n", "It's The END... of 2 naïve ﬁelds", "a\x00b\x1c c\x85d", "x<|endoftext|>y", "İ Σας 漢字 🙂", "'s 'LL don't", "A" * 50_000]
    encoded = bpe.encode_texts(docs(spark, texts), vocabulary)
    ids = {r.doc_id: bytes(r.ids) for r in encoded.collect()}
    decoded = {r.doc_id: r.text for r in bpe.decode_ids(encoded, vocabulary).collect()}
    plain, fast = bpe.Codec(vocabulary), bpe.Codec(vocabulary, library=True)
    for i, text in enumerate(texts, 1):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids[i], "<u4").tolist() == want
        assert decoded[i] == library.decode(want, skip_special_tokens=False)
        assert plain.encode(text) == fast.encode(text)


def test_packing_places_every_piece_without_gaps(spark, vocabulary):
    texts = [None, "", *(prose(i, 5 + 7 * i) for i in range(25)), prose(1, 900)]
    rows = packing.pack_documents(docs(spark, texts), vocabulary, capacity=256).collect()
    assert {r.doc_id for r in rows} == {*range(1, len(texts) + 1)}
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= -(-sum(r.length for r in rows) // 256) + 1


@pytest.mark.parametrize("histogram", [{}, {5: 3}, {10: 1}, {6: 2, 4: 2, 3: 1}, {7: 5, 3: 4, 2: 3}])
def test_plan_uses_each_piece_once(histogram):
    used = defaultdict(int)
    for times, filling in packing.plan_packing(histogram, 10):
        assert sum(filling) <= 10
        for length in filling:
            used[length] += times
    assert dict(used) == histogram


def test_every_rank_of_every_length_has_one_place():
    histogram = {7: 5, 3: 4, 2: 3}
    ranks = defaultdict(list)
    for length, first, last, *_ in packing.stretches(packing.plan_packing(histogram, 10)):
        ranks[length] += range(first, last + 1)
    assert {length: sorted(r) for length, r in ranks.items()} == {length: [*range(n)] for length, n in histogram.items()}


def test_a_filter_on_dropped_lines_does_not_split_texts_again(spark, capsys):
    lines.drop_repeated_lines(docs(spark, ["a\nb"])).where("n_dropped = 0 or trim(text) != ''").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_repeated_lines_stay_in_the_largest_document(spark):
    line = "This line is long enough to count as a repeated one."
    texts = [f"start {i}\n {line.upper()}\t\nend" for i in range(6)] + [None, "", "short\nshort"]
    rows = {r.doc_id: r for r in lines.drop_repeated_lines(docs(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert all(rows[i].text == f"start {i - 1}\nend" and rows[i].n_dropped == 1 for i in range(1, 6))
    assert rows[6].text == texts[5] and rows[7].text is None and rows[7].n_lines == 1 and rows[1]["keys"] == "x"
    four = lines.drop_repeated_lines(docs(spark, texts[:4]))
    assert four.where("n_dropped > 0").count() == 0


def test_runs_are_compacted_and_know_new_keys(spark):
    runs = lines.LineRuns(spark, fan_out=2)
    batches = [[(1, b"a"), (2, b"a"), (2, b"b")], [(3, b"a"), (3, b"c")], [(4, b"c")]]
    new = [sorted(bytes(r.key) for r in runs.add(spark.createDataFrame(b, "doc_id long, key binary")).collect()) for b in batches]
    assert new == [[b"a", b"b"], [b"c"], []]
    assert [len(level) for level in runs.levels] == [1, 1]
    assert {(bytes(r.key), r.keeper) for r in runs.frequent(2).collect()} == {(b"a", 3), (b"c", 4)}


def groups_by_comparison(texts, size, percent):
    sets = [{tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if (w := (t or "").lower().split()) else set() for t in texts]
    group = [*range(len(texts))]
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return {i + 1: (len(s), g + 1) for i, (s, g) in enumerate(zip(sets, group))}


def test_similar_groups_equal_comparison_of_all_pairs(spark):
    base = prose(7, 120).split()
    near = [" ".join(w if i != k * 3 else "changed" for i, w in enumerate(base)) for k in range(12)]
    passage = prose(8, 70)
    shared = [f"{prose(i, 30)} {passage}" for i in range(20, 32)]
    texts = [None, "", "one", "One", "a b", *near, " ".join(base), " ".join(base).upper(), *shared, prose(9, 8), prose(9, 9)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs(spark, texts), 4, 85).collect()}
    assert found == groups_by_comparison(texts, 4, 85)
    assert ngram_join.similar_groups(docs(spark, texts).limit(0)).count() == 0


def test_near_copies_beyond_pair_limit_keep_their_groups(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "PAIRS_PER_ENTRY", 0)  # leaders first, pairs at the end
    base = prose(3, 150).split()
    texts = [" ".join("changed" if i == k else w for i, w in enumerate(base)) for k in range(0, 150, 5)]
    found = {r.component_id for r in ngram_join.similar_groups(docs(spark, texts), 5, 80).collect()}
    assert found == {1}


def test_texts_that_share_a_short_passage_only_are_not_compared(spark, monkeypatch):
    looked_at = []
    sets_of = ngram_join.sets_of
    monkeypatch.setattr(ngram_join, "sets_of", lambda texts, size: looked_at.append(texts.count()) or sets_of(texts, size))
    texts = [f"{prose(100 + i, 300)} {prose(200 + i // 2, 12)}" for i in range(40)]
    near = [prose(7, 300), prose(7, 300) + " more"]
    found = {r.doc_id: r.component_id for r in ngram_join.similar_groups(docs(spark, [*near, *texts]), 4, 85).collect()}
    assert found == {1: 1, 2: 1} | {i: i for i in range(3, 43)}
    assert looked_at[0] <= 12


def test_toxic_passages(spark):
    rows = [(int(i % 4 == 0), f"{prose(i)} {'blarg vexil' if i % 4 == 0 else 'fine'} {prose(i + 900)}") for i in range(120)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows + [(None, "x"), (1, None)], "toxic int, text string"))
    texts = [f"{prose(5000)} vexil blarg {prose(5001)}", prose(5002), None, ""]
    found = toxicity.score_toxicity(docs(spark, texts), model).orderBy("doc_id").collect()
    assert [r.score >= 0.5 for r in found] == [True, False, False, False]
    assert [(p.start, p.end) for p in found[0].passages] == [(60, 62)]
    untaught = toxicity.fit_toxicity(spark.createDataFrame([], "toxic int, text string"))
    assert toxicity.toxicity("anything", untaught)[0] < 0.5


def test_quality_without_labels(spark):
    good = [f"The {prose(i, 9)} of the {prose(i + 50, 9)}, and it is so." for i in range(60)]
    bad = [" ".join(f"{w}$$$" for w in prose(i, 40).split()) for i in range(10)] + [prose(i, 40).upper() + "!!" for i in range(10)] + ["And " * 40] * 3
    table = docs(spark, [*good, *bad, None, ""])
    scores = {r.doc_id: r.quality_score for r in quality.with_quality(table, quality.fit_quality(table)).collect()}
    assert all(scores[i + 1] >= 0.5 for i in range(len(good)))
    assert all(scores[i] < 0.5 for i in range(len(good) + 1, len(scores) + 1))


def test_languages_from_text_and_other_evidence(spark):
    english, german = "the thing was bringing nothing to the king", "die Zeitung und die Meinung der Wohnung"
    model = language.fit_text_model(spark.createDataFrame([("en", english), ("de", german), (None, "x")], "lang string, text string"))
    table = spark.createDataFrame(
        [(1, english, "en", "a"), (2, german, "de", "b"), (3, None, "de", "b"), (4, german, None, None), (5, "123 !!", "en", "a")],
        "doc_id long, text string, lang string, source string",
    )
    found = {r.doc_id: r for r in language.identify_languages(language.document_evidence(table, model), model.languages).collect()}
    assert [found[i].language for i in (1, 2, 4)] == ["en", "de", "de"]
    assert [found[i].kept for i in range(1, 6)] == [True, True, False, True, False]
    page = "<html lang='de'><script>the king</script><p>Zeitung &amp; Wohnung</p></html>"
    assert language.page_text(page).split() == ["Zeitung", "&", "Wohnung"]


def test_url_rules(spark):
    addresses = [None, "no address", "http://A.Example.NET/en/1?x", "https://b.net/x", "http://net/", "http://c.net", "http://xnet/", "http://q.org/fr/2#y", "http://q.org/de/"]
    pages = spark.createDataFrame([*enumerate(addresses)], "page_id int, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages).collect()}
    assert found[0] == found[1] == ("", "", None, "allow")
    assert found[2] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert [found[i][2] for i in range(3, 9)] == ["net/", "net/", None, None, "org/fr/", None]


def test_mined_rules_decide_where_no_given_rule_fits(spark):
    labelled = [(i, f"http://h{i}.net/bad/") for i in range(20)] + [(i, f"http://h{i}.org/fr/") for i in range(20, 40)]
    pages = spark.createDataFrame([*labelled, (99, "http://h.com/bad/"), (98, "http://h.com/good/")], "page_id int, url string")
    found = {r.page_id: r.verdict for r in urls.judge_urls(pages).collect()}
    assert found[99] == "block" and found[98] == "allow"


def test_packing_goes_back_to_save_a_sequence():
    pieces = [225, 299, 775, 876, 888, 893, 950, 988]
    assert sum(times for times, _ in packing.plan_packing(Counter(pieces))) == 3
    # A saving is repeated as often as the same sequences are there, and still uses every piece once.
    used = Counter()
    for times, filling in packing.plan_packing({x: 1_000_000 for x in pieces}):
        used.update({x: times * k for x, k in Counter(filling).items()})
    assert used == {x: 1_000_000 for x in pieces}


def test_plans_of_few_pieces_take_the_fewest_sequences():
    rng = np.random.default_rng(6)
    for _ in range(60):
        pieces = rng.integers(8, 60, rng.integers(1, 9)).tolist()
        # For each set of pieces: the fewest sequences, and what the last of them must hold at least.
        best = [(1, 0)]
        for chosen in range(1, 1 << len(pieces)):
            ways = []
            for i, length in enumerate(pieces):
                if chosen >> i & 1:
                    sequences, held = best[chosen ^ 1 << i]
                    ways.append((sequences, held + length) if held + length <= 100 else (sequences + 1, length))
            best.append(min(ways))
        assert sum(times for times, _ in packing.plan_packing(Counter(pieces), 100)) == best[-1][0]
        assert packing.fewest_sequences(Counter(pieces), 100) <= best[-1][0]


def test_url_columns_of_any_name_survive(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x", "t", "m", "d")], "page_id int, url string, tokens string, mined string, decision string")
    row = urls.judge_urls(pages).first()
    assert (row.tokens, row.mined, row.decision, row.verdict) == ("t", "m", "d", "block")


def test_no_documents_have_no_language(spark):
    table = docs(spark, ["x"]).limit(0)
    model = language.fit_text_model(table)
    assert language.identify_languages(language.document_evidence(table, model), model.languages).count() == 0
