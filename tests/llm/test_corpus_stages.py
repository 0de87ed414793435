"""Stages of the corpus pipeline on small tables; every text here is made up for the test."""

import corpus_pipeline
from tests.llm.test_text_operators import docs, prose

LINES = [f"This is shared line number {i}, long enough to count as repeated." for i in range(3)]


def after_both(spark, table):
    kept = corpus_pipeline.drop_line_repeats(spark, table, "")
    return {r.doc_id: r.text for r in corpus_pipeline.drop_near_copies(spark, kept, "").collect()}


def test_near_copy_with_most_lines_of_its_own_stays(spark):
    body, other = prose(1, 200), prose(2, 200)
    texts = [f"{prose(i, 50)}\n" + "\n".join(LINES) for i in range(10, 15)]
    # Two groups of near copies: the first line stands in the larger one of a group, the others not in the largest one of theirs.
    texts += [body, f"{other}\n{LINES[1]}", f"{other} x\n{LINES[2]}", f"{other} y", f"{body}\n{LINES[0]}"]
    found = after_both(spark, docs(spark, texts))
    assert {*found} == {1, 2, 3, 4, 5, 8, 10}
    assert LINES[2] in found[8] and LINES[0] in found[10]


def test_largest_document_of_near_copies_stays(spark):
    body = prose(3, 200)
    assert {*after_both(spark, docs(spark, [body, f"{body} a", f"{body} b", prose(4)]))} == {3, 4}


def test_one_row_of_each_group_stays_for_repeated_and_missing_ids(spark):
    one, two, three = prose(5, 200), prose(6, 200), prose(7, 200)
    rows = [(1, one), (1, one), (1, f"{one} a"), (None, f"{one} b"), (None, two), (None, f"{two} a"), (None, f"{two} a"), (2, three), (2, prose(8))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, r.text[:40]) for r in corpus_pipeline.drop_near_copies(spark, table, "").collect()]
    assert sorted(found, key=str) == sorted([(1, one[:40]), (None, two[:40]), (2, three[:40]), (2, prose(8)[:40])], key=str)


def test_stages_keep_columns_of_any_name_and_take_empty_tables(spark):
    texts = [f"The {prose(i, 9)} of the {prose(i + 50, 9)}, and it is so." for i in range(40)]
    names = ["host", "share", "n_lines", "n_dropped", "row", "document", "language", "probability"]
    table = docs(spark, texts).selectExpr("*", *(f"'{n}' as {n}" for n in names))
    for some in (table, table.limit(0)):
        rows = some
        for _, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, "")
            assert {*rows.columns} - {"n_sole"} == {*table.columns}
        found = rows.select(*names).distinct().collect()
        assert [tuple(r) for r in found] == [tuple(names)] * (some is table)
        assert (corpus_pipeline.pack_sequences(spark, rows, "").count() > 0) == (some is table)
