"""Groups of equal texts against a plain count, and rows that ids or lengths alone can't tell apart."""

from collections import defaultdict

from tickstar.llm.exact_copies import START_CHARS, drop_copies, mark_copies

START = "x" * START_CHARS


def test_groups_equal_a_plain_count(spark):
    texts = [None, "", "Same", "sAME", "same", "SAMÉ", "samé", "samÉ", START + "a", START + "b", START + "A", "word " * 40_000] * 2 + ["alone", "alike"]
    rows = [(i, t, "c") for i, t in enumerate(texts)]
    groups = defaultdict(list)
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for i, text, _ in rows:
        groups[(text or "").translate(low)].append(i)
    want = {(i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    marked = mark_copies(spark.createDataFrame(rows, "doc_id long, text string, bucket string"))
    assert marked.columns == ["doc_id", "text", "bucket", "copies"]
    assert {tuple(r) for r in marked.select("doc_id", "copies.*").collect()} == want


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a", 0), (1, "a", 0), (None, "a", 0), (None, "b", 0), (None, "b", 0)], "doc_id long, text string, copies int")
    got = sorted((tuple(r) for r in mark_copies(docs).select("doc_id", "copies.*").collect()), key=str)
    assert got == [(1, 1, 3, True)] * 2 + [(None, 1, 3, False)] + [(None, None, 2, True)] * 2


def test_kept_documents_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "A"), (3, "b")], "doc_id long, text string")
    assert sorted(drop_copies(docs).collect()) == [(2, "A"), (3, "b")]
    assert mark_copies(docs.limit(0)).count() == 0
