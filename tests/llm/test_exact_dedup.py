import hashlib
import random
import re

from carepulse.llm.exact_dedup import COPY_GROUPS, copy_groups, document_copies, without_copies

SCHEMA = "doc_id bigint, text string, cell string, kept int"


def made_rows():
    rnd = random.Random(2)
    texts = [f"text number {i} é" for i in range(40)] + ["", " \t\n", "a b", "ab", "a\x0b\x0cb ", "a\x85b", "a b", "x" * 100_000]
    rows = [(i, t, "c", i) for i, t in enumerate(texts)]
    rows += [(100 + i, rnd.choice([" ", "\n", ""]).join(rnd.choice(texts[:8]).partition(" ")), None, None) for i in range(300)]
    return rows + [(None, None, "c", 1), (None, "ab", "c", 1), (500, "a b", "c", 2), (500, "a b", "c", 2), (501, "only here", "c", 3), (501, "only here", "c", 3), (501, "other text", "c", 3)]


def test_groups_equal_a_dictionary(spark):
    rows = made_rows()
    groups = {}
    for doc_id, text, *_ in rows:
        key = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()
        groups.setdefault(key, []).append((-len(text or ""), doc_id is None, doc_id))
    got = copy_groups(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert len(got) == len(rows)
    for r in got:
        group = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (min(group, key=lambda x: (x[0], x[1], x[2] or 0))[2], len(group))
    kept = [r for r in got if r.kept]
    assert sorted(r.text_sha256 for r in kept) == sorted(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_filter_leaves_one_row_of_each_group(spark):
    docs = spark.createDataFrame(made_rows(), SCHEMA)
    out = without_copies(docs)
    assert out.columns == docs.columns
    texts = [re.sub(r"[\x20\x09-\x0D]", "", r.text or "") for r in out.filter("doc_id is not null").collect()]
    assert len(texts) == len(set(texts))
    everything = {re.sub(r"[\x20\x09-\x0D]", "", r[1] or "") for r in made_rows()}
    assert set(texts) == everything
    assert out.filter("doc_id = 501").count() == 2


def test_equals_sql(spark, documents, duck):
    got = document_copies(spark, documents).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(duck.sql(COPY_GROUPS).fetchall())


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert copy_groups(empty).count() == 0 and without_copies(empty).count() == 0
