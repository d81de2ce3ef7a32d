import hashlib
import random
import re

import pytest

from carepulse.llm.substring_dedup import removal_report, without_repeats

SCHEMA = "doc_id bigint, text string, block string"


def expected(rows, window=13):
    """The rule written out: each window against all documents with a smaller id."""
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", text or "") for k, (_, text, _) in enumerate(rows)}
    windows = {k: {tuple(w[i:i + window]) for i in range(len(w) - window + 1)} for k, w in words.items()}
    first = {}
    for k, found in windows.items():
        doc = rows[k][0] if rows[k][0] is not None else 2**63 - 1
        for x in found:
            first[x] = min(doc, first.get(x, doc))
    out = []
    for k, w in words.items():
        doc = rows[k][0] if rows[k][0] is not None else 2**63 - 1
        gone = {j for i in range(len(w) - window + 1) if first[tuple(w[i:i + window])] < doc for j in range(i, i + window)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        out.append((rows[k][0], len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["é", "Ünï", "\x85", " x", "a" * 3000]
    shared = [" ".join(rnd.choices(words, k=n)) for n in (13, 14, 40, 12)]
    made = [(None, None, "x"), (7, "", "x"), (8, "\t\n ", "x"), (9, "only four words here", None)]
    for i in range(10, 60):
        parts = [" ".join(rnd.choices(words, k=rnd.randint(0, 60))), rnd.choice(shared), "\n".join(rnd.choices(words, k=9)), rnd.choice(shared)]
        made.append((i, rnd.choice([" ", "\n", "  \x0b"]).join(parts), "x"))
    made += [(70, made[20][1], "x"), (70, made[20][1], "x"), (None, made[20][1], "x"), (71, "de " * 500, "x"), (5, "de " * 20, "x"), (72, " ".join(rnd.choices(words[:400], k=30_000)) + shared[2], "x")]
    return made


def test_report_equals_the_rule(spark, rows):
    got = removal_report(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def test_cutting_keeps_rows_columns_and_untouched_texts(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    cut = without_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == len(rows)
    left = {r.doc_id: r.text for r in cut.collect() if r.doc_id is not None}
    assert left[9] == "only four words here" and left[8] == "\t\n " and left[5] == "de " * 20
    assert left[71] == "" and left[70] == ""


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert removal_report(empty).count() == 0 and without_repeats(empty).count() == 0
