import random
import re
import string

from carepulse.llm.language_id import document_languages, identify_languages, language_prototypes, with_known_language

SCHEMA = "doc_id bigint, text string, lang string, row string, score int"


def test_held_out_accuracy(spark, documents):
    found = document_languages(spark, documents).join(spark.read.parquet(f"{documents}/documents.parquet"), "doc_id").collect()
    assert len(found) == 1000
    for r in found:
        assert (r.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.text or "")) and 0 <= r.score <= 1
    held = [r.lang == r.lang_pred for r in found if r.held_out and r.lang and r.lang_pred != "und" and len(r.text) > 40]
    assert len(held) > 200 and sum(held) / len(held) > 0.97


def test_odd_rows(spark):
    rows = [(1, "the cat and the other thing with that", "en", "r", 1), (2, "der hund und die katze ist nicht auf dem", "de", "r", 1), (2, "der hund und die katze ist nicht auf dem", "de", "r", 1),
            (None, "und das ist die und nicht der", None, None, None), (4, None, "en", "r", 1), (5, "", "de", "r", 1), (6, "12 + 3 = 15 !", "en", "r", 1), (7, "the and that with " * 90_000, None, "r", 1), (8, "é", None, "r", 1), (9, "漢字", None, "r", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.row.doc_id: r for r in identify_languages(docs, language_prototypes(docs)).collect()}
    assert [found[k].lang_pred for k in (1, 2, None, 4, 5, 6, 7)] == ["en", "de", "de", "und", "und", "und", "en"]
    assert found[8].lang_pred != "und" and found[4].score == 0
    kept = with_known_language(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 2, 7, 8, 9]


def test_letters_without_a_language_go(spark, documents):
    docs = spark.read.parquet(f"{documents}/documents.parquet").select("doc_id", "text", "lang")
    rnd = random.Random(3)
    # made-up keys and encoded data
    junk = [(-i, "".join(rnd.choices(string.ascii_letters + "0123456789+/", k=300 + 60 * i)) if i % 2 else " ".join("".join(rnd.choices("bcdfghjklmnpqrstvwxz", k=9)) for _ in range(60)), "en" if i % 3 else None)
            for i in range(1, 21)]
    kept = {r.doc_id for r in with_known_language(docs.unionByName(spark.createDataFrame(junk, docs.schema))).select("doc_id").collect()}
    lost = [r.text for r in docs.filter("text is not null").collect() if r.doc_id not in kept and len(re.findall(r"[^\W\d_]", r.text)) > 0]
    assert not any(i < 0 for i in kept) and len(lost) == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None, None, None)], SCHEMA)
    assert identify_languages(docs, language_prototypes(docs)).first().lang_pred == "und"
    assert with_known_language(docs).count() == 1
    assert with_known_language(docs.limit(0)).count() == 0
