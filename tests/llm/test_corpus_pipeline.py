import corpus_pipeline


def test_stages_on_the_documents(spark, documents):
    docs = first = spark.read.parquet(f"{documents}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, documents)
        assert docs.columns == first.columns, name
        docs = docs.checkpoint()
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[2] < counts[1] and counts[3] < counts[2] and counts[-1] > 800
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, documents)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_empty_and_odd_rows(spark, tmp_path):
    made = [(1, None, "en", "s", 0), (2, "", "en", None, 0), (3, "same text here", "en", "s", None), (3, "same text here", "en", "s", None), (4, "same  text here", None, "s", 1), (None, "no id", "en", "s", 5)]
    docs = spark.createDataFrame(made, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for name, rows, ids in (("odd", docs, [None, 4]), ("empty", docs.limit(0), [])):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        assert sorted((r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/{name}").collect()), key=str) == sorted(ids, key=str)


def test_columns_may_have_any_name(spark, documents):
    names = ["_id", "_text", "_digest", "_gone", "_", "row", "rank", "id", "words", "block", "c0", "c1", "first", "others", "text_sha256", "all", "some", "lang_pred", "score", "a b", "x.y"]
    text = "a passage of words that goes on for as long as it takes to be found again in some other text "
    made = [(1, text + "one"), (2, text + " one"), (2, "another text with the same id"), (3, text + text + "and more"), (4, text + text + "and  others"), (5, None)]
    docs = spark.createDataFrame([(i, t, "en", len(t or ""), *names) for i, t in made], "doc_id bigint, text string, lang string, n_chars bigint, " + ", ".join(f"`{x}` string" for x in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, documents)
        rows = docs.collect()
        assert docs.columns[4:] == names and rows and all(list(r)[4:] == names for r in rows)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, documents).count() == len(rows)
