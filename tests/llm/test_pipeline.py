"""The stages together on made-up documents."""

import random

import corpus_pipeline

RNG = random.Random(2)
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["esch", "und", "ver", "ig"]}


def prose(lang, n):
    return " ".join("".join(RNG.choices(SYLLABLES[lang], k=RNG.randint(2, 6))) for _ in range(n))


def test_each_stage_takes_out_its_own_kind(spark, tmp_path):
    texts = {i: (prose(lang, 120), lang) for i, lang in enumerate(["aa", "bb"] * 15)}
    passage, leak = prose("aa", 80), prose("bb", 30)
    texts[30] = (f"{prose('aa', 50)}\n{passage}\n{prose('aa', 50)}", "aa")
    texts[31] = (f"{prose('aa', 50)}\n{passage}\n{prose('aa', 50)}", None)
    texts[32] = (f"{prose('bb', 60)} {leak} {prose('bb', 60)}", "bb")
    texts[33] = (texts[3][0] + " end", "bb")
    texts[34], texts[35], texts[36] = (None, "aa"), ("12 !", "aa"), ("", None)
    rows = [(i, t, lang, "s", len(t or "")) for i, (t, lang) in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    tables = str(tmp_path)
    docs.write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(1, leak), (2, texts[5][0][:9])], "item_id long, text string"
                          ).write.parquet(f"{tables}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        docs.write.parquet(f"{tables}/{name}")
        docs = spark.read.parquet(f"{tables}/{name}")
        assert docs.schema.simpleString() == f"struct<{schema.replace(' string', ':string').replace(' long', ':bigint').replace(', ', ',')}>"
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
    assert set(kept["language"]) == set(range(34))
    assert kept["language"][31]["lang"] == "aa"
    assert set(kept["near_duplicates"]) == set(range(33))
    cut = kept["repeated_passages"]
    assert set(cut) == set(range(33)) and (passage in cut[30]["text"]) != (passage in cut[31]["text"])
    assert all(cut[i]["text"] == texts[i][0] for i in range(30))
    assert all(r["n_chars"] == len(r["text"]) for r in cut.values())
    assert set(kept["benchmark"]) == set(range(32))
    packed = corpus_pipeline.run(spark, tables)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(range(32))


def test_documents_that_quote_a_short_question_go(spark, tmp_path):
    question, common = prose("bb", 9), "ka lo"
    texts = [f"{prose('aa', 40)} {common} {prose('aa', 40)} {common}" for _ in range(20)]
    texts += [f"{prose('aa', 30)} {question}? {prose('aa', 30)}", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = [(1, question), (2, common), (3, texts[4].split()[0]), (4, None), (5, prose("bb", 30))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.without_benchmark_passages(spark, docs, str(tmp_path)).collect()
    assert {r["doc_id"] for r in kept} == {*range(20), 21}


def test_own_columns_and_missing_ids(spark, tmp_path):
    # Made-up rows: columns named like those of the operators, null and repeated ids.
    leak = prose("bb", 25)
    texts = [prose("aa", 90) for _ in range(12)] + [f"{prose('bb', 40)} {leak}", prose("bb", 60), prose("bb", 50)]
    ids = [*range(10), 3, None, None, None, 12]
    rows = [(i, t, "aa" if n < 12 else "bb", len(t), "s", "r", f"row {n}", "p")
            for n, (i, t) in enumerate(zip(ids, texts, strict=True))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, score string, "
                                       "removed string, marks string, lang_pred string")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage in (corpus_pipeline.known_language, corpus_pipeline.without_repeated_passages):
        assert sorted(map(tuple, stage(spark, docs, "").collect()), key=str) == sorted(rows, key=str)
    kept = corpus_pipeline.without_benchmark_passages(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted((r for r in rows if r[6] != "row 12"), key=str)


def test_rows_with_missing_or_repeated_ids_are_told_apart(spark):
    # Made-up rows: copies under one id, under none, and another text under a copy's id.
    a, b, c = (prose("aa", 60) for _ in range(3))
    rows = [(7, a, "x"), (7, a, "x"), (7, a, "y"), (7, b, "x"), (None, b, "x"), (None, a, "x"),
            (None, c, "x"), (None, c, "x"), (2, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, name string")
    kept = corpus_pipeline.one_of_near_duplicates(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == sorted(
        [(7, a), (7, b), (0, c), (2, "")])
    assert kept[0].asDict().keys() == {"doc_id", "text", "name"}
