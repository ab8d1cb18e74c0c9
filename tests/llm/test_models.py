"""Language identification and the Markov model on made-up languages."""

import itertools
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from roadtally.llm import language, markov

RNG = random.Random(3)
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["esch", "und", "ver", "ig"],
             "cc": ["ño", "ci", "ra", "el"]}


def prose(lang, n):
    return " ".join("".join(RNG.choices(SYLLABLES[lang], k=RNG.randint(1, 4))) for _ in range(n))


def test_unseen_words_fall_back_to_their_pieces(spark):
    rows = [(i, prose(lang, 40), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 20)]
    labelled = spark.createDataFrame([*rows, (99, None, "aa"), (98, "x", None)],
                                     "doc_id long, text string, lang string")
    model = language.fit_language_model(labelled)
    new = [(i, prose(lang, 12), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    docs = spark.createDataFrame([*new, (200, None, "-"), (201, " 12 ! ", "-"), (202, "", "-")],
                                 "doc_id long, text string, score string")
    found = language.identify_languages(docs.withColumnRenamed("score", "want"), model).collect()
    right = sum(r["lang_pred"] == r["want"] for r in found)
    assert right >= 88 and all(0 <= r["score"] <= 1 for r in found)
    assert {r["lang_pred"] for r in found if r["doc_id"] >= 200} == {"und"}


def test_rare_languages_are_learned_from_large_tables(spark):
    rows = [(i, prose(lang, 40), lang) for i, lang in enumerate(["aa", "bb"] * 400 + ["cc"] * 3)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(labelled, sample_docs=60)
    assert model.languages == ["aa", "bb", "cc"]
    wanted = ["aa", "bb", "cc"] * 30
    found = [lang for lang, _ in model.predict([prose(lang, 12) for lang in wanted])]
    assert sum(a == b for a, b in zip(found, wanted, strict=True)) >= 88


def test_without_labels_every_language_is_unknown(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language.fit_language_model(empty)
    docs = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    assert language.identify_languages(docs, model).first()["lang_pred"] == "und"


def test_forward_recursion_sums_over_all_state_paths():
    rng = np.random.default_rng(1)
    emits = np.zeros((markov.CLASSES, 3))
    emits[:4] = rng.dirichlet(np.ones(4), 3).T
    model = markov.MarkovModel(rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3), emits)
    texts = [np.array(t) for t in ([0], [1, 2, 3, 0, 0], [3, 3], [2, 1, 0, 1])]
    counts = markov.ExpectedCounts(3)
    found = markov.log_likelihoods(model, texts, counts)
    for text, log in zip(texts, found, strict=True):
        total = 0.0
        for path in itertools.product(range(3), repeat=len(text)):
            p = model.start[path[0]] * emits[text[0], path[0]]
            for k in range(1, len(text)):
                p *= model.moves[path[k - 1], path[k]] * emits[text[k], path[k]]
            total += p
        assert math.isclose(log, math.log(total), rel_tol=1e-9)
    assert math.isclose(counts.emits.sum(), sum(map(len, texts)))
    assert math.isclose(counts.moves.sum(), sum(len(t) - 1 for t in texts))
    assert math.isclose(counts.start.sum(), len(texts))


def test_held_out_texts_score_better_than_word_frequencies(spark):
    rows = [(i, prose(lang, 60)) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    rows += [(500, None), (501, ""), (502, "never-seen WORDS\x0bhere")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = F.col("doc_id") % 5 == 0
    found = {r["doc_id"]: r for r in markov.score_documents(spark, docs, held).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), "end"] for i, t in rows}
    counts = Counter(w for i, t in tokens.items() if i % 5 for w in t)
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + .1) / (total + .1 * (len(counts) + 1))) for w in own)
        r = found[i]
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            len(own), sum(counts[w] > 0 for w in own), total)
    out = [r for i, r in found.items() if i % 5 == 0 and i < 500]
    assert sum(r["score"] for r in out) > sum(r["base_score"] for r in out)
    assert markov.score_documents(spark, docs.limit(0), held).count() == 0


def test_scores_without_training_documents(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    found = markov.score_documents(spark, docs, F.lit(True)).collect()
    assert len(found) == 2 and all(r["score"] < 0 and r["n_known"] == 0 for r in found)
