"""Fingerprints agree more the fewer edits lie between two texts."""

import hashlib
import random

import numpy as np

from roadtally.llm import fingerprints as fp

RNG = random.Random(8)


def letters(n):
    return "".join(RNG.choices("abcdefgh é日\0", k=n))


def test_agreement_follows_the_edit_distance():
    text = letters(4000)
    few = list(text)
    for i in RNG.sample(range(4000), 4):
        few[i] = "Z"
    del few[1500]
    half = text[:2000] + letters(2000)
    prints = fp.fingerprints([text, "".join(few), half, letters(4000), text, ""])
    near = fp.likeness(np.repeat(prints[:1], 6, axis=0), prints)
    assert near[0] == near[4] == 1 and near[1] > 0.75 and 0.3 < near[2] < 0.7 and near[3] < 0.1


def test_equal_texts_have_equal_fingerprints_in_any_company():
    text = letters(300)
    alone = fp.fingerprints([text])[0]
    assert (fp.fingerprints([letters(5000), text, letters(299), text])[[1, 3]] == alone).all()


def test_edits_with_the_next_document(spark):
    texts = [letters(RNG.randint(0, 90)) for _ in range(50)] + ["", None, letters(2000)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (10**7, 500):
        found = {r["doc_id"]: r for r in
                 fp.fingerprint_edits(spark, docs, task_chars=size).collect()}
        assert len(found) == len(rows)
        for i, text in rows:
            text, after = text or "", texts[i - 1] or ""  # descending ids; the last meets the first
            half = len(text) // 2
            changed = text[:len(text) - half] + after[:half]
            assert found[i]["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
            assert found[i]["n_chars"] == len(text)
            assert (found[i]["near_edited"] == 1) or changed != text
    assert fp.fingerprint_edits(spark, docs.limit(0)).count() == 0
    one = fp.fingerprint_edits(spark, docs.where("doc_id = 52")).first()
    assert one["near_next"] == 1


def test_bands_link_similar_texts(spark):
    base = letters(3000)
    texts = [base, base, base[:1000] + "x" + base[1000:], letters(3000), letters(3000)]
    prints = [(i, p.tobytes().hex()) for i, p in enumerate(fp.fingerprints(texts))]
    found = fp.similar_texts(spark.createDataFrame(prints, "doc_id long, fingerprint string"))
    assert {(r["doc_id"], r["near_id"]) for r in found.collect()} == {(1, 0), (2, 0)}
