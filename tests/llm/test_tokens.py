"""Encoding, packing and token files against the plain tokenizer."""

import random
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadtally.llm import packing, token_files
from roadtally.llm.encoding import TextEncoder

# Made-up texts: empty, null, marks, special-token strings, odd spaces, repeats.
TEXTS = [(0, "One two, three."), (1, ""), (2, None), (3, "a ~ b~c ~"), (4, "x " * 9000),
         (5, "<|endoftext|>A\n\nb\tc d́ ́"), (6, "One two, three."),
         (7, "word" * 3000), (None, "no id"), (9, "9" * 50)]


def plain_ids(tokenizer, text):
    return Tokenizer.from_str(tokenizer).encode(text or "", add_special_tokens=False).ids


def test_word_lookup_equals_whole_text_encoding(tokenizer):
    encoder = TextEncoder(tokenizer, cache_words=3)
    for _ in range(2):
        found = encoder.encode([text or "" for _, text in TEXTS])
        for (_, text), ids in zip(TEXTS, found, strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == plain_ids(tokenizer, text)


def test_every_character_before_every_closing_mark(tokenizer):
    encoder = TextEncoder(tokenizer)
    points = [chr(i) for i in range(1, 0x110000) if not 0xD800 <= i < 0xE000]
    for mark in ".,;:!?":
        # One text each for those that are met in European texts, hundreds together beyond.
        texts = [f"x{c}{mark} y" for c in points[:0x500]]
        texts += [" ".join(f"{c}{mark}" for c in points[i:i + 300]) + " y" for i in range(0x500, 0x3400, 300)]
        texts += [" ".join(f"{c}{mark}" for c in points[i:i + 9000:29]) + " y" for i in range(0x3400, len(points), 9000)]
        plain = encoder._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        assert encoder.encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in plain]


def test_words_of_every_kind(tokenizer):
    rng, encoder = random.Random(14), TextEncoder(tokenizer, cache_words=500)
    kinds = ["abcdefgh", "ABC", "éÉñßøþÿ×÷", "019", "'st'll", ".,;:!?", "#*-_~<|", "İıΣσςЖж中\u0301\x1c\x85\xa0"]
    texts = ["".join(rng.choice(rng.choice(kinds)) if rng.random() < 0.85 else rng.choice(" \n\t") for _ in range(60))
             for _ in range(4000)]
    plain = encoder._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    for text, own, e in zip(texts, encoder.encode(texts), plain, strict=True):
        assert own == np.array(e.ids, "<u4").tobytes(), text


@pytest.mark.parametrize("lengths", [
    [], [10], [6, 6, 4, 4, 5, 5], [7, 7, 6, 6, 4, 4, 3, 3], [5, 4, 4, 3, 2, 2], [9, 8, 2, 1]])
def test_bins_are_as_few_as_possible(lengths):
    bins = packing.pack_lengths(lengths, 10)
    assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in b) <= 10 for b in bins)
    assert len(bins) == -(-sum(lengths) // 10)


def test_search_beats_best_fit():
    rng = random.Random(5)
    won = 0
    for _ in range(60):
        lengths = []
        for _ in range(6):  # bins that a perfect packing fills exactly
            a, b = sorted(rng.sample(range(1, 30), 2))
            lengths += [a, b - a, 30 - b]
        rng.shuffle(lengths)
        bins = packing.pack_lengths(lengths, 30)
        assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
        won += len(packing.best_fit(lengths, 30)) > len(bins)
        assert len(bins) == 6
    assert won


def test_large_blocks_are_improved_too():
    rng, lengths = random.Random(8), []
    for _ in range(400):  # sequences that a perfect packing fills exactly, three pieces each
        a, b = rng.randint(1050, 1700), rng.randint(1050, 1300)
        lengths += [a, b, 4096 - a - b]
    rng.shuffle(lengths)
    fitted, bins = packing.best_fit(lengths, 4096), packing.pack_lengths(lengths, 4096)
    assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in b) <= 4096 for b in bins)
    assert len(bins) <= len(fitted) - 20


def test_thousands_of_short_documents():
    lengths = [500] + [3] * 2564
    assert len(packing.pack_lengths(lengths, 4096)) == 3


def test_packed_documents_are_whole(spark, tokenizer):
    docs = spark.createDataFrame([(i, t, "x") for i, t in TEXTS],
                                 "doc_id long, text string, offset string")
    rows = packing.pack_documents(docs, tokenizer, 1).toPandas()
    for i, text in TEXTS:
        own = rows[rows.doc_id.isna()] if i is None else rows[rows.doc_id == i]
        own = own.sort_values("piece")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*plain_ids(tokenizer, text), 1]
        assert own["start"].tolist() == [0, *accumulate(own["length"])][:-1]
        assert (own["length"][:-1] == 4096).all()
    for _, group in rows.sort_values("offset").groupby("sequence_id"):
        assert group["offset"].tolist() == [0, *accumulate(group["length"])][:-1]
        assert group["length"].sum() <= 4096
    assert packing.pack_documents(docs.limit(0), tokenizer, 1).count() == 0


def test_wavelet_matrix_against_the_sequence():
    values = np.random.default_rng(3).integers(0, 40, 3000)
    matrix = token_files.WaveletMatrix.build(values, 6)
    assert matrix.values().tolist() == values.tolist()
    for at in (0, 1, 511, 512, 1999, 2999):
        assert matrix.access(at) == values[at]
    for v in (0, 7, 39, 41):
        places = np.flatnonzero(values == v)
        assert matrix.count(v, 100, 2500) == ((places >= 100) & (places < 2500)).sum()
        assert matrix.locate(v, len(places)) == -1
        for n in (0, len(places) - 1):
            if n >= 0 and len(places):
                assert matrix.locate(v, n) == places[n]


def test_large_ids_are_kept_or_refused():
    values = np.array([4464, 70000, 0])
    assert token_files.WaveletMatrix.build(values, 17).values().tolist() == values.tolist()
    with pytest.raises(ValueError):
        token_files.WaveletMatrix.build(values, 16)


def test_token_files_round_trip(spark, tokenizer, tmp_path):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    folder = str(tmp_path / "files")
    token_files.write_token_files(docs, folder, tokenizer, 1, file_chars=2000, file_tokens=50)
    starts = {r["name"]: r["before"] for r in token_files.file_starts(spark, folder).collect()}
    assert len(starts) > 2
    rows = sorted((starts[r["name"]] + r["start"], r["key"], r["n_tokens"], bytes(r["ids"]))
                  for r in token_files.read_token_files(spark, folder).collect())
    want = sorted(TEXTS, key=lambda r: -1 if r[0] is None else r[0])
    place = 0
    for (start, key, n, ids), (i, text) in zip(rows, want, strict=True):
        assert (start, key) == (place, None if i is None else str(i))
        assert np.frombuffer(ids, "<u4").tolist() == [*plain_ids(tokenizer, text), 1]
        place += n
