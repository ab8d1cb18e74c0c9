"""Near duplicates, repeated passages and benchmark passages against plain Python."""

import random

from roadtally.llm import components, decontamination, near_duplicates, repeated_passages
from roadtally.llm.words import hashed_words
from tests.llm import brute

RNG = random.Random(11)
VOCABULARY = ["".join(RNG.choices("abcdefghijklmnopqrstuvwxyzé", k=RNG.randint(2, 8)))
              for _ in range(3000)]


def prose(n):
    """Made-up text of n words."""
    return " ".join(RNG.choices(VOCABULARY, k=n))


def edited(text, changes):
    w = text.split()
    for i in RNG.sample(range(len(w)), changes):
        w[i] = RNG.choice(VOCABULARY)
    return " ".join(w)


def test_path_is_shortened_until_the_recall_is_met():
    length = near_duplicates.path_length(0.8, 0.999, 24, 8)
    assert 1 - (1 - 0.8**length) ** 24 >= 0.999 > 1 - (1 - 0.8 ** (length + 1)) ** 24


def test_paths_are_shortened_as_far_as_the_links_found_ask_for(spark, monkeypatch):
    lengths, candidates = [], near_duplicates._candidates
    monkeypatch.setattr(near_duplicates, "_candidates",
                        lambda s, items, length: lengths.append(length) or candidates(s, items, length))
    base = [prose(400) for _ in range(12)]
    for changes, expected in ((1, [8]), (8, [8, 6])):  # similarities of about 0.97 and 0.82
        lengths.clear()
        texts = [*base, *[" ".join([*t.split()[:-1], "end"]) if changes == 1 else edited(t, changes)
                          for t in base]]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        rows = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(spark, docs).collect()}
        assert [rows[i] for i in range(len(texts))] == brute.classes(texts)[0]
        assert lengths == expected


def test_classes_and_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 10)  # the large group spans blocks
    base = prose(200)
    texts = [edited(base, RNG.randint(0, 6)) for _ in range(35)]
    for _ in range(15):
        t = prose(RNG.randint(1, 150))
        texts += [t, edited(t, 1), t.upper().replace("É", "é")]
    texts += ["", "", None, "...", "one two", "One, two!", prose(9000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, class_id string")
    rows = {r["doc_id"]: r for r in near_duplicates.near_duplicates(spark, docs).collect()}
    assert len(rows) == len(texts)
    tops, links = brute.classes(texts)
    assert [rows[i]["class_id"] for i in range(len(texts))] == tops
    assert [rows[i]["n_links"] for i in range(len(texts))] == links
    assert near_duplicates.near_duplicates(spark, docs.limit(0)).count() == 0


def test_rows_with_null_or_repeated_ids_are_all_described(spark):
    text = prose(50)
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (9, None)],
                                 "doc_id long, text string")
    rows = near_duplicates.near_duplicates(spark, docs).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == ["4", "4", "9", "None"]
    assert {r["class_id"] for r in rows} == {4, 9}


def test_connected_follows_long_chains(spark):
    members = spark.createDataFrame([(k, k + d) for k in range(60) for d in (0, 1)] +
                                    [(1000, 500), (1000, 501)], "key long, item long")
    groups = {r["item"]: r["group"] for r in components.connected(spark, members).collect()}
    assert set(groups.values()) == {0, 500} and len(groups) == 63


def test_a_repeated_passage_stays_in_one_document_only(spark):
    passage = [prose(70) for _ in range(5)]
    own = [[prose(RNG.randint(20, 200)) for _ in range(2)] for _ in range(40)]
    line = prose(12)  # a short line that all documents share stays everywhere
    texts = [f"{a}\n{line}\n{b}" for a, b in own]
    for i in range(20):
        a, b = own[i]
        texts[i] = f"{a} {passage[i % 5]} {b}\n{line}"
    texts += ["", None, "ab " * 400, prose(80)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in repeated_passages.cut_repeated_passages(spark, docs).collect()}
    assert all(rows[i]["text"] == texts[i] and not rows[i]["removed"] for i in range(20, 44))
    for p in range(5):
        holders = [i for i in range(p, 20, 5) if passage[p] in rows[i]["text"]]
        assert len(holders) == 1
        for i in range(p, 20, 5):
            a, b = own[i]
            left = rows[i]["text"]
            assert left.startswith(a) and left.endswith(f"{b}\n{line}")
            if i not in holders:
                assert left == f"{a} {b}\n{line}"
                assert len(rows[i]["removed"]) == 1 and rows[i]["removed"][0] in texts[i]


def test_passages_inside_a_paragraph_are_found_at_the_least_length(spark):
    passages = [prose(50) for _ in range(100)]
    texts = [f"{prose(40)} {p} {prose(40)}" for p in passages for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r["text"] for r in
            repeated_passages.cut_repeated_passages(spark, docs).collect()}
    for i, p in enumerate(passages):
        assert (p in rows[2 * i]) != (p in rows[2 * i + 1])


def test_a_text_of_lines_from_many_documents_stays(spark):
    lines = [[prose(12) for _ in range(6)] for _ in range(30)]
    texts = ["\n".join(own) for own in lines]
    texts += ["\n".join(lines[i + k][k] for k in range(6)) for i in range(24)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in repeated_passages.cut_repeated_passages(spark, docs).collect():
        assert r["text"] == texts[r["doc_id"]] and not r["removed"]


def test_chunks_resist_insertions():
    def digests(text):
        words = hashed_words([text], as_written=True).hashes
        marks, plain = (f(words, 50) for f in (repeated_passages.chunk_marks,
                                               decontamination.fingerprints))
        assert (marks != plain).mean() > 0.8  # nearly all runs hold a chunk
        return {*marks[marks != plain].tolist()}

    text = prose(4000).split()
    changed = [*text[:500], "new", *text[500:2000], *text[2003:], "end"]
    before, after = digests(" ".join(text)), digests(" ".join(changed))
    assert len(before) > 200 and len(before - after) < 10 and len(after - before) < 10


def test_repeated_runs_equal_brute_force(spark):
    texts = [" ".join(RNG.choices("ab", k=RNG.randint(0, 60))) for _ in range(60)]
    texts += [texts[3], f"{texts[4]} {texts[5]}", "a " * 40, "a " * 30, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    keys = [r[0] for r in docs.selectExpr("doc_id", "xxhash64(doc_id, text) AS key")
            .orderBy("doc_id").select("key").collect()]
    wanted = brute.without_repeats(texts, keys, 9)
    for r in repeated_passages.cut_repeated_passages(spark, docs, 9).collect():
        assert (r["text"] or "").split() == wanted[r["doc_id"]]
        assert len(r["text"] or "") + sum(map(len, r["removed"])) == len(texts[r["doc_id"]] or "")


def test_benchmark_hits_equal_brute_force(spark):
    items = [(i, prose(RNG.choice([3, 9, 10, 11, 40]))) for i in range(12)]
    items += [(50, None), (51, "?!"), (52, items[0][1]), (None, prose(20))]
    texts = [prose(RNG.randint(0, 60)) for _ in range(30)] + ["", None, "..."]
    for i in range(25):
        w = items[i % 12][1].split()
        a = RNG.randint(0, max(0, len(w) - 10))
        texts.append(f"{prose(5)} {', '.join(w[a:a + RNG.randint(9, 30)]).upper()}. {prose(3)}"
                     .replace("É", "é"))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = {r["doc_id"]: r for r in
            decontamination.benchmark_hits(spark, docs, bench, filter_bits=1 << 10).collect()}
    known = [x for x in items if x[0] is not None]
    for i, text in enumerate(texts):
        assert (rows[i]["n_words"], rows[i]["n_hit"], rows[i]["items"]) == brute.benchmark_hits(
            text, known)
    assert decontamination.benchmark_hits(spark, docs, bench.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.benchmark_hits(spark, docs.limit(0), bench).count() == 0
