"""Each source gets its target number of words, and no document is overused."""

from collections import defaultdict

import pytest

from roadtally.llm.mixing import mix_sources


def mixed(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, taken string")
    return mix_sources(spark, docs, **options).collect()


def by_hand(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Targets by source: whatever is over the limit goes to the others, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, over = dict.fromkeys(order, 0.0), share * sum(sizes.values())
    free = [s for s in order if sizes[s]]
    while over > 1e-9 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += over * weight[s] / total
        over = sum(max(target[s] - most * sizes[s], 0) for s in free)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
        free = [s for s in free if target[s] < most * sizes[s]]
    return target


def sizes_of(rows):
    sizes = defaultdict(int)
    for _, source, size, _ in rows:
        sizes[source] += size or 0
    return sizes


def test_sources_meet_their_targets(spark):
    # Made-up rows: one source with most rows, a null source, empty and repeated documents.
    sources = ["hot"] * 6 + ["é", None, "b", "a"]
    rows = [(i, sources[i % 10], i * 7 % 41, "own") for i in range(4000)]
    rows += [(i, "empty", 0, "own") for i in range(5)] + [(None, "b", None, "own"), (3, "hot", 21, "own")]
    sizes = sizes_of(rows)
    for options in ({}, {"weights": (1, 1), "share": 0.3}, {"share": 5.0}):
        found, target = mixed(spark, rows, **options), by_hand(sizes, **options)
        assert len(found) == len(rows)
        taken = defaultdict(int)
        for r in found:
            assert r["taken"] % r["size"] == 0 if r["size"] else r["taken"] == 0
            assert r["taken"] <= 2 * (r["size"] or 0) and r["source_size"] == sizes[r["source"]]
            assert r["target"] == pytest.approx(target[r["source"]])
            taken[r["source"]] += r["taken"]
        assert all(abs(taken[s] - target[s]) <= 41 for s in sizes)


def test_larger_budgets_keep_what_smaller_ones_took(spark):
    rows = [(i, "ab"[i % 2], 10, None) for i in range(3000)]
    small, large = ({r["doc_id"]: r["taken"] for r in mixed(spark, rows, share=s)} for s in (0.4, 0.7))
    assert all(large[i] >= n for i, n in small.items())
    assert small == {r["doc_id"]: r["taken"] for r in mixed(spark, rows[::-1], share=0.4)}


def test_no_rows_and_nothing_to_take(spark):
    assert mixed(spark, []) == []
    assert [r["taken"] for r in mixed(spark, [(1, "a", 0, None), (2, None, None, None)])] == [0, 0]
    # One document that is most of its source is taken if that is nearer to the target.
    assert sum(r["taken"] for r in mixed(spark, [(1, "a", 100, None), (2, "a", 1, None)], share=0.9)) >= 100
