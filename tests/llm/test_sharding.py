"""Shards hold equal numbers of rows and the same mixture."""

from collections import Counter

from roadtally.llm.sharding import mixed_shards


def test_every_shard_matches_the_mixture(spark):
    # Made-up rows: one source with half of them, a null source, repeated rows.
    rows = [(i, "big" if i % 2 else None if i % 10 == 0 else f"s{i % 6}", "own") for i in range(1000)]
    rows += [(3, "big", "own")] * 5
    docs = spark.createDataFrame(rows, "doc_id long, source string, shard string")
    out = mixed_shards(spark, docs, shards=7).collect()
    assert Counter((r["doc_id"], r["source"]) for r in out) == Counter(r[:2] for r in rows)
    sizes = Counter(r["shard"] for r in out)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for s, n in sizes.items():
        assert sorted(r["slot"] for r in out if r["shard"] == s) == list(range(n))
    for source in {r[1] for r in rows}:
        held = Counter(r["shard"] for r in out if r["source"] == source)
        assert max(held.values()) - min(held.get(s, 0) for s in range(7)) <= 2


def test_few_or_no_rows(spark):
    docs = spark.createDataFrame([(None, None), (1, "a")], "doc_id long, source string")
    assert len({r["shard"] for r in mixed_shards(spark, docs, shards=5).collect()}) == 2
    assert mixed_shards(spark, docs.limit(0)).count() == 0
