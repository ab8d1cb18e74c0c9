"""Benchmark passages inside training documents, found by winnowing.

Every stretch of ``window`` words is represented by the least hash among its
runs of k words, so two equal stretches always share it. A small bit filter of
the benchmark's fingerprints picks the stretches of the documents worth
comparing, and these are then joined to the benchmark's by their exact words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm.batches import in_text_batches
from roadtally.llm.words import gram_hashes, hashed_words, slices
from roadtally.session import new_work_dir

WINDOW_WORDS = 10
# Size of the bit filter, which every task holds: 512 KB however large the benchmark.
FILTER_BITS = 1 << 22
# A short item tells a leak if chance would put it into the corpus less often than this.
CHANCE = 0.001

_WINDOWS = "array<struct<at:int,size:int,words:string>>"


def fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """For each run of ``size`` words, the least hash of its shorter word runs."""
    k = (size + 1) // 2
    grams = gram_hashes(hashes, k)
    count = max(len(hashes) - size + 1, 0)
    least = grams[:count].copy()
    for i in range(1, size - k + 1):
        np.minimum(least, grams[i:i + count], out=least)
    return least


def _window_words(data: bytes, starts: np.ndarray, ends: np.ndarray, at: int, size: int) -> str:
    return " ".join(data[a:b].decode() for a, b in zip(starts[at:at + size], ends[at:at + size],
                                                       strict=True))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS,
                      id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The benchmark's windows: item (as text), size, words, and their fingerprint.

    An item shorter than ``window`` words is one window; one without words, or
    with a null text, has none.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item"], batch["text"], strict=True):
                words = hashed_words([text])
                n = len(words.hashes)
                size, data = min(n, window), words.data.tobytes()
                if size:
                    marks = fingerprints(words.hashes, size).view(np.int64)
                    rows += [(item, size, _window_words(data, words.starts, words.ends, i, size),
                              int(marks[i])) for i in range(n - size + 1)]
            yield pd.DataFrame(rows, columns=["item", "size", "words", "mark"])

    return (benchmark.select(F.col(id_column).cast("string").alias("item"),
                             F.coalesce(F.col(text_column), F.lit("")).alias("text"))
            .mapInPandas(cut, "item string, size int, words string, mark long"))


def _filter_words(windows: DataFrame, bits: int) -> np.ndarray:
    """The filter's 64-bit words: at most ``bits`` / 64 rows reach the driver."""
    place = F.expr(f"mark & {bits - 1}")
    rows = (windows.select(place.alias("place"))
            .groupBy((F.shiftright("place", 6)).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 AS int)))").alias("set")).collect())
    out = np.zeros(bits // 64, np.int64)
    for r in rows:
        out[r["word"]] = r["set"]
    return out.view(np.uint64)


def telling_items(spark: SparkSession, docs: DataFrame, benchmark: DataFrame,
                  window: int = WINDOW_WORDS, chance: float = CHANCE, text_column: str = "text",
                  filter_bits: int = FILTER_BITS) -> DataFrame:
    """``benchmark`` without the short items that documents also hold by chance.

    An item of fewer than ``window`` words goes if its words are so frequent in
    ``docs`` that, in random order, they would meet there ``chance`` times or more.
    A single word always goes. Both tables have their texts in ``text_column``.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = hashed_words(batch["text"].tolist())
            sizes = np.diff(words.bounds)
            short = np.repeat(sizes < window, sizes)
            yield pd.DataFrame({"text": np.repeat(batch["text"].to_numpy(), sizes)[short],
                                "mark": words.hashes.view(np.int64)[short]})

    path = new_work_dir(spark, "short-items")
    (benchmark.where(F.length(text_column) > 0).select(F.col(text_column).alias("text")).distinct()
     .mapInPandas(split, "text string, mark long").write.parquet(path))
    short = spark.read.parquet(path)
    if short.isEmpty():
        return benchmark
    wanted = _filter_words(short, filter_bits)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts):
                marks = hashed_words(texts[a:b]).hashes
                place = marks & np.uint64(filter_bits - 1)
                hit = wanted[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)
                found, n = np.unique(marks[hit.astype(bool)], return_counts=True)
                # Mark 0 counts all words.
                yield pd.DataFrame({"mark": np.append(found.view(np.int64), 0),
                                    "n": np.append(n, len(marks))})

    path = new_work_dir(spark, "word-counts")
    (in_text_batches(docs).where(F.length(text_column) > 0)
     .select(F.col(text_column).alias("text")).mapInPandas(count, "mark long, n long")
     .groupBy("mark").agg(F.sum("n").alias("n")).write.parquet(path))
    counts = spark.read.parquet(path)
    total = max((r["n"] for r in counts.where("mark = 0").collect()), default=0)
    if not total:
        return benchmark
    share = F.log(F.coalesce("n", F.lit(1)) / total)
    usual = (short.join(counts, "mark", "left").groupBy("text")
             .agg(F.sum(share).alias("share"), F.count("*").alias("words"))
             .where((F.col("words") == 1) | (F.col("share") + math.log(total) >= math.log(chance)))
             .select(F.col("text").alias(text_column)))
    return benchmark.join(usual, text_column, "left_anti")


def benchmark_hits(spark: SparkSession, docs: DataFrame, benchmark: DataFrame,
                   window: int = WINDOW_WORDS, id_column: str = "doc_id",
                   text_column: str = "text",
                   filter_bits: int = FILTER_BITS) -> DataFrame:
    """For every document: the id column, n_words, n_hit and items.

    n_hit counts the words inside any benchmark window that occurs in the
    document, and items lists the ids (as text) of the items with such windows,
    sorted. One row comes back for each row of ``docs``, repeats included; null
    texts have no words.
    """
    path = new_work_dir(spark, "benchmark-windows")
    benchmark_windows(benchmark, window).write.parquet(path)
    windows = spark.read.parquet(path)
    wanted = _filter_words(windows, filter_bits)
    # At most ``window`` values.
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts):
                words = hashed_words(texts[a:b])
                data, bounds = None, words.bounds
                found = [[] for _ in range(a, b)]
                for size in sizes:
                    marks = fingerprints(words.hashes, size)
                    place = marks & np.uint64(filter_bits - 1)
                    hit = wanted[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)
                    at = np.flatnonzero(hit)
                    doc = np.searchsorted(bounds, at, side="right") - 1
                    inside = at + size <= bounds[doc + 1]
                    for i, d in zip(at[inside].tolist(), doc[inside].tolist(), strict=True):
                        data = data or words.data.tobytes()
                        found[d].append({"at": i - int(bounds[d]), "size": size,
                                         "words": _window_words(data, words.starts, words.ends,
                                                                i, size)})
                yield pd.DataFrame({"key": batch["key"].iloc[a:b].to_numpy(),
                                    "n_words": np.diff(bounds), "windows": found})

    kind = docs.schema[id_column].dataType.simpleString()
    path = new_work_dir(spark, "benchmark-candidates")
    (in_text_batches(docs).select(F.col(id_column).cast("string").alias("key"),
                 F.coalesce(F.col(text_column), F.lit("")).alias("text"))
     .mapInPandas(candidates, f"key string, n_words long, windows {_WINDOWS}")
     .write.parquet(path))
    rows = spark.read.parquet(path).withColumn("row", F.monotonically_increasing_id())
    items = windows.groupBy("words").agg(F.collect_set("item").alias("items"))
    hits = (rows.where(F.size("windows") > 0).select("row", F.explode("windows").alias("w"))
            .select("row", "w.*").join(items, "words")
            .groupBy("row").agg(
                F.collect_list(F.sequence("at", F.col("at") + F.col("size") - 1)).alias("places"),
                F.collect_set("items").alias("sets"))
            .select("row", F.size(F.array_distinct(F.flatten("places"))).alias("hit"),
                    F.array_sort(F.array_distinct(F.flatten("sets"))).alias("items")))
    return (rows.drop("windows").join(hits, "row", "left")
            .select(F.col("key").cast(kind).alias(id_column), "n_words",
                    F.coalesce(F.col("hit").cast("long"), F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
