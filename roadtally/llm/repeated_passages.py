"""Passages that repeat across documents, found exactly to the word.

A gear hash rolls over the words and cuts the text wherever its bits say so, into
chunks that depend on nothing but the words around them: an insertion moves no cut
beyond its own surroundings. Every run of ``least_words`` words is marked by the
digest of its first whole chunk, so equal runs have equal marks, and neighbouring
runs mostly share one. Runs with no whole chunk are marked by the least hash among
their shorter word runs instead.

A text is thus a short list of stretches of one mark each. Stretches whose chunk no
other document has are settled. Of the others, equal ones are settled as a whole,
and one of each kind is compared with the other kinds run by run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm.batches import in_text_batches
from roadtally.llm.decontamination import fingerprints
from roadtally.llm.words import STEP, gram_hashes, hashed_words, mixed, slices
from roadtally.session import new_work_dir

# Successive words that two documents must share.
LEAST_WORDS = 50
# The lowest bits of the gear hash depend on as many words. A cut is where they are
# below this number, after one word in eleven.
GEAR_WORDS = 8
CUT_BELOW = 24


def cuts(hashes: np.ndarray) -> np.ndarray:
    """The words that end a chunk, by a gear hash: each step doubles the hash and
    adds the next word's, so a word has left the lowest bits after as many steps."""
    gear = np.zeros(len(hashes), np.uint64)
    for age in range(min(GEAR_WORDS, len(hashes))):
        gear[age:] += hashes[:len(hashes) - age] << np.uint64(age)
    found = np.flatnonzero(gear % np.uint64(1 << GEAR_WORDS) < CUT_BELOW)
    return found[found >= GEAR_WORDS - 1]


def chunk_marks(hashes: np.ndarray, least_words: int) -> np.ndarray:
    """For each run of ``least_words`` words, the digest of the first chunk inside it."""
    marks = fingerprints(hashes, least_words)
    ends = cuts(hashes)
    if len(ends) < 2:
        return marks
    sizes = np.diff(ends)
    place = np.arange(sizes.sum()) - np.repeat(ends[:-1] - ends[0], sizes)
    codes = mixed(hashes[ends[0] + 1:ends[-1] + 1] + place.astype(np.uint64) * STEP)
    digests = mixed(np.add.reduceat(codes, ends[:-1] - ends[0]) + sizes.astype(np.uint64))
    runs = np.arange(len(marks))
    # The first cut whose words all lie in the run, and the next one.
    first = np.searchsorted(ends, runs + GEAR_WORDS - 1)
    whole = first < len(ends) - 1
    whole[whole] = ends[first[whole] + 1] < runs[whole] + least_words
    marks[whole] = digests[first[whole]]
    return marks


def stretches(texts: list[str], least_words: int) -> tuple[np.ndarray, ...]:
    """The stretches of runs with one mark: text, first run, runs, mark, and a
    hash of all words."""
    words = hashed_words(texts, as_written=True)
    at = np.arange(max(len(words.hashes) - least_words + 1, 0))
    text = np.searchsorted(words.bounds, at, side="right") - 1
    inside = at + least_words <= words.bounds[text + 1]
    at, text = at[inside], text[inside]
    marks = chunk_marks(words.hashes, least_words)[at]
    runs = gram_hashes(words.hashes, least_words)[at]
    new = np.ones(len(at), bool)
    new[1:] = (marks[1:] != marks[:-1]) | (text[1:] != text[:-1])
    heads = np.flatnonzero(new)
    sizes = np.diff(heads, append=len(at))
    place = np.arange(len(at)) - np.repeat(heads, sizes)
    runs = runs * (2 * place + 1).astype(np.uint64)
    hashes = mixed(np.add.reduceat(runs, heads) + sizes.astype(np.uint64)) if len(at) else runs
    return (text[heads], at[heads] - words.bounds[text[heads]], sizes,
            marks[heads].view(np.int64), hashes.view(np.int64))


def _spans() -> Column:
    """The rows' stretches in one array, each as first run * 2^32 + runs."""
    return F.collect_set(F.shiftleft(F.col("at").cast("long"), 32) + F.col("runs")).alias("_spans")


def _without(text: str, starts: np.ndarray, ends: np.ndarray, spans: np.ndarray,
             least_words: int) -> tuple[str, list[str]]:
    """The text without the words of some runs, and what was cut."""
    first, runs = spans >> 32, spans & 0xFFFFFFFF
    steps = np.zeros(len(starts) + 1, np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, first + runs + least_words - 1, -1)
    repeated = (np.cumsum(steps[:-1]) > 0).view(np.int8)
    edges = np.flatnonzero(np.diff(repeated, prepend=0, append=0))
    raw, out, removed, done = text.encode(), [], [], 0
    for i, j in edges.reshape(-1, 2).tolist():
        begin = int(starts[i]) if i else 0
        end = int(starts[j]) if j < len(starts) else len(raw)
        # White space on one side goes too, but not the end of a line begun before.
        if i and (j == len(starts) or b"\n" in raw[ends[j - 1]:end]) and (
                b"\n" not in raw[ends[i - 1]:begin]):
            begin, end = int(ends[i - 1]), int(ends[j - 1])
        out.append(raw[done:begin].decode())
        removed.append(raw[begin:end].decode())
        done = end
    return "".join(out) + raw[done:].decode(), removed


def _cut(texts: list[str], spans: list[np.ndarray | None],
         least_words: int) -> tuple[list[str], list[list[str]]]:
    """The texts without their repeated passages, and those passages."""
    kept, removed = list(texts), [[] for _ in texts]
    chosen = [i for i, s in enumerate(spans) if s is not None and len(s)]
    for a, b in slices([texts[i] for i in chosen]):
        words = hashed_words([texts[i] for i in chosen[a:b]], as_written=True)
        before = 0
        for k, i in enumerate(chosen[a:b]):
            own = slice(words.bounds[k], words.bounds[k + 1])
            kept[i], removed[i] = _without(texts[i], words.starts[own] - before,
                                           words.ends[own] - before, spans[i], least_words)
            before += len(texts[i].encode()) + 1
    return kept, removed


def _repeated_runs(spark: SparkSession, texts: DataFrame, least_words: int) -> DataFrame:
    """The runs that a text with a lower key has too: key, at (first run), runs."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["text"].tolist()
            for a, b in slices(own):
                text, at, runs, marks, hashes = stretches(own[a:b], least_words)
                yield pd.DataFrame({"key": batch["key"].to_numpy()[a:b][text], "at": at,
                                    "runs": runs, "mark": marks, "hash": hashes})

    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts):
                words = hashed_words(texts[a:b], as_written=True)
                runs, spans = gram_hashes(words.hashes, least_words), batch["_spans"].iloc[a:b]
                at = [np.concatenate([np.arange(s >> 32, (s >> 32) + (s & 0xFFFFFFFF))
                                      for s in own.tolist()]) for own in spans]
                sizes = [len(x) for x in at]
                places = np.concatenate(at)
                yield pd.DataFrame({
                    "key": np.repeat(batch["key"].to_numpy()[a:b], sizes), "at": places,
                    "hash": runs[places + np.repeat(words.bounds[:-1], sizes)].view(np.int64)})

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = new_work_dir(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    rows = stored(texts.mapInPandas(cut, "key long, at int, runs int, mark long, hash long"),
                  "stretches")
    shared = stored(rows.groupBy("mark").agg(
        F.min("key").alias("first"), F.max("key").alias("last"),
        (F.min("hash") < F.max("hash")).alias("differ"))
        .where("first < last").select("mark", "differ"), "shared-marks")
    found = stored(rows.join(shared, "mark"), "shared-stretches")
    firsts = stored(found.groupBy("mark", "hash").agg(F.min("key").alias("first")),
                    "first-stretches")
    # The first text with a stretch stands for all that have it.
    settled = stored(found.join(firsts, ["mark", "hash"]).where("key > first OR differ")
                     .select("key", "at", "runs", (F.col("key") > F.col("first")).alias("whole")),
                     "settled-stretches")
    unsettled = stored(settled.where("NOT whole").groupBy("key").agg(_spans()), "unsettled")
    runs = stored(texts.join(unsettled, "key").mapInPandas(single, "key long, at int, hash long"),
                  "runs")
    firsts = stored(runs.groupBy("hash").agg(F.min("key").alias("first"), F.max("key").alias("last"))
                    .where("first < last").select("hash", "first"), "first-runs")
    return (settled.where("whole").select("key", "at", "runs")
            .unionByName(runs.join(firsts, "hash").where("key > first")
                         .select("key", "at", F.lit(1).alias("runs"))))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, least_words: int = LEAST_WORDS,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from the text, and listed in ``removed``.

    A passage is any run of at least ``least_words`` words, as written between
    white space, that another document has in the same order. Of the documents
    that hold it, the one with the least hashed id keeps it. Other text stays as
    it is, byte for byte; null texts stay null. Rows equal in id and text get the
    same result.
    """
    key = F.xxhash64(F.col(id_column), F.col(text_column))
    texts = (in_text_batches(docs).where(F.length(text_column) > 0)
             .select(key.alias("key"), F.col(text_column).alias("text")))
    path = new_work_dir(spark, "repeated-runs")
    (_repeated_runs(spark, texts, least_words).groupBy(F.col("key").alias("_key")).agg(_spans())
     .write.parquet(path))

    @F.pandas_udf("text string, removed array<string>")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        kept, removed = _cut(texts.fillna("").tolist(), spans.tolist(), least_words)
        return pd.DataFrame({"text": kept, "removed": removed})

    # Otherwise Spark would repeat the work in filters on its columns.
    once = cut.asNondeterministic()
    found = (docs.withColumn("_key", key).join(spark.read.parquet(path), "_key", "left")
             .withColumn("_cut", once(F.col(text_column), F.col("_spans"))))
    columns = [F.when(F.col(text_column).isNotNull(), F.col("_cut.text")).alias(c)
               if c == text_column else F.col(f"`{c}`") for c in docs.columns if c != "removed"]
    return found.select(*columns, F.col("_cut.removed").alias("removed"))
