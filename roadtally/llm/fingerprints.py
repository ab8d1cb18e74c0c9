"""Fingerprints whose agreement tells how close two texts are in edit distance.

All texts take the same random walk: at each step the character under the
pointer and the step number decide whether the pointer moves on. After an edit
two walks soon fall into step again, so edits become mismatches between the
characters met at equal steps. A fingerprint samples those steps, and bands of
sampled places bring similar texts together.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm.batches import in_text_batches
from roadtally.session import new_work_dir

PLACES = 128
# Characters that count as one under the pointer.
CONTEXT = 4
# Text that one task fingerprints together.
TASK_CHARS = 12_000_000
# A band is a sample of places that must all agree; 24 bands of 4 find texts that
# agree in 70 % of the places with a probability of 99.8 %.
BANDS, BAND_PLACES = 24, 4

_RANDOM = np.random.default_rng(9)
_MOVES = _RANDOM.integers(0, 2, (8192, 256)).astype(np.int64)
_MOVES[:, 0] = 0
_BAND_OF = [np.sort(_RANDOM.choice(PLACES, BAND_PLACES, replace=False)) for _ in range(BANDS)]


def sampled_steps(steps: int) -> dict[int, list[int]]:
    """The steps at which each place takes a new sample, up to ``steps``.

    A place keeps the sample it took last. The gaps grow in proportion, which
    leaves it with a step drawn evenly from a walk of any length, and with the
    same step for most walks of nearly equal length.
    """
    found = defaultdict(list)
    for place in range(PLACES):
        draw, at = np.random.default_rng(1000 + place), 0
        while at < steps:
            found[at].append(place)
            at = int(at / draw.random()) + 1 if at else int(1 / draw.random())
    return found


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of ``PLACES`` bytes for each text; empty texts get zeros."""
    out = np.zeros((len(texts), PLACES), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-sizes, kind="stable")
    order = order[:np.count_nonzero(sizes)]
    if not len(order):
        return out
    sizes = sizes[order]
    # Two steps a character on average, and six standard deviations more.
    steps = (2 * sizes + 6 * np.sqrt(2 * sizes)).astype(np.int64) + 16
    pad = "\0" * CONTEXT
    points = np.frombuffer("".join(texts[i] + pad for i in order).encode("utf-32-le"), np.uint32)
    codes = np.maximum((points * np.uint32(2654435761)) >> np.uint32(24), 1).astype(np.uint8)
    met = points.astype(np.uint32)
    for i in range(1, CONTEXT):
        met[:-i] = met[:-i] * np.uint32(0x01000193) + points[i:]
    starts = np.cumsum(sizes + CONTEXT) - (sizes + CONTEXT)
    codes[starts + sizes] = 0  # a pointer past the last character stays
    at = starts.copy()
    prints = np.zeros((PLACES, len(order)), np.uint8)
    samples = sampled_steps(int(steps[0]))
    active = np.searchsorted(-steps, -np.arange(steps[0]), side="left")
    for step, n in enumerate(active.tolist()):
        here = at[:n]
        if step in samples:
            seen = met[here] ^ np.uint32(step * 2246822519 & 0xFFFFFFFF)
            seen = (seen * np.uint32(3266489917)) >> np.uint32(24)
            prints[samples[step], :n] = seen
        here += _MOVES[step & 8191].take(codes.take(here))
    out[order] = prints.T
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of places at which fingerprints agree, row by row."""
    return (a == b).mean(axis=1)


def _edited(text: str, following: str) -> str:
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


_RESULT = ("key string, n_chars long, edited_sha256 string, fingerprint string, "
           "edited_fingerprint string, near_edited double, near_next double")


def _described(keys: list, texts: list[str], prints: np.ndarray) -> pd.DataFrame:
    """Results of all texts but the last, each with its successor in the list."""
    changed = [_edited(a, b) for a, b in zip(texts, texts[1:], strict=False)]
    edited = fingerprints(changed)
    own = prints[:-1]
    return pd.DataFrame({
        "key": keys[:-1], "n_chars": [len(t) for t in texts[:-1]],
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in changed],
        "fingerprint": [p.tobytes().hex() for p in own],
        "edited_fingerprint": [p.tobytes().hex() for p in edited],
        "near_edited": likeness(own, edited), "near_next": likeness(own, prints[1:])})


def fingerprint_edits(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text", task_chars: int = TASK_CHARS) -> DataFrame:
    """Fingerprint each text and a copy whose second half comes from the next document.

    Documents follow each other in descending id order, null ids last, and the
    first follows the last. Each task takes a stretch of that order; the texts
    at the stretches' ends are kept, and a second step pairs them up. Null texts
    count as empty; equal texts have equal fingerprints.
    """

    def stretch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, size = TaskContext.get().partitionId(), 0
        keys: list = []
        texts: list[str] = []

        def described(keys: list, texts: list[str]) -> pd.DataFrame:
            out = _described(keys, texts, fingerprints(texts))
            return out.assign(part=part, end=None, edge=None)

        def edge(end: int, at: int) -> pd.DataFrame:
            found = {"key": keys[at:][:1], "part": part, "end": end, "edge": texts[at:][:1]}
            return pd.DataFrame(found).reindex(columns=columns).astype(object)

        columns = [c.split()[0] for c in _RESULT.split(", ")] + ["part", "end", "edge"]
        for batch in batches:
            begins = not keys
            keys += batch["key"].tolist()
            texts += batch["text"].tolist()
            if begins and keys:
                yield edge(0, 0)
            size += int(batch["text"].str.len().sum())
            if size >= task_chars:
                yield described(keys, texts)
                keys, texts, size = keys[-1:], texts[-1:], 0
        if len(keys) > 1:
            yield described(keys, texts)
        if keys:
            yield edge(1, -1)

    def joints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text, after in zip(batch["key"], batch["edge"], batch["after"], strict=True):
                texts = [text, after]
                yield _described([key, None], texts, fingerprints(texts))

    chars = docs.agg(F.sum(F.length(text_column) + 1)).first()[0] or 1
    path = new_work_dir(spark, "fingerprints")
    (in_text_batches(docs).select(F.col(id_column).alias("id"),
                 F.coalesce(F.col(text_column), F.lit("")).alias("text"))
     .repartitionByRange(-(-chars // task_chars), F.desc("id"))
     .sortWithinPartitions(F.desc("id"), "text")
     .select(F.col("id").cast("string").alias("key"), "text")
     .mapInPandas(stretch, f"{_RESULT}, part int, end int, edge string").write.parquet(path))
    rows = spark.read.parquet(path)
    # Two texts a task: each stretch's last one meets the first one of the next stretch.
    edges = rows.where(F.col("end").isNotNull())
    firsts = edges.where("end = 0").select("part", F.col("edge").alias("after"))
    parts = [r["part"] for r in firsts.select("part").orderBy("part").collect()]
    follows = spark.createDataFrame(
        list(zip(parts, parts[1:] + parts[:1], strict=True)), "part int, next_part int")
    pairs = (edges.where("end = 1").join(follows, "part")
             .join(firsts.withColumnRenamed("part", "next_part"), "next_part")
             .select("key", "edge", "after"))
    names = [c.split()[0] for c in _RESULT.split(", ")]
    kind = docs.schema[id_column].dataType.simpleString()
    return (rows.where(F.col("end").isNull()).select(*names)
            .unionByName(pairs.mapInPandas(joints, _RESULT))
            .withColumn("key", F.col("key").cast(kind)).withColumnRenamed("key", id_column))


def similar_texts(prints: DataFrame, least: float = 0.7, id_column: str = "doc_id",
                  print_column: str = "fingerprint") -> DataFrame:
    """Texts linked to the first one they share a band with: id, near_id, likeness.

    Equal fingerprints form one group and every other member links to its least
    id. Different ones link to the least id of each band they fall into, if at
    least ``least`` of all places agree, so a large group gives one row for each
    member and band, not one for each pair.
    """
    groups = prints.groupBy(F.col(print_column).alias("print")).agg(F.min(id_column).alias("head"))
    copies = (prints.join(groups, F.col(print_column) == F.col("print"))
              .where(F.col(id_column) > F.col("head"))
              .select(F.col(id_column), F.col("head").alias("near_id"),
                      F.lit(1.0).alias("likeness")))
    keys = F.array(*[F.xxhash64(F.lit(b), *[F.substring("print", 2 * int(p) + 1, 2) for p in band])
                     for b, band in enumerate(_BAND_OF)])
    bands = groups.select("head", "print", F.explode(keys).alias("band"))
    leaders = bands.groupBy("band").agg(F.min_by("print", "head").alias("other"),
                                        F.min("head").alias("near_id"))
    agree = sum(F.when(F.substring("print", 2 * p + 1, 2) == F.substring("other", 2 * p + 1, 2), 1)
                .otherwise(0) for p in range(PLACES)) / PLACES
    near = (bands.join(leaders, "band").where(F.col("head") > F.col("near_id"))
            .select("head", "near_id", "print", "other").distinct()
            .select(F.col("head").alias(id_column), "near_id", agree.alias("likeness"))
            .where(F.col("likeness") >= least))
    return copies.unionByName(near)
