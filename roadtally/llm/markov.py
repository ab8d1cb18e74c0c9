"""A hidden Markov model of word sequences, trained on all documents at once.

Words belong to classes, and latent states emit classes. Word counts and class
shares come from the whole training corpus. Each Baum-Welch pass runs over every
training document where it lies and adds up expected counts, of which only one
row per class reaches the driver. Scaled forward recursion then gives the exact
probability of any text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtally.llm.batches import in_text_batches
from roadtally.session import new_work_dir

STATES = 8
PASSES = 3
# Text whose vocabulary is counted together before anything is shuffled.
BLOCK_CHARS = 12_000_000
# A word with at least this share of all tokens has a class nearly of its own
# (there can be at most 1 / FREQUENT of them); others share one by their ending.
FREQUENT = 1e-5
WORD_CLASSES, ENDING_CLASSES = 1 << 16, 1 << 10
CLASSES = WORD_CLASSES + ENDING_CLASSES
END = "\n"  # stands for the end of a text; no word holds a line break
PRIOR = 0.1
SMOOTHING = 1000  # tokens of the overall mixture that every state is given
# Tokens whose recursions run side by side, and about how many documents may seed a state.
BATCH_TOKENS = 400_000
SEED_DOCS = 200


class MarkovModel(NamedTuple):
    """Shares that sum to one over states (``start``), next states (``moves``,
    by row) and classes (``emits``, a column for each state)."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


class ExpectedCounts:
    """What a Baum-Welch pass adds up."""

    def __init__(self, states: int):
        self.start = np.zeros(states)
        self.moves = np.zeros((states, states))
        self.emits = np.zeros((CLASSES, states))


def log_likelihoods(model: MarkovModel, texts: list[np.ndarray],
                    counts: ExpectedCounts | None = None) -> np.ndarray:
    """Natural log probability of each class sequence; none may be empty.

    With ``counts``, the backward recursion runs too and adds to them.
    """
    sizes = np.array([len(t) for t in texts])
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    # Tokens lie step by step: at each step those of all texts that are long enough.
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    offsets = np.concatenate([[0], np.cumsum(active)])
    steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    place = offsets[steps] + text_of
    classes = np.empty(len(place), np.int64)
    classes[place] = np.concatenate([texts[i] for i in order])
    emitted = model.emits[classes]
    ahead = np.empty_like(emitted)
    scales = np.empty(len(place))
    spans = list(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True))
    before = None
    for a, b in spans:
        here = (model.start if before is None else before[:b - a] @ model.moves) * emitted[a:b]
        scale = here.sum(axis=1)
        here /= scale[:, None]
        ahead[a:b], scales[a:b], before = here, scale, here
    if counts is not None:
        emitted /= scales[:, None]
        behind = np.ones((len(place), len(model.start)))
        for (a, b), (c, d) in zip(spans[-2::-1], spans[:0:-1], strict=True):
            onward = behind[c:d] * emitted[c:d]
            behind[a:a + d - c] = onward @ model.moves.T
            counts.moves += model.moves * (ahead[a:a + d - c].T @ onward)
        shares = ahead * behind
        counts.start += shares[:spans[0][1]].sum(axis=0)
        for k in range(len(model.start)):
            counts.emits[:, k] += np.bincount(classes, shares[:, k], CLASSES)
    out = np.empty(len(texts))
    logs = np.log(scales)
    out[order] = np.add.reduceat(logs[place], np.cumsum(sizes) - sizes)
    return out


def _batched(sequences: list[bytes]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Positions and class sequences of texts of like length, many at a time."""
    texts = [np.frombuffer(s, np.int32) for s in sequences]
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    start = size = 0
    for n, i in enumerate(order):
        size += len(texts[i])
        if size >= BATCH_TOKENS or n == len(order) - 1:
            chosen = order[start:n + 1]
            yield np.array(chosen), [texts[j] for j in chosen]
            start, size = n + 1, 0


def _gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Several batches at once, so that many texts of like length run together."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += int(batch["classes"].str.len().sum()) // 4
        if size >= 8 * BATCH_TOKENS:
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


class Corpus(NamedTuple):
    """Class sequences of all documents, with what the word counts say of them."""

    texts: DataFrame
    train_tokens: int
    class_shares: np.ndarray


def _blocks(docs: DataFrame, block_chars: int) -> DataFrame:
    """Documents as numbers into the vocabulary of their block.

    A block gives one row with its documents and one row for each of its words,
    with the word's occurrences in training documents.
    """

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, part = 0, TaskContext.get().partitionId() << 32
        keys, held, codes, size = [], [], [], 0
        index: dict = defaultdict()
        index.default_factory = index.__len__

        def rows() -> Iterator[pd.DataFrame]:
            train = [c for c, h in zip(codes, held, strict=True) if not h]
            counts = np.bincount(np.concatenate(train) if train else [], minlength=len(index))
            none = {"keys": None, "held": None, "sizes": None, "codes": None}
            yield pd.DataFrame({
                "block": [part + block], "at": None, "word": None, "n": None, "keys": [keys],
                "held": [held], "sizes": [[len(c) for c in codes]],
                "codes": [np.concatenate(codes).tobytes()]})
            words = [w.decode() for w in index]
            for a in range(0, len(words), 50_000):
                b = min(a + 50_000, len(words))
                yield pd.DataFrame({"block": part + block, "at": np.arange(a, b),
                                    "word": words[a:b], "n": counts[a:b], **none})

        for batch in batches:
            for key, text, out in zip(batch["key"], batch["text"], batch["held"], strict=True):
                words = text.encode().lower().split()  # bytes: only A-Z and ASCII spaces count
                words.append(END.encode())
                codes.append(np.fromiter(map(index.__getitem__, words), np.int32, len(words)))
                keys.append(key)
                held.append(bool(out))
                size += len(text) + 1
                if size >= block_chars:
                    yield from rows()
                    keys, held, codes, size, block = [], [], [], 0, block + 1
                    index.clear()
        if size:
            yield from rows()

    return docs.mapInPandas(number, "block long, at int, word string, n long, keys array<string>, "
                                    "held array<boolean>, sizes array<int>, codes binary")


def _word_class(count: Column, train_tokens: int) -> Column:
    """A word's class: by the word itself if frequent, else by its last two characters."""
    return F.when((count > 0) & (count >= FREQUENT * train_tokens), F.pmod(F.xxhash64("word"), F.lit(WORD_CLASSES))
                  ).otherwise(WORD_CLASSES + F.pmod(F.xxhash64(F.expr("right(word, 2)")),
                                                    F.lit(ENDING_CLASSES)))


def prepare_corpus(spark: SparkSession, docs: DataFrame, held_out: Column,
                   id_column: str = "doc_id", text_column: str = "text",
                   block_chars: int = BLOCK_CHARS) -> Corpus:
    """Count the words of the training documents and turn all texts into classes.

    ``texts`` has a row per document: key (the id as text), held_out, n_tokens,
    n_known (tokens seen in training), base_score (log10 probability by word
    frequency alone), word_score (the same given each token's class) and classes.
    """
    path = new_work_dir(spark, "numbered-words")
    _blocks(in_text_batches(docs).select(F.col(id_column).cast("string").alias("key"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                        held_out.alias("held")), block_chars
            ).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    words = rows.where(F.col("codes").isNull()).select("block", "at", "word", "n")
    total = words.agg(F.sum("n")).first()[0] or 0
    # A word has one row in each block, however often it occurs there.
    same = Window.partitionBy("word").orderBy("block")
    every = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted_path = new_work_dir(spark, "word-counts")
    (words.withColumn("c", F.sum("n").over(every)).withColumn("nth", F.row_number().over(same))
     .select("block", "at", "c", _word_class(F.col("c"), total).cast("int").alias("class"),
             (F.col("nth") == 1).alias("first"))
     .write.option("compression", "zstd").parquet(counted_path))
    counted = spark.read.parquet(counted_path)
    # At most CLASSES rows.
    totals = (counted.where("first AND c > 0").groupBy("class")
              .agg(F.sum("c").alias("tokens"), F.count("*").alias("words")).collect())
    tokens, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in totals:
        tokens[r["class"]], distinct[r["class"]] = r["tokens"], r["words"]
    base = total + PRIOR * (distinct.sum() + 1)
    in_class = tokens + PRIOR * (distinct + 1)

    def classify(block: pd.DataFrame, vocabulary: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(vocabulary["at"].to_numpy())
        count = vocabulary["c"].to_numpy()[order]
        kind = vocabulary["class"].to_numpy()[order].astype(np.int32)
        per_word = {"n_known": (count > 0).astype(np.int64),
                    "base_score": np.log10((count + PRIOR) / base),
                    "word_score": np.log10((count + PRIOR) / in_class[kind])}
        row = block.iloc[0]
        codes, sizes = np.frombuffer(row["codes"], np.int32), np.asarray(row["sizes"])
        starts = np.cumsum(sizes) - sizes
        sums = {name: np.add.reduceat(v[codes], starts) for name, v in per_word.items()}
        classes = kind[codes]
        return pd.DataFrame({
            "key": list(row["keys"]), "held_out": list(row["held"]), "n_tokens": sizes, **sums,
            "classes": [classes[a:a + n].tobytes() for a, n in zip(starts, sizes, strict=True)]})

    texts_path = new_work_dir(spark, "word-classes")
    (rows.where(F.col("codes").isNotNull()).select("block", "keys", "held", "sizes", "codes")
     .groupBy("block").cogroup(counted.select("block", "at", "c", "class").groupBy("block"))
     .applyInPandas(classify, "key string, held_out boolean, n_tokens long, n_known long, "
                              "base_score double, word_score double, classes binary")
     .write.option("compression", "zstd").parquet(texts_path))
    # What unseen words may take is spread over the classes they can fall into.
    shares = tokens + PRIOR * distinct
    shares[WORD_CLASSES:] += PRIOR / ENDING_CLASSES
    return Corpus(spark.read.parquet(texts_path), int(total), shares / shares.sum())


def _first_model(corpus: Corpus, states: int) -> MarkovModel:
    """States seeded by documents that differ most, out of ``SEED_DOCS`` at most."""
    overall = corpus.class_shares
    train = corpus.texts.where("NOT held_out")
    share = SEED_DOCS / max(train.count(), 1)
    chosen = F.pmod(F.xxhash64(F.lit("seed"), "key"), F.lit(1 << 30)) < share * 2**30
    rows = train.where(chosen).select("classes").limit(2 * SEED_DOCS).collect()
    seen = np.array([np.bincount(np.frombuffer(r["classes"], np.int32), minlength=CLASSES)
                     for r in rows]).reshape(len(rows), CLASSES)
    emits = np.tile(overall[:, None], (1, states))
    if len(rows):
        scaled = np.sqrt(seen / seen.sum(axis=1, keepdims=True))
        chosen = [int(np.argmax(seen.sum(axis=1)))]
        while len(chosen) < states:
            near = (scaled @ scaled[chosen].T).max(axis=1)
            chosen.append(int(np.argmin(near - np.minimum(seen.sum(axis=1), 300) / 1000)))
        for k, i in enumerate(chosen):
            emits[:, k] = 0.5 * overall + 0.5 * seen[i] / seen[i].sum()
    moves = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    return MarkovModel(np.full(states, 1 / states), moves, emits)


def train(corpus: Corpus, states: int = STATES, passes: int = PASSES) -> MarkovModel:
    """Baum-Welch over every training document, ``passes`` times."""
    model = _first_model(corpus, states)
    texts = corpus.texts.where("NOT held_out").select("classes")
    for _ in range(passes):

        def expect(batches: Iterator[pd.DataFrame],
                   model: MarkovModel = model) -> Iterator[pd.DataFrame]:
            counts = ExpectedCounts(states)
            for batch in _gathered(batches):
                for _, sequences in _batched(batch["classes"].tolist()):
                    log_likelihoods(model, sequences, counts)
            # Rows after the classes hold the moves from each state, then the starts.
            table = np.vstack([counts.emits, counts.moves, counts.start])
            used = np.flatnonzero(table.any(axis=1))
            yield pd.DataFrame({"row": used, **{f"s{k}": table[used, k] for k in range(states)}})

        columns = [f"s{k}" for k in range(states)]
        sums = (texts.mapInPandas(expect, "row int, " + ", ".join(f"{c} double" for c in columns))
                .groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toPandas())
        table = np.zeros((CLASSES + states + 1, states))
        table[sums["row"].to_numpy(int)] = sums[columns].to_numpy()
        emits = table[:CLASSES] + SMOOTHING * corpus.class_shares[:, None]
        moves, start = table[CLASSES:-1] + PRIOR, table[-1] + PRIOR
        model = MarkovModel(start / start.sum(), moves / moves.sum(axis=1, keepdims=True),
                            emits / emits.sum(axis=0))
    return model


def score(corpus: Corpus, model: MarkovModel) -> DataFrame:
    """``corpus.texts`` without the classes, with score: the text's log10 probability."""
    columns = [c for c in corpus.texts.columns if c != "classes"]

    def recurse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _gathered(batches):
            found = np.zeros(len(batch))
            for at, sequences in _batched(batch["classes"].tolist()):
                found[at] = log_likelihoods(model, sequences) / np.log(10)
            yield batch[columns].assign(score=found + batch["word_score"].to_numpy())

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in corpus.texts.schema
                       if f.name != "classes")
    return corpus.texts.mapInPandas(recurse, f"{schema}, score double")


def score_documents(spark: SparkSession, docs: DataFrame, held_out: Column,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Train on the documents that aren't held out and score them all.

    Null texts count as empty and hold the end token alone. Without training
    documents every token is unknown.
    """
    corpus = prepare_corpus(spark, docs, held_out, id_column, text_column)
    kind = docs.schema[id_column].dataType.simpleString()
    return (score(corpus, train(corpus)).withColumn("key", F.col("key").cast(kind))
            .withColumnRenamed("key", id_column)
            .withColumn("train_tokens", F.lit(corpus.train_tokens).cast("long")))
