"""Language identification, by words first and by shorter pieces for the rest.

A word seen in training scores its frequency in each language. An unseen word
scores its character n-grams instead: at each place the longest n-gram that
training has seen counts, down to single characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.llm.batches import in_text_batches
from roadtally.llm.words import hashed_words, slices

UNKNOWN = "und"
# Labelled documents of each language that the model is fitted on, about so many,
# by hashed id. Languages with fewer documents are read whole.
SAMPLE_DOCS = 6000
# Most frequent words kept for each language, and the longest n-gram.
LANGUAGE_WORDS = 30_000
LONGEST = 4
_SMOOTH = 0.5


class LanguageModel:
    """Log frequencies of words and n-grams in each language, a row for each."""

    def __init__(self, languages: list[str], words: dict[str, np.ndarray],
                 grams: dict[str, np.ndarray]):
        self.languages = languages
        keys = list(words)
        hashes = hashed_words(keys).hashes if keys else np.zeros(0, np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        empty = np.zeros((0, len(languages)), np.float32)
        self.scores = np.array([words[w] for w in keys], np.float32)[order] if keys else empty
        self.grams = grams

    def unseen(self, word: str) -> np.ndarray:
        """The mean over a word's places of the longest known n-gram's scores."""
        marked, total, places = f"<{word}>", np.zeros(len(self.languages), np.float32), 0
        for i in range(len(marked) - 1):
            for n in range(LONGEST, 0, -1):
                found = self.grams.get(marked[i:i + n])
                if found is not None and len(marked) >= i + n:
                    total += found
                    places += 1
                    break
        return total / max(places, 1)

    def predict(self, texts: list[str]) -> Iterator[tuple[str, float]]:
        """The likeliest language of each text and its share of the probability."""
        fallen: dict[int, np.ndarray] = {}
        for a, b in slices(texts):
            folded = [t.lower() for t in texts[a:b]]
            words = hashed_words(folded)
            if not len(self.hashes) or not len(words.hashes):
                yield from ((UNKNOWN, 0.0) for _ in folded)
                continue
            distinct, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
            at = np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)
            known = self.hashes[at] == distinct
            scores = self.scores[at]
            data = words.data.tobytes()
            for i in np.flatnonzero(~known).tolist():
                key = int(distinct[i])
                if key not in fallen:
                    word = data[words.starts[first[i]]:words.ends[first[i]]].decode()
                    letters = any(c.isalpha() for c in word)
                    fallen[key] = self.unseen(word) if letters else np.zeros_like(scores[i])
                scores[i] = fallen[key]
            if len(fallen) > 50_000:
                fallen.clear()
            sums = np.zeros((len(words.hashes) + 1, len(self.languages)))
            np.cumsum(scores[back], axis=0, out=sums[1:], dtype=np.float64)
            for text, (i, j) in zip(folded, pairwise(words.bounds.tolist()), strict=True):
                total = sums[j] - sums[i]
                best = int(np.argmax(total))
                if any(map(str.isalpha, text)):
                    yield self.languages[best], float(1 / np.exp(total - total[best]).sum())
                else:
                    yield UNKNOWN, 0.0


def _log_shares(counts: pd.DataFrame, key: str, languages: list[str]) -> dict[str, np.ndarray]:
    """Smoothed log frequencies per language from rows (key, lang, n)."""
    table = (counts.pivot_table(index=key, columns="lang", values="n", aggfunc="sum", fill_value=0)
             .reindex(columns=languages, fill_value=0))
    values = table.to_numpy(np.float64) + _SMOOTH
    return dict(zip(table.index, np.log(values / values.sum(axis=0)).astype(np.float32),
                    strict=True))


def fit_language_model(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS,
                       language_words: int = LANGUAGE_WORDS, id_column: str = "doc_id",
                       text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Fit on about ``sample_docs`` whole documents of each language.

    Spark counts the words; the driver gets at most ``language_words`` counts a
    language and derives the n-grams from them. Without labelled rows every
    prediction is ``und``.
    """
    named = (labelled.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
             .select(F.col(lang_column).alias("lang"), F.col(id_column).alias("id"),
                     F.col(text_column).alias("text")))
    large = named.groupBy("lang").agg(F.count("*").alias("docs")).where(F.col("docs") > sample_docs)
    place = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1 << 30)) / (1 << 30)
    sample = (named.join(F.broadcast(large), "lang", "left")
              .where(F.col("docs").isNull() | (place * F.col("docs") < sample_docs))
              .select("lang", F.lower("text").alias("text")))
    words = (sample.select("lang", F.explode(F.regexp_extract_all(
                "text", F.lit(r"([0-9a-z\x{80}-\x{10FFFF}]+)"), F.lit(1))).alias("word"))
             .groupBy("lang", "word").agg(F.count("*").alias("n")))
    frequent = (words.withColumn("r", F.row_number().over(
                    Window.partitionBy("lang").orderBy(F.desc("n"), "word")))
                .where(F.col("r") <= language_words).drop("r").toPandas())
    if not len(frequent):
        return LanguageModel([], {}, {})
    languages = sorted(frequent["lang"].unique())
    grams: dict[tuple[str, str], int] = {}
    for lang, word, n in frequent[["lang", "word", "n"]].itertuples(index=False):
        marked = f"<{word}>"
        for size in range(1, LONGEST + 1):
            for i in range(len(marked) - size + 1):
                key = (lang, marked[i:i + size])
                grams[key] = grams.get(key, 0) + n
    pieces = pd.DataFrame([(g, lang, n) for (lang, g), n in grams.items()],
                          columns=["gram", "lang", "n"])
    by_size = [_log_shares(part, "gram", languages)
               for _, part in pieces.groupby(pieces["gram"].str.len())]
    return LanguageModel(languages, _log_shares(frequent, "word", languages),
                         {g: v for part in by_size for g, v in part.items()})


def identify_languages(docs: DataFrame, model: LanguageModel,
                       text_column: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1), read from the whole text alone.

    A text that is null or has no letters gets ``und`` and 0.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(model.predict(texts.fillna("").tolist()), columns=["lang", "score"])

    # Otherwise Spark would repeat the prediction in filters on its columns.
    once = predict.asNondeterministic()
    found = in_text_batches(docs).withColumn("_language", once(F.col(text_column)))
    return (found.withColumn("lang_pred", F.col("_language.lang"))
            .withColumn("score", F.col("_language.score")).drop("_language"))
