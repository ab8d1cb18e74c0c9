"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, and its result is
written to the shared work folder before the next begins, so a lost executor
costs no finished stage. All stages but the last return documents with the
columns they came with.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm import decontamination, language, near_duplicates, packing, repeated_passages
from roadtally.llm.encoding import read_tokenizer, tokenizer_file
from roadtally.llm.queries import END_ID, TOKENIZER
from roadtally.session import new_work_dir
from roadtally.sources.tables import read_table

# A language that gets less than this share of the probability is a guess.
LEAST_LANGUAGE_SCORE = 0.5


def _set_aside(docs: DataFrame) -> Column:
    """All columns but the text in one, so that no operator's new column meets them."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("own")


def _with_changes(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them changed."""
    own = {c: F.col("text") if c == "text" else F.col(f"own.`{c}`") for c in docs.columns}
    return rows.select(*[c.alias(name) for name, c in {**own, **changed}.items()])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the model tells; ``lang`` becomes that language.

    Texts that are null, empty or without letters go.
    """
    found = language.identify_languages(docs.select(_set_aside(docs), "text"),
                                        language.fit_language_model(docs))
    sure = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return _with_changes(found.where(sure), docs, lang=F.col("lang_pred"))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class, that with the least id; rows without an id come last.

    Every row gets a name of its own first, so rows with missing or repeated ids
    are told apart, and of rows equal in everything one stays.
    """
    name = F.concat(F.when(F.col("doc_id").isNull(), "1").otherwise("0"),
                    F.lpad(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), 20, "0"),
                    F.lit("-"), F.monotonically_increasing_id().cast("string"))
    path = new_work_dir(spark, "named-documents")
    docs.select(_set_aside(docs), "text", name.alias("name")).write.parquet(path)
    named = spark.read.parquet(path)
    classes = near_duplicates.near_duplicates(spark, named, id_column="name")
    others = classes.where("name != class_id").select("name")
    return _with_changes(named.join(others, "name", "left_anti"), docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that another one keeps; emptied ones go."""
    cut = repeated_passages.cut_repeated_passages(
        spark, docs.select(_set_aside(docs), "doc_id", "text"))
    changed = F.size("removed") > 0
    size = F.when(changed, F.length("text")).otherwise(F.col("own.n_chars"))
    return _with_changes(cut.where(~changed | (F.trim("text") != "")), docs,
                         n_chars=size.cast(docs.schema["n_chars"].dataType))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten successive words, and no whole shorter item,
    with the benchmark.

    Short items that documents also hold by chance do not count. Documents are
    told apart by their texts, so missing or repeated ids don't matter.
    """
    items = decontamination.telling_items(spark, docs, read_table(spark, sf_dir, "benchmark"))
    digest = F.sha2("text", 256)
    hits = decontamination.benchmark_hits(spark, docs.select(digest.alias("digest"), "text"), items,
                                          id_column="digest")
    leaked = hits.where("n_hit > 0").select(F.col("digest").alias("_leaked")).distinct()
    return docs.join(leaked, digest == F.col("_leaked"), "left_anti")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, placed in training sequences."""
    return packing.pack_documents(docs, read_tokenizer(tokenizer_file(TOKENIZER)), END_ID)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near_duplicates", one_of_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("benchmark", without_benchmark_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
