"""Each corpus operator applied to the whole of its table.

A query takes the session and the folder of the tables, as every job of the
library does, and reduces an operator's output to identifiers, counts and
checksums that are cheap to store and to compare.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm import (
    decontamination,
    fill_in_middle,
    fingerprints,
    language,
    markov,
    mixing,
    near_duplicates,
    packing,
    page_text,
    repeated_passages,
    sharding,
    token_files,
    vector_codes,
)
from roadtally.llm.encoding import read_tokenizer, tokenizer_file
from roadtally.session import new_work_dir
from roadtally.sources.tables import read_table

# The vocabulary used for all token counts, and the id that closes a document.
TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    packed = packing.pack_documents(read_table(spark, tables_dir, "documents"),
                                    read_tokenizer(tokenizer_file(TOKENIZER)), END_ID)
    return packed.select("doc_id", "piece", "start", "length",
                         F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each document, shards having equal numbers of rows."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    return sharding.mixed_shards(spark, rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document as read back from the token files written for all of them."""
    folder = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder,
                                  read_tokenizer(tokenizer_file(TOKENIZER)), END_ID)
    found = token_files.read_token_files(spark, folder).select(
        "name", F.col("key").cast("long").alias("doc_id"), "start", "n_tokens",
        F.crc32("ids").alias("ids_crc32"))
    return (found.join(token_files.file_starts(spark, folder), "name")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens",
                    "ids_crc32"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in passages of the benchmark."""
    hits = decontamination.benchmark_hits(spark, read_table(spark, tables_dir, "documents"),
                                          read_table(spark, tables_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit",
                       F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def _fold(parts: int) -> Column:
    """A fixed part of the documents by the checksum of their id, for held-out tests."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document, a quarter being held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _fold(4) == 2
    model = language.fit_language_model(docs.where(~held_out))
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint next to that of a half-replaced copy."""
    return fingerprints.fingerprint_edits(spark, read_table(spark, tables_dir, "documents"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability under the language model, a tenth being held out."""
    docs = read_table(spark, tables_dir, "documents")
    return markov.score_documents(spark, docs, _fold(10) == 0).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(spark, read_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without the passages that another document keeps."""
    return repeated_passages.cut_repeated_passages(
        spark, read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of each web page."""
    found = page_text.extract_articles(spark, read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def middle_last_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document rearranged to train the filling of gaps, and restored again."""
    pieces = fill_in_middle.rearranged_pieces(read_table(spark, tables_dir, "documents"))
    return fill_in_middle.restored_digests(pieces).select(
        F.col("key").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
        "output_sha256", "restored_sha256")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mixture of weighted sources takes."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size"))
    return mixing.mix_sources(spark, docs).select("doc_id", "size", "source_size", "target", "taken")


def coded_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding as sixteen one-byte codes, with its error and that of its label."""
    coded, books = vector_codes.encode_vectors(
        spark, read_table(spark, tables_dir, "embeddings"), keep=("label",))
    path = new_work_dir(spark, "vector-codes")
    coded.write.parquet(path)
    coded = spark.read.parquet(path)
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
