"""Near-duplicate documents: a Jaccard self-join on runs of five words.

A MinHash LSH forest finds the candidates. Each tree is a prefix trie over the
documents' paths of min-hash values. Documents that share a whole path come first,
and are compared exactly, in blocks that return counts and groups instead of pairs.
The least similarity among the links found then tells how far paths must be
shortened for such links to be found with the wanted probability. Shorter paths join
more documents; groups that grew are compared again, until no link asks for more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm.batches import in_text_batches
from roadtally.llm.components import connected
from roadtally.llm.words import gram_hashes, hashed_words, mixed, slices
from roadtally.session import new_work_dir

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
TREES, LONGEST_PATH = 24, 8
# Each step of a path is kept as a two-byte label.
LABEL_BYTES = 2
# Texts, and characters of text, that one comparison holds on each side.
BLOCK_TEXTS, BLOCK_CHARS = 300, 6_000_000

_FACTORS = np.random.default_rng(41).integers(0, 2**63, TREES * LONGEST_PATH,
                                              dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def path_length(similarity: float, recall: float = RECALL, trees: int = TREES,
                longest: int = LONGEST_PATH) -> int:
    """The longest beginning of a path that finds a pair so similar often enough."""
    length = longest
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Each text's distinct runs of five words, hashed and sorted. A text of
    fewer words is one run; a text without words has none."""
    out = []
    for a, b in slices(texts):
        words = hashed_words(texts[a:b])
        for i, j in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
            own = words.hashes[i:j]
            out.append(np.unique(gram_hashes(own, min(SHINGLE_WORDS, max(len(own), 1)))))
    return out


def _signed(sets: list[np.ndarray]) -> tuple[np.ndarray, list[bytes]]:
    """A digest of each set, and its paths through all trees, one after another."""
    sizes = np.array([len(s) for s in sets])
    starts, joined = np.cumsum(sizes) - sizes, np.concatenate(sets)
    digests = mixed(np.add.reduceat(mixed(joined), starts) + sizes.astype(np.uint64))
    labels = np.empty((len(sets), TREES * LONGEST_PATH), np.uint16)
    for step, factor in enumerate(_FACTORS):
        values = joined * factor
        values ^= values >> np.uint64(32)
        labels[:, step] = mixed(np.minimum.reduceat(values, starts)) & np.uint64(0xFFFF)
    return digests.view(np.int64), [row.tobytes() for row in labels]


def _similar(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> np.ndarray:
    """The Jaccard similarity between the sets of two lists, 0 where below the threshold."""
    sets = [*left, *right]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(column, column[at] + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[at:end], column[at:end] - column[at]] = 1
        common += part[:len(left)] @ part[len(left):].T
        at = end
    total = np.add.outer([len(s) for s in left], [len(s) for s in right])
    total = np.maximum(total, 1)
    union = total - common
    return np.where(common >= threshold * union - 1e-3 / total, common / union, 0)


def _compare(items: list[int], sides: list[int], texts: list[str], threshold: float,
             within: bool) -> tuple[np.ndarray, np.ndarray, float]:
    """For each text, its similar texts in this comparison and its group there; and
    the least similarity of all links."""
    sets = shingle_sets(texts)
    side = np.array(sides)
    a, b = np.flatnonzero(side == side.min()), np.flatnonzero(side == side.max())
    links, root = np.zeros(len(items), np.int64), np.arange(len(items))
    if not within and len(set(sides)) < 2:
        return links, np.array(items), 1.0
    similarity = _similar([sets[i] for i in a], [sets[i] for i in b], threshold)
    if within:
        np.fill_diagonal(similarity, 0)
    alike = similarity > 0
    np.add.at(links, a, alike.sum(axis=1))
    if not within:
        np.add.at(links, b, alike.sum(axis=0))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, row in zip(a.tolist(), alike, strict=True):
        for j in b[row].tolist():
            x, y = top(i), top(j)
            root[max(x, y)] = min(x, y)
    return (links, np.array([items[top(i)] for i in range(len(items))]),
            float(similarity[alike].min(initial=1)))


def _candidates(spark: SparkSession, items: DataFrame, length: int) -> DataFrame:
    """Groups of items that share the beginning of a path in any tree: item, group."""
    start = F.col("tree") * (LONGEST_PATH * LABEL_BYTES) + 1
    nodes = (items.select("item", "paths", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
             .select("item", F.xxhash64("tree", F.substring("paths", start, F.lit(length * LABEL_BYTES)))
                     .alias("key")))
    shared = nodes.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    return connected(spark, nodes.join(shared, "key"))


def _compared(spark: SparkSession, texts: DataFrame, threshold: float) -> DataFrame:
    """All texts of a group compared with each other: rows of item, text and group
    become item, links, root, least, group and the two blocks a and b."""
    path = new_work_dir(spark, "candidates")
    texts.write.parquet(path)
    texts = spark.read.parquet(path)
    sizes = (texts.groupBy("group").agg(F.count("*").alias("n"),
                                        F.sum(F.length("text")).alias("chars"))
             .withColumn("blocks", F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS,
                                                     F.col("chars") / BLOCK_CHARS)).cast("int")))
    bins = 1 + texts.count() // BLOCK_TEXTS
    side = F.pmod(F.xxhash64("item"), "blocks").cast("int")
    # A large group is cut into blocks, and each block meets every block once.
    # Small groups share tasks.
    dealt = (texts.join(sizes, "group").where("n > 1").withColumn("side", side)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1)))
             .select("item", "group", "text", "side", F.least("side", "other").alias("a"),
                     F.greatest("side", "other").alias("b"),
                     F.when(F.col("blocks") > 1, F.col("group"))
                     .otherwise(F.pmod("group", F.lit(bins))).alias("bin")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for group, part in rows.groupby("group"):
            a, b = int(part["a"].iloc[0]), int(part["b"].iloc[0])
            own = part["item"].tolist()
            links, root, least = _compare(own, part["side"].tolist(), part["text"].tolist(),
                                          threshold, a == b)
            out.append(pd.DataFrame({"item": own, "links": links, "root": root, "least": least,
                                     "group": group, "a": a, "b": b}))
        return pd.concat(out)

    path = new_work_dir(spark, "compared")
    (dealt.groupBy("bin", "a", "b")
     .applyInPandas(compare, "item long, links long, root long, least double, group long, a int, b int")
     .where("links > 0").write.parquet(path))
    return spark.read.parquet(path)


def near_duplicates(spark: SparkSession, docs: DataFrame, threshold: float = THRESHOLD,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the id column, class_id, n_links and n_copies.

    Documents linked by a similarity of at least ``threshold``, through any
    number of links, form a class, named by its least id. n_links counts the
    different texts similar to this one; n_copies the other documents with the
    same runs of words. Documents without words are alike only if both have
    none. Rows with a null id take part but get no class of their own name.

    A link is found with a probability of ``RECALL`` or more if any link as weak as
    it is found. The first of its kind is found with 0.988 at a threshold of 0.8.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts):
                sets = [s if len(s) else np.zeros(1, np.uint64) for s in shingle_sets(texts[a:b])]
                digests, paths = _signed(sets)
                yield pd.DataFrame({"key": batch["key"].iloc[a:b].to_numpy(),
                                    "text_key": batch["text_key"].iloc[a:b].to_numpy(),
                                    "item": digests, "paths": paths})

    text = F.coalesce(F.col(text_column), F.lit(""))
    path = new_work_dir(spark, "signatures")
    (in_text_batches(docs).select(F.col(id_column).cast("string").alias("key"), text.alias("text"),
                 F.xxhash64(text).alias("text_key"))
     .mapInPandas(sign, "key string, text_key long, item long, paths binary")
     .write.parquet(path))
    signed = spark.read.parquet(path)
    items = signed.groupBy("item").agg(F.min("text_key").alias("text_key"),
                                       F.min("paths").alias("paths"))
    length, compared, done = LONGEST_PATH, None, None
    while True:
        groups = _candidates(spark, items, length)
        sizes = groups.groupBy("group").agg(F.count("*").alias("n"))
        # Groups only grow as paths get shorter, so one of the same size is the same.
        changed = sizes if done is None else sizes.join(done, ["group", "n"], "left_anti")
        # One text for each different set of word runs.
        wanted = (groups.join(changed.select("group"), "group")
                  .join(items.select("item", "text_key"), "item"))
        found = _compared(spark, docs.select(text.alias("text"), F.xxhash64(text).alias("text_key"))
                          .join(wanted, "text_key").groupBy("item", "group")
                          .agg(F.any_value("text").alias("text")), threshold)
        if compared is not None:
            same = sizes.join(done, ["group", "n"], "left_semi")
            found = found.unionByName(compared.join(same, "group", "left_semi"))
        compared, done = found, sizes
        least = compared.agg(F.min("least")).first()[0]
        needed = path_length(max(threshold, 1.0 if least is None else least))
        if needed >= length:
            break
        length = needed
    links = compared.groupBy("item").agg(F.sum("links").alias("links"))
    classes = connected(spark, compared.select(
        F.xxhash64("group", "a", "b", "root").alias("key"), "item"))

    kind = docs.schema[id_column].dataType.simpleString()
    copies = signed.groupBy("item").agg(F.count("*").alias("copies"),
                                        F.min(F.col("key").cast(kind)).alias("first"))
    named = (copies.join(classes, "item", "left").join(links, "item", "left")
             .withColumn("group", F.coalesce("group", "item")))
    names = named.groupBy("group").agg(F.min("first").alias("class_id"))
    described = named.join(names, "group").select("item", "class_id", "links", "copies")
    return signed.select("key", "item").join(described, "item").select(
        F.col("key").cast(kind).alias(id_column), "class_id",
        F.coalesce("links", F.lit(0)).alias("n_links"), (F.col("copies") - 1).alias("n_copies"))
