"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

A codebook holds at most 64 entries, so a set of entries fits the bits of one
integer. Along each dimension the entries' coordinates are sorted, and beside
each place stands the set of all entries before it. Two such sets give the
entries within a radius along that dimension; the intersection over all
dimensions is the few that can be nearest.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from roadtally.session import new_work_dir

PARTS, ENTRIES, ROUNDS = 16, 64, 2
SCALE = 256
# Points that are compared together; bounds the memory of a task.
_BLOCK = 1 << 15


class NearestEntry:
    """Finds the exact nearest of at most 64 integer points."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0).T.copy()
        bits = np.uint64(1) << order.T.astype(np.uint64)
        self.before = np.zeros((entries.shape[1], len(entries) + 1), np.uint64)
        np.bitwise_or.accumulate(bits, axis=1, out=self.before[:, 1:])
        # Half of all entries have another one within this distance.
        gaps = np.sort(((entries[:, None] - entries[None]) ** 2).sum(axis=2), axis=1)
        self.radius = isqrt(int(np.median(gaps[:, min(1, len(entries) - 1)]))) + 1

    def within(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each point, the set of entries no further than ``radius`` along any dimension."""
        found = np.full(len(points), ~np.uint64(0))
        for x, places, before in zip(points.T, self.sorted, self.before, strict=True):
            low = np.searchsorted(places, x - radius, side="left")
            high = np.searchsorted(places, x + radius, side="right")
            found &= before[high] ^ before[low]
        return found

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each point's nearest entry, the least of equal ones, and its squared distance."""
        index, error = np.zeros(len(points), np.uint8), np.zeros(len(points), np.int64)
        left, radius = np.arange(len(points)), np.full(len(points), self.radius, np.int64)
        while len(left):
            sets = self.within(points[left], radius).astype("<u8")
            at, entry = np.nonzero(np.unpackbits(sets.view(np.uint8).reshape(-1, 8), axis=1,
                                                 bitorder="little"))
            apart = ((points[left[at]] - self.entries[entry]) ** 2).sum(axis=1)
            heads = np.flatnonzero(np.diff(at, prepend=-1))
            some = at[heads]
            least = np.full(len(left), -1, np.int64)
            if len(heads):
                least[some] = np.minimum.reduceat(apart, heads)
            best = np.flatnonzero(apart == least[at])[::-1]  # reversed: the first one is written last
            index[left[at[best]]] = entry[best]
            error[left] = least
            # Entries outside the set are further away than the radius.
            open_ = (least < 0) | (least > radius ** 2)
            wider = np.where(least < 0, radius * 2, np.ceil(np.sqrt(least.clip(0))).astype(np.int64) + 1)
            left, radius = left[open_], wider[open_]
        return index, error


def assign(points: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes (one byte a part) and summed squared distances of whole vectors.

    ``points`` has the shape (vectors, parts, dimensions), ``books`` (parts,
    entries, dimensions).
    """
    codes, error = np.empty(points.shape[:2], np.uint8), np.zeros(len(points), np.int64)
    for part, book in enumerate(books):
        nearest = NearestEntry(book)
        for i in range(0, len(points), _BLOCK):
            codes[i:i + _BLOCK, part], apart = nearest(points[i:i + _BLOCK, part])
            error[i:i + _BLOCK] += apart
    return codes, error


def decode(codes: np.ndarray, books: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The vectors that codes stand for."""
    parts = [book[codes[:, i]] for i, book in enumerate(books)]
    return np.concatenate(parts, axis=1) / scale


def _whole_numbers(scale: int):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            values = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes)
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
            kept = lists.is_valid().to_numpy(zero_copy_only=False) & (bad[ends] == bad[ends - sizes])
            whole = np.floor(np.nan_to_num(values) * scale).clip(-2**31, 2**31 - 1).astype("<i4")
            raw = pa.Array.from_buffers(pa.binary(), len(sizes), [
                None, pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32)), pa.py_buffer(whole)])
            columns = [*batch.columns[:-1], raw]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names).filter(pa.array(kept))
    return step


def encode_vectors(spark: SparkSession, vectors: DataFrame, id_column: str = "vec_id",
                   vector_column: str = "embedding", keep: tuple[str, ...] = (),
                   parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                   scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks they refer to.

    Components are rounded down to multiples of 1 / ``scale``. The codebooks
    start from the vectors with the least ids (null ids last) and move to the
    mean of what they were given, ``rounds`` times. The rows have the id, the
    columns ``keep``, ``code`` (one byte a part) and ``error`` (squared
    distance in units of ``scale``); the codebooks have the shape (parts,
    entries, dimensions).

    Vectors that are null or hold a null or non-finite component are left out,
    and so are those without the length of the first one. A length that
    ``parts`` does not divide is filled up with zeros. Repeated rows are coded
    each. Without any vector there are no rows and no entries. Components too
    large for 64-bit squared distances count as the largest that fits.
    """
    names = [id_column, *keep]
    columns = [f"c{i}" for i in range(len(names))]
    narrow = vectors.select(*[F.col(f"`{n}`").alias(c) for n, c in zip(names, columns, strict=True)],
                            F.col(f"`{vector_column}`").alias("v"))
    kinds = StructType(narrow.schema.fields[:-1])
    path = new_work_dir(spark, "vectors")
    narrow.mapInArrow(_whole_numbers(scale), StructType([*kinds]).add("v", BinaryType())).write.parquet(path)
    whole = spark.read.parquet(path)
    order = [F.asc_nulls_last("c0"), F.col("v")]
    first = whole.orderBy(*order).first()
    width = len(first["v"]) if first else 0
    whole = whole.where(F.octet_length("v") == width)
    size = -(-width // 4 // parts)
    limit = isqrt(2**62 // max(width // 4, 1)) // 2

    def points(raw: list[bytes]) -> np.ndarray:
        found = np.frombuffer(b"".join(raw), "<i4").reshape(len(raw), width // 4)
        found = np.pad(found, ((0, 0), (0, parts * size - width // 4)))
        return found.astype(np.int64).clip(-limit, limit).reshape(len(raw), parts, size)

    chosen = [bytes(r["v"]) for r in whole.orderBy(*order).limit(entries).select("v").collect()]
    books = points(chosen).transpose(1, 0, 2).copy()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per codebook entry, the number of its parts and the sums of their components."""
        total = np.zeros((parts * books.shape[1], size + 1), np.int64)
        for batch in batches:
            found = points(batch.column(0).to_pylist())
            codes, _ = assign(found, books)
            slots = codes + np.arange(parts) * books.shape[1]
            np.add.at(total[:, 0], slots.ravel(), 1)
            for d in range(size):
                np.add.at(total[:, d + 1], slots.ravel(), found[:, :, d].ravel())
        cells = np.flatnonzero(np.repeat(total[:, 0] > 0, size + 1))
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "n"])

    for _ in range(rounds if chosen else 0):
        total = np.zeros(parts * books.shape[1] * (size + 1), np.int64)
        for cell, n in (whole.select("v").mapInArrow(sums, "cell long, n long")
                        .groupBy("cell").agg(F.sum("n")).collect()):
            total[cell] = n
        total = total.reshape(parts, books.shape[1], size + 1)
        used = total[:, :, :1] > 0
        books = np.where(used, total[:, :, 1:] // np.maximum(total[:, :, :1], 1), books)

    def codes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = assign(points(batch.column(batch.num_columns - 1).to_pylist()), books)
            raw = pa.array([c.tobytes() for c in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], raw, pa.array(error)],
                                             [*columns, "code", "error"])

    result = StructType([*kinds]).add("code", BinaryType()).add("error", LongType())
    return whole.mapInArrow(codes_of, result).toDF(*names, "code", "error"), books
