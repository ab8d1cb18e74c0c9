"""Token ids kept as wavelet matrices, one file per range of document ids.

A wavelet matrix holds a sequence of numbers as one plane of bits per binary
digit, with running counts of the set bits. One file so answers which token
stands at a place, how often a token occurs in a stretch, and where its k-th
occurrence is, without unpacking the sequence.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtally.llm.batches import in_text_batches
from roadtally.llm.encoding import encoder, largest_id
from roadtally.llm.words import slices

MAGIC = b"WVMATRX1"
# Bits covered by one running count.
RUN = 512
# Text that one task turns into a file, and tokens after which it begins another.
FILE_CHARS = 12_000_000
FILE_TOKENS = 8_000_000


class WaveletMatrix:
    """A sequence of non-negative integers with access, rank and select."""

    def __init__(self, length: int, planes: list[np.ndarray]):
        """``planes``: packed bits per binary digit, the highest digit first."""
        self.length, self.planes = length, planes
        self._runs = [self._count(p) for p in planes]
        self._zeros = [length - int(r[-1]) for r in self._runs]

    @staticmethod
    def _count(plane: np.ndarray) -> np.ndarray:
        ones = np.bitwise_count(plane).astype(np.int64)
        per_run = np.add.reduceat(ones, np.arange(0, len(ones), RUN // 8)) if len(ones) else ones
        return np.concatenate([[0], np.cumsum(per_run)])

    @classmethod
    def build(cls, values: np.ndarray, digits: int) -> WaveletMatrix:
        if len(values) and int(values.max()) >> digits:
            raise ValueError(f"{values.max()} has more than {digits} binary digits")
        rest = values.astype(np.uint16 if digits <= 16 else np.uint32)
        planes = []
        for digit in reversed(range(digits)):
            bit = (rest >> digit) & 1 == 1
            planes.append(np.packbits(bit))
            rest = np.concatenate([rest[~bit], rest[bit]])
        return cls(len(values), planes)

    def _ones(self, level: int, end: int) -> int:
        """Set bits of a plane before ``end``."""
        run = end // RUN
        part = self.planes[level][run * (RUN // 8):(end + 7) // 8]
        bits = np.unpackbits(part)[:end - run * RUN]
        return int(self._runs[level][run]) + int(bits.sum())

    def access(self, at: int) -> int:
        """The value at a place."""
        value = 0
        for level in range(len(self.planes)):
            bit = self.planes[level][at >> 3] >> (7 - (at & 7)) & 1
            ones = self._ones(level, at)
            at = self._zeros[level] + ones if bit else at - ones
            value = value << 1 | int(bit)
        return value

    def _narrow(self, value: int, start: int, end: int) -> tuple[int, int]:
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = self._zeros[level] + a, self._zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of a value from ``start`` up to ``end``."""
        a, b = self._narrow(value, start, self.length if end is None else end)
        return b - a

    def locate(self, value: int, nth: int) -> int:
        """The place of the ``nth`` occurrence, from 0; -1 if there are fewer."""
        if nth >= self.count(value):
            return -1
        low, high = 0, self.length
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self.count(value, 0, middle) <= nth else (low, middle)
        return low

    def values(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest digit up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        out = np.zeros(self.length, kind)
        for digit, plane in enumerate(reversed(self.planes)):
            bit = np.unpackbits(plane, count=self.length).view(bool)
            zeros = self.length - int(np.count_nonzero(bit))
            before = np.empty_like(out)
            before[~bit] = out[:zeros]
            before[bit] = out[zeros:] | kind(1 << digit)
            out = before
        return out


def file_bytes(keys: list, lengths: list[int], ids: np.ndarray, digits: int) -> bytes:
    """One file: a header with the documents' ids and token counts, then the planes."""
    matrix = WaveletMatrix.build(ids, digits)
    header = json.dumps({"digits": digits, "keys": keys, "lengths": lengths}).encode()
    return b"".join([MAGIC, len(header).to_bytes(8, "little"), header,
                     *[p.tobytes() for p in matrix.planes]])


def parse_file(data: bytes) -> tuple[list, list[int], WaveletMatrix]:
    """Document ids, token counts and the matrix of one file."""
    if data[:8] != MAGIC:
        raise ValueError("not a wavelet token file")
    start = 16 + int.from_bytes(data[8:16], "little")
    header = json.loads(data[16:start])
    n = sum(header["lengths"])
    size = (n + 7) // 8
    planes = [np.frombuffer(data, np.uint8, size, start + k * size)
              for k in range(header["digits"])]
    return header["keys"], header["lengths"], WaveletMatrix(n, planes)


def _place_file(folder: str, name: str, content: bytes) -> None:
    """Write a file under a name of its own and move it to ``name``, so that
    readers never see part of one and a repeated task leaves a single copy."""
    store, root = pafs.FileSystem.from_uri(folder)
    draft, final = f"{root}/.{name}-{uuid.uuid4().hex}", f"{root}/{name}"
    store.create_dir(root, recursive=True)
    with store.open_output_stream(draft, compression=None) as out:
        out.write(content)
    try:
        store.move(draft, final)
    except OSError:
        if store.get_file_info(final).type != pafs.FileType.File:
            raise
        store.delete_file(draft)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text",
                      file_chars: int = FILE_CHARS, file_tokens: int = FILE_TOKENS) -> None:
    """Encode every text and write the ids, in ascending id order, under ``folder``.

    ``folder`` is a path or URI that all executors share. It gets ``.wvm`` files,
    whose names sort in id order, and the table ``files`` with a row for each:
    name and number of tokens. Null ids come first; rows with equal ids stay
    apart. A null text has the end id alone. The numbers have as many binary
    digits as the vocabulary asks for.
    """
    digits = max(largest_id(tokenizer), end_id, 1).bit_length()
    end = np.array([end_id], dtype="<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part = encoder(tokenizer).encode, TaskContext.get().partitionId()
        keys, lengths, held, size, number = [], [], [], 0, 0

        def file() -> pd.DataFrame:
            name = f"tokens-{part:07d}-{number:05d}.wvm"
            ids = np.frombuffer(b"".join(held), "<u4")
            _place_file(folder, name, file_bytes(keys, lengths, ids, digits))
            return pd.DataFrame({"name": [name], "tokens": [size]})

        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts):
                for key, ids in zip(batch["key"].iloc[a:b], encode(texts[a:b]), strict=True):
                    keys.append(None if pd.isna(key) else str(key))
                    held.append(ids + end)
                    lengths.append(len(held[-1]) // 4)
                    size += lengths[-1]
                    if size >= file_tokens:
                        yield file()
                        keys, lengths, held, size, number = [], [], [], 0, number + 1
        if size:
            yield file()

    chars = docs.agg(F.sum(F.length(text_column) + 1)).first()[0] or 1
    (in_text_batches(docs).select(F.col(id_column).alias("key"),
                 F.coalesce(F.col(text_column), F.lit("")).alias("text"))
     .repartitionByRange(-(-chars // file_chars), "key").sortWithinPartitions("key", "text")
     .withColumn("key", F.col("key").cast("string"))
     .mapInPandas(write, "name string, tokens long").write.parquet(f"{folder}/files"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in a folder of token files: name (the file's), key (the id
    as text), start (ids before it in the file), n_tokens, and ids as
    little-endian unsigned 32-bit integers."""

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                keys, lengths, matrix = parse_file(content)
                values = matrix.values()
                starts = np.cumsum([0, *lengths])
                for a in range(0, len(keys), 1000):
                    b = min(a + 1000, len(keys))
                    yield pd.DataFrame({
                        "name": posixpath.basename(path), "key": keys[a:b],
                        "start": starts[a:b], "n_tokens": lengths[a:b],
                        "ids": [values[i:j].astype("<u4").tobytes()
                                for i, j in zip(starts[a:b], starts[a + 1:b + 1], strict=True)]})

    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.wvm").load(folder)
            .select("path", "content")
            .mapInPandas(documents, "name string, key string, start long, n_tokens long, "
                                    "ids binary"))


def file_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's name and the number of ids in all files before it (one row a file)."""
    before = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    return (spark.read.schema("name string, tokens long").parquet(f"{folder}/files")
            .select("name", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before")))
