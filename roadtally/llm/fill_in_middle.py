"""Training texts whose middle comes last, for models that fill gaps.

A text of n lines is cut into prefix, middle and suffix, which are put in
another order behind the marks ``<P>``, ``<M>`` and ``<S>``. No task assembles
a whole text: it is cut into pieces that know their place in the output, one
shuffle brings a text's pieces together, and the sorted pieces stream through.
Sorted by the places that the marks tell, the same pieces give the original
text again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, MIDDLE, SUFFIX = MARKS = ("<P>", "<M>", "<S>")
PIECE_CHARS = 1 << 16
# The marks in output order. "psm" begins with the prefix, "spm" with the suffix.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
# Original places: the section's number above this bit, then the piece's number.
_SECTION_BIT = 40


def _numbers(seed: int, key: Column) -> Column:
    """Four numbers below 2**32 that follow from the seed and the text's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def _sections(text: str, draws: list[int], percent: int, spm_percent: int):
    """(number of lines, form, the three sections or None) of a text."""
    lines = text.split("\n")
    n = len(lines) - (not lines[-1])
    if not text or any(m in text for m in MARKS) or draws[2] % 100 >= percent:
        return n, "plain", None
    cuts = sorted(d % (n + 1) for d in draws[:2])
    # Every line but the last is followed by a line feed.
    a, b = (min(sum(map(len, lines[:c])) + c, len(text)) for c in cuts)
    form = "spm" if draws[3] % 100 < spm_percent else "psm"
    return n, form, {PREFIX: text[:a], MIDDLE: text[a:b], SUFFIX: text[b:]}


_PIECE = pa.schema([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                    ("middle_chars", pa.int64()), ("place", pa.int64()), ("last", pa.bool_()),
                    ("piece", pa.string())])
_PIECE_SQL = ("n long, form string, prefix_chars long, middle_chars long, place long, "
              "last boolean, piece string")


def _beside(batch: pa.RecordBatch, names: list[str], at: list[int], new: dict) -> pa.RecordBatch:
    """The rows ``at`` of some columns, beside new columns of equal length."""
    rows = pa.array(at, pa.int64())
    columns = {c: batch.column(c).take(rows) for c in names} | new
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def rearranged_pieces(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50,
                      id_column: str = "doc_id", text_column: str = "text",
                      piece_chars: int = PIECE_CHARS) -> DataFrame:
    """The rearranged texts in pieces.

    Columns: row, key (the id), n, form, prefix_chars, middle_chars, place,
    last (whether it ends its text), piece. Pieces that share ``row`` are one
    text; they lie in one partition, in order of ``place``. The sections end at lines that ``seed`` and the id decide.
    ``percent`` of the texts are rearranged, ``spm_percent`` of these with the
    suffix first. The others stay plain, with null section sizes, as do empty
    texts and texts that contain a mark. Null texts count as empty, null ids as
    an empty id; repeated rows stay apart.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, out = [], []
            texts, draws = batch.column("text").to_pylist(), batch.column("draws").to_pylist()
            for i, (text, drawn) in enumerate(zip(texts, draws, strict=True)):
                n, form, sections = _sections(text, drawn, percent, spm_percent)
                parts = [m + sections[m] for m in ORDERS[form]] if sections else [text]
                sizes = (len(sections[PREFIX]), len(sections[MIDDLE])) if sections else (None, None)
                pieces = [p[s:s + piece_chars] for p in parts for s in range(0, len(p) or 1, piece_chars)]
                at += [i] * len(pieces)
                out += [(n, form, *sizes, place, place + 1 == len(pieces), piece)
                        for place, piece in enumerate(pieces)]
            if at:
                new = {f.name: pa.array(c, f.type)
                       for f, c in zip(_PIECE, zip(*out, strict=True), strict=True)}
                yield _beside(batch, ["row", "key", "spot"], at, new)

    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    key = F.col(f"`{id_column}`")
    # The partition number spreads repeated rows; it is the same when a task runs again.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), key.alias("key"),
                       F.xxhash64(key, text, F.spark_partition_id()).alias("spot"),
                       text.alias("text"), _numbers(seed, key).alias("draws"))
    kind = rows.schema["key"].dataType.simpleString()
    return (rows.mapInArrow(cut, f"row long, key {kind}, spot long, {_PIECE_SQL}").repartition("spot")
            .sortWithinPartitions("spot", "row", "place").drop("spot"))




def whole_texts(pieces: DataFrame) -> DataFrame:
    """The texts that sorted pieces make up, as rows (key, form, text)."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[str] = []
        for batch in batches:
            at, texts = [], []
            for i, last in enumerate(batch.column("last").to_pylist()):
                parts.append(batch.column("piece")[i].as_py())
                if last:
                    at.append(i)
                    texts.append("".join(parts))
                    parts = []
            yield _beside(batch, ["key", "form"], at, {"text": pa.array(texts, pa.string())})

    kind = pieces.schema["key"].dataType.simpleString()
    return pieces.mapInArrow(joined, f"key {kind}, form string, text string")


def original_pieces(pieces: DataFrame) -> DataFrame:
    """Rearranged pieces brought back into the order of the original texts.

    Form and marks alone tell where a piece belongs. A text's last piece is
    empty and carries ``output_sha256``, the digest of the rearranged text; it
    is null elsewhere.
    """

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, place = hashlib.sha256(), 0
        for batch in batches:
            at, places, out, digests = [], [], [], []
            columns = [batch.column(c).to_pylist() for c in ("form", "last", "piece")]
            for i, (form, last, piece) in enumerate(zip(*columns, strict=True)):
                digest.update(piece.encode())
                if form != "plain" and piece[:3] in MARKS:
                    place, piece = MARKS.index(piece[:3]) << _SECTION_BIT, piece[3:]
                at.append(i)
                places.append(place)
                out.append(piece)
                digests.append(None)
                place += 1
                if last:
                    at.append(i)
                    places.append(len(MARKS) << _SECTION_BIT)
                    out.append("")
                    digests.append(digest.hexdigest())
                    digest, place = hashlib.sha256(), 0
            new = {"place": pa.array(places, pa.int64()), "piece": pa.array(out, pa.string()),
                   "output_sha256": pa.array(digests, pa.string())}
            new["last"] = new["output_sha256"].is_valid()
            yield _beside(batch, kept, at, new)

    kept = ["row", "key", "n", "form", "prefix_chars", "middle_chars"]
    kinds = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in kept)
    return (pieces.mapInArrow(placed, f"{kinds}, place long, piece string, output_sha256 string, last boolean")
            .sortWithinPartitions("row", "place"))


def restored_digests(pieces: DataFrame) -> DataFrame:
    """One row per text: key, n, form, section sizes, and the digests of the
    rearranged text and of the text restored from it."""

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = hashlib.sha256()
        for batch in batches:
            at, digests = [], []
            columns = [batch.column(c).to_pylist() for c in ("last", "piece")]
            for i, (last, piece) in enumerate(zip(*columns, strict=True)):
                digest.update(piece.encode())
                if last:
                    at.append(i)
                    digests.append(digest.hexdigest())
                    digest = hashlib.sha256()
            yield _beside(batch, kept, at, {"restored_sha256": pa.array(digests, pa.string())})

    kept = ["key", "n", "form", "prefix_chars", "middle_chars", "output_sha256"]
    rows = original_pieces(pieces)
    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.mapInArrow(digested, f"{kinds}, restored_sha256 string")
