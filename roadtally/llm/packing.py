"""Packing of tokenized documents into training sequences of fixed length.

A best-fit packing of each block of document pieces is the first incumbent. Its
sequences are then packed again by bin completion, a group at a time: the largest
piece left opens a sequence, and the undominated sets of other pieces that fill it
are tried, best filled first. A search branch ends as soon as its unused space
rules out a packing with fewer sequences, and each such packing is kept.
"""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm.batches import in_text_batches
from roadtally.llm.encoding import encoder
from roadtally.llm.words import slices

SEQUENCE_TOKENS = 4096
# Text that one task packs as one block of about a thousand sequences.
BLOCK_CHARS = 12_000_000
# Sequences packed again together, or more if they have less than one's space to spare,
# and sizes tried before the search keeps the packing it has.
GROUP, SEARCH_STEPS = 20, 5_000
# Sets kept as ways to fill one sequence.
SEARCH_WIDTH = 12


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions of ``lengths`` per bin: longest first, each into the fullest
    bin that still takes it."""
    bins: list[list[int]] = []
    by_space: dict[int, list[int]] = defaultdict(list)
    spaces: list[int] = []
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        at = bisect.bisect_left(spaces, lengths[i])
        if at == len(spaces):
            bins.append([])
            b, space = len(bins) - 1, capacity
        else:
            space = spaces[at]
            b = by_space[space].pop()
            if not by_space[space]:
                spaces.pop(at)
        bins[b].append(i)
        left = space - lengths[i]
        if left:
            if not by_space[left]:
                bisect.insort(spaces, left)
            by_space[left].append(b)
    return bins


def _fillings(sizes: list[int], counts: Counter, space: int, waste: int,
              steps: list[int]) -> list[tuple[int, ...]]:
    """Undominated sets of sizes that leave at most ``waste`` of ``space`` free,
    fullest first. A set is dominated if one of its members can give way to a
    larger size that is left over. ``sizes`` are different and descending."""
    found: list[tuple[int, tuple[int, ...]]] = []

    def extend(at: int, left: int, chosen: tuple[int, ...]) -> None:
        """Add each size from ``at`` on as often as it fits, or less; the calls
        nest no deeper than there are different sizes in a set."""
        fits = False
        for k in range(max(at, bisect.bisect_left(sizes, -left, key=lambda s: -s)), len(sizes)):
            for n in range(min(counts[sizes[k]], left // sizes[k]), 0, -1):
                steps[0] -= 1
                if steps[0] <= 0 or len(found) >= SEARCH_WIDTH:
                    return
                fits = True
                extend(k + 1, left - n * sizes[k], chosen + (sizes[k],) * n)
        if not fits and left <= waste:
            used = Counter(chosen)
            if not any(counts[s] > used[s] and any(c < s <= c + left for c in used) for s in sizes):
                found.append((left, chosen))

    extend(0, space, ())
    return [chosen for _, chosen in sorted(found, key=lambda f: f[0])]


def complete_bins(lengths: list[int], capacity: int, bins: int, steps: int) -> list[list[int]] | None:
    """A packing into at most ``bins`` bins, or None if the search ends without one."""
    counts = Counter(lengths)
    budget = [steps]
    path: list[tuple[int, ...]] = []
    waits: list[list[tuple[int, ...]]] = []
    slack = bins * capacity - sum(lengths)

    def options() -> list[tuple[int, ...]]:
        sizes = sorted((s for s, n in counts.items() if n), reverse=True)
        first = sizes[0]
        counts[first] -= 1
        sets = _fillings(sizes, counts, capacity - first, slack, budget)
        counts[first] += 1
        return [(first, *s) for s in reversed(sets)]

    while sum(counts.values()):
        waits.append(options())
        while waits and not waits[-1]:
            waits.pop()
            if not path:
                return None
            undone = path.pop()
            counts.update(undone)
            slack += capacity - sum(undone)
        if not waits or budget[0] <= 0:
            return None
        path.append(waits[-1].pop())
        counts.subtract(path[-1])
        slack -= capacity - sum(path[-1])
    places = defaultdict(list)
    for i, n in enumerate(lengths):
        places[n].append(i)
    return [[places[s].pop() for s in chosen] for chosen in path]


def pack_lengths(lengths: list[int], capacity: int, steps: int = SEARCH_STEPS) -> list[list[int]]:
    """Positions of ``lengths`` per bin, in as few bins as the search finds."""
    packed = best_fit(lengths, capacity)
    saved = True
    while saved and len(packed) > -(-sum(lengths) // capacity):
        saved = False
        free = {id(b): capacity - sum(lengths[i] for i in b) for b in packed}
        left = sorted(packed, key=lambda b: free[id(b)])
        packed = []
        while left:
            group, space = [], 0
            while left and (len(group) < GROUP or space < capacity):
                group.append(left.pop())
                space += free[id(group[-1])]
            items = [i for b in group for i in b]
            while space >= capacity:
                better = complete_bins([lengths[i] for i in items], capacity, len(group) - 1, steps)
                if not better:
                    break
                group, space, saved = [[items[i] for i in b] for b in better], space - capacity, True
            packed += group
    return packed


def tokenized_pieces(docs: DataFrame, tokenizer: str, end_id: int,
                     capacity: int = SEQUENCE_TOKENS, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Each document's ids and an end id, cut only where longer than ``capacity``.

    Columns: the id column, piece, start, length, ids (little-endian unsigned
    32-bit integers). A null text counts as empty and has the end id alone.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            keys, texts = batch["key"].tolist(), batch["text"].tolist()
            for a, b in slices(texts):
                rows = []
                for key, ids in zip(keys[a:b], encode(texts[a:b]), strict=True):
                    ids += end
                    for p, at in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[at:at + 4 * capacity]
                        rows.append((key, p, at // 4, len(piece) // 4, piece))
                yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (in_text_batches(docs).select(F.col(id_column).cast("string").alias("key"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
            .mapInPandas(cut, "key string, piece int, start long, length long, ids binary")
            .withColumn("key", F.col("key").cast(kind)).withColumnRenamed("key", id_column))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int,
                   capacity: int = SEQUENCE_TOKENS, id_column: str = "doc_id",
                   text_column: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    Returns ``tokenized_pieces`` with sequence_id and offset, the piece's place
    in its sequence. Pieces are dealt evenly by a hash over as many tasks as the
    amount of text asks for, and each task packs one block after another, so
    memory does not depend on the corpus. Repeated rows are packed as often as
    they occur; an empty table gives no rows.
    """
    chars = docs.agg(F.sum(F.length(text_column) + 1)).first()[0] or 1
    tasks = -(-chars // block_chars)
    block_tokens = block_chars

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 32

        def placed(block: pd.DataFrame) -> pd.DataFrame:
            nonlocal sequence
            lengths = block["length"].tolist()
            ids, offsets = np.zeros(len(block), np.int64), np.zeros(len(block), np.int64)
            for group in pack_lengths(lengths, capacity):
                at = 0
                for i in group:
                    ids[i], offsets[i] = sequence, at
                    at += lengths[i]
                sequence += 1
            return block.assign(sequence_id=ids, offset=offsets)

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += int(batch["length"].sum())
            if size >= block_tokens:
                yield placed(pd.concat(held, ignore_index=True))
                held, size = [], 0
        if size:
            yield placed(pd.concat(held, ignore_index=True))

    pieces = tokenized_pieces(docs, tokenizer, end_id, capacity, id_column, text_column)
    kind = docs.schema[id_column].dataType.simpleString()
    order = F.xxhash64(id_column, "piece", "ids")
    return (pieces.withColumn("dealt", order).repartition(tasks, "dealt")
            .sortWithinPartitions("dealt").drop("dealt")
            .withColumn(id_column, F.col(id_column).cast("string"))
            .mapInPandas(pack, f"`{id_column}` string, piece int, start long, length long, "
                               "ids binary, sequence_id long, offset long")
            .withColumn(id_column, F.col(id_column).cast(kind)))
