"""Best-fit packing of token pieces into sequences of a fixed capacity.

Minimum bin slack: each sequence takes the fullest combination of pieces that
still fits.  Only lengths matter for that, and there are at most ``capacity`` of
them, so the combinations are found on a histogram of lengths whose size does
not depend on the number of pieces.  Every task then looks up the place of its
own pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillgate.llm.tables import stored, text_slices
from tillgate.llm.tokens import encoder

CAPACITY = 2048

PIECES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ]
)


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every text, cut into pieces of at most ``capacity`` ids.

    ``end_id`` follows each text; a null text is empty and so has that id only.
    Only the first piece of a document may be shorter than the capacity.  ``ids``
    holds little-endian unsigned 32-bit ids.  Repeated rows give repeated pieces.
    """
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode_all
        for batch in text_slices(batches):
            rows: list[tuple] = []
            for doc, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1), end)):
                n = len(ids) // 4
                start, stop = 0, n % capacity or capacity
                piece = 0
                while start < n:
                    rows.append((doc, piece, start, stop - start, ids[4 * start : 4 * stop]))
                    start, stop, piece = stop, stop + capacity, piece + 1
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), _ARROW_PIECES.types)]
                yield pa.RecordBatch.from_arrays(columns, schema=_ARROW_PIECES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


_ARROW_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
)


def fullest_combination(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The available lengths, with repeats, whose sum comes closest to ``capacity``.

    The longest available length is always part of it, since it only gets harder
    to place later.  Bit ``s`` of ``reach`` says that some combination sums to ``s``.
    """
    lengths = sorted(counts, reverse=True)
    first = lengths[0]
    room = capacity - first
    mask = (1 << (room + 1)) - 1
    reach, steps = 1, []
    for length in lengths:
        spare = counts[length] - (length == first)
        for _ in range(min(spare, room // length)):
            grown = (reach | reach << length) & mask
            if grown == reach:
                break
            steps.append((length, reach))
            reach = grown
        if reach >> room:
            break
    left = reach.bit_length() - 1
    chosen = {first: 1}
    for length, before in reversed(steps):
        if not before >> left & 1:
            chosen[length] = chosen.get(length, 0) + 1
            left -= length
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first rank, sequences, first sequence, copies, offset).

    A combination is used for as many sequences as the counts allow, so the
    plan's size is bounded by the number of lengths, not of pieces.
    """
    counts = {k: v for k, v in counts.items() if v}
    used = dict.fromkeys(counts, 0)
    rows, sequence = [], 0
    while counts:
        chosen = fullest_combination(counts, capacity)
        times = min(counts[k] // n for k, n in chosen.items())
        offset = 0
        for length, copies in chosen.items():
            rows.append((length, used[length], times, sequence, copies, offset))
            offset += length * copies
            used[length] += times * copies
            counts[length] -= times * copies
            if not counts[length]:
                del counts[length]
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 6)


def pack_best_fit(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Offsets within a sequence start at 0 and leave no gap.  Rows of equal length
    are interchangeable, ties included.  Other columns pass through; columns named
    like the two new ones are replaced.  An empty table stays empty.  A null length
    or one outside the range is an error.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = pieces.select(*columns)
    schema = T.StructType([*pieces.schema.fields, T.StructField("_part", T.LongType()), T.StructField("_rank", T.LongType())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ranks rows among those of their length in the same task."""
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            lengths = batch.column(batch.schema.get_field_index("length"))
            if lengths.null_count:
                raise ValueError("every piece needs a length")
            lengths = lengths.to_numpy(zero_copy_only=False).astype(np.int64)
            if len(lengths) and not 0 < lengths.min() <= lengths.max() <= capacity:
                raise ValueError(f"piece lengths must lie between 1 and {capacity}")
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order]
            ranks = np.empty(len(lengths), dtype=np.int64)
            ranks[order] = np.arange(len(lengths)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(lengths, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(lengths), part)), pa.array(ranks)],
                names=[*batch.schema.names, "_part", "_rank"],
            )

    ranked = stored(pieces.mapInArrow(number, schema), "packing")
    parts = ranked.groupBy("length", "_part").count()
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))), "packing-parts")
    # At most ``capacity`` rows, whatever the size of the corpus.
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    keys = plan[:, 0] << 48 | plan[:, 1]

    out = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, rank = batch.columns
            lengths = batch.column(batch.schema.get_field_index("length")).to_numpy(zero_copy_only=False).astype(np.int64)
            rank = rank.to_numpy(zero_copy_only=False)
            row = plan[np.searchsorted(keys, lengths << 48 | rank, side="right") - 1]
            nth, copy = np.divmod(rank - row[:, 1], np.maximum(row[:, 4], 1))
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(row[:, 3] + nth), pa.array(row[:, 5] + copy * lengths)],
                names=[*columns, "sequence_id", "offset"],
            )

    placed = ranked.join(parts.select("length", "_part", "_before"), ["length", "_part"])
    return placed.select(*columns, (F.col("_rank") + F.col("_before")).alias("_rank")).mapInArrow(place, out)
