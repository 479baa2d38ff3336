"""Pack documents into token sequences of fixed capacity by best-fit decreasing.

A document longer than a sequence is cut into full pieces and a rest; shorter
ones stay whole.  Full pieces fill a sequence each.  The rests are packed
longest first, each into the open sequence that it fills most tightly.  A
segment tree over the remaining capacities finds that sequence in logarithmic
time.

Only lengths and checksums are packed, never the ids, so a packing group of about
``group_size`` pieces takes a few megabytes.  Pieces are dealt to groups at random,
which gives each the same mix of lengths.  The emptiest sequences of each group, with
up to half of its pieces, are then opened again and packed together with those of
the other groups, and so on until one group is left.

NULL and empty texts are documents that hold only the end id.  Documents
without an id and repeated rows are packed like any others.  An empty table
gives no sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from stratus.llm.storage import saved
from stratus.llm.word_tokens import ID_TYPE, encoder


class OpenSequences:
    """Open sequences by remaining capacity, in a segment tree with a count per range of capacities."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.size)
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, remaining: int, by: int) -> None:
        node = self.size + remaining
        while node:
            self.open[node] += by
            node >>= 1

    def add(self, sequence: int, remaining: int) -> None:
        self.at[remaining].append(sequence)
        self._count(remaining, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the open sequence with the least remaining capacity of at least ``length``."""
        node = self.size + length
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        remaining = node - self.size
        self._count(remaining, -1)
        return self.at[remaining].pop(), remaining


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[tuple[int, int]]:
    """(sequence, offset) for each length, in the given order; sequences are numbered from 0."""
    lengths = list(lengths)
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    tree, used = OpenSequences(capacity), 0
    for i in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        sequence, remaining = tree.take_tightest(lengths[i]) or (used, capacity)
        used = max(used, sequence + 1)
        places[i] = sequence, capacity - remaining
        tree.add(sequence, remaining - lengths[i])
    return places


def _emptiest(sequences: np.ndarray, lengths: np.ndarray, capacity: int, share: float = 0.5) -> np.ndarray:
    """Which pieces stand in the emptiest sequences, as many sequences as hold up to ``share`` of all pieces."""
    filled, pieces = np.bincount(sequences, weights=lengths), np.bincount(sequences)
    order = np.argsort(filled, kind="stable")
    chosen = np.zeros(len(filled), dtype=bool)
    chosen[order] = (np.cumsum(pieces[order]) <= share * len(lengths)) & (filled[order] < capacity)
    return chosen[sequences]


def pack_pieces(pieces: DataFrame, capacity: int, group_size: int = 50_000) -> DataFrame:
    """Place pieces of at most ``capacity`` tokens; adds ``sequence_id`` and ``offset``.

    ``pieces`` must be saved rows with ``length``, since they are read several times.
    """
    columns = pieces.columns
    placed_schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType()),
                                StructField("again", BooleanType())])

    def packer(level: int, last: bool) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
        def pack(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            lengths = group["length"].to_numpy()
            sequences, offsets = np.array(best_fit_decreasing(lengths.tolist(), capacity), dtype="int64").T
            again = np.zeros(len(lengths), dtype=bool) if last else _emptiest(sequences, lengths, capacity)
            first = (level << 58) + (key[0].as_py() << 26)
            return pa.table({c: group[c] for c in columns} | {"sequence_id": first + sequences, "offset": offsets, "again": again})

        return pack

    done: list[DataFrame] = []
    while True:
        groups = max(1, -(-pieces.count() // group_size))
        # Saved rows come in a fixed order, so a repeated task deals them to the same groups.
        dealt = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
        placed = dealt.groupBy("group").applyInArrow(packer(len(done), groups == 1), placed_schema)
        if groups == 1:
            return reduce(DataFrame.unionAll, [*done, placed.drop("again")])
        placed = saved(placed, "packed")
        done.append(placed.where("not again").drop("again"))
        pieces = placed.where("again").select(columns)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048,
                   group_size: int = 50_000) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    end = end_id.to_bytes(ID_TYPE.itemsize, "little")
    step = capacity * ID_TYPE.itemsize

    @F.pandas_udf("array<struct<length:bigint,ids_crc32:bigint>>")
    def cut(texts: pd.Series) -> pd.Series:
        def pieces(ids: bytes) -> list[dict]:
            parts = (ids[i:i + step] for i in range(0, len(ids), step))
            return [{"length": len(p) // ID_TYPE.itemsize, "ids_crc32": zlib.crc32(p)} for p in parts]

        return pd.Series([pieces(ids + end) for ids in encoder(tokenizer).encode(texts)], dtype=object)

    pieces = saved(docs.select(F.col("doc_id").cast("bigint"), F.posexplode(cut("text")).alias("piece", "part")).select(
        "doc_id", "piece", (F.col("piece") * F.lit(capacity).cast("bigint")).alias("start"), "part.*"), "pieces")
    return pack_pieces(pieces, capacity, group_size)
