"""Near-duplicate texts by SimHash fingerprints and covering hash tables.

Two texts are linked when their 64-bit fingerprints differ in at most two
bits, and texts reachable over links form a group.

Candidates come from seven hash tables.  Every bit position has a non-zero
label of three bits, and table ``v`` keeps the positions whose label has an odd
product with ``v``.  For any two positions some ``v`` is orthogonal to both
labels, so two fingerprints that differ there agree on all that table ``v``
keeps: no pair within the radius is ever missed.

Fingerprints that share a bucket are then compared exactly, without forming
pairs.  Two fingerprints differ in at most two bits if and only if some value
is at most one bit away from both.  So each one is joined to the values around
it, restricted to the positions that its tables leave free, and values met by
a single fingerprint fall away.  The work grows with the number of different
fingerprints, even if a bucket holds a third of them.

NULL and empty texts have the fingerprint zero, which links like any other.
Rows without an id belong to a group but never name it; a group without any id
has a NULL name.  Repeated rows get the same group; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.components import connected_components
from stratus.llm.storage import saved

MAX_DISTANCE = 2


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def covering_masks() -> list[int]:
    """The bits that each of the seven tables keeps; any two positions are free in one of them."""
    labels = [i % 7 + 1 for i in range(64)]
    return [sum(1 << i for i, label in enumerate(labels) if (label & v).bit_count() % 2) for v in range(1, 8)]


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the text's word shingles (A-Z lower-cased); zero without words.

    A bit is set if it is set in more than half of the shingles' XXH64 values.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total, above = len(words) - size + 1, np.zeros(64, dtype=np.int64)
    for start in range(0, total, 1 << 16):
        part = words[start:start + (1 << 16) + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype="<u8")
        above += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * above > total, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """The fingerprint as a signed BIGINT with the same bits."""

    @F.pandas_udf("bigint")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t, shingle)) for t in texts], dtype="int64")

    return compute(text)


def close_links(fingerprints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all distinct values of ``fingerprint`` within two bits of each other.

    Fingerprints around one value are all linked to the smallest of them.
    """
    tables = F.array(*[F.struct(F.lit(v).alias("table"), F.lit(_signed(m)).alias("mask")) for v, m in enumerate(covering_masks())])
    members = fingerprints.select("fingerprint", F.explode(tables).alias("t")).select(
        "fingerprint", "t.*", F.col("fingerprint").bitwiseAND(F.col("t.mask")).alias("bucket"))
    busy = members.groupBy("table", "bucket").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
    shared = members.join(busy.where("low < high"), ["table", "bucket"])
    free = shared.groupBy("fingerprint").agg(F.bit_or(F.bitwise_not("mask")).alias("free"))
    bits = F.array(*[F.lit(_signed(1 << i)) for i in range(64)])
    near = F.filter(bits, lambda bit: F.col("free").bitwiseAND(bit) != 0)
    around = F.concat(F.array("fingerprint"), F.transform(near, lambda bit: F.col("fingerprint").bitwiseXOR(bit)))
    values = saved(free.select("fingerprint", F.explode(around).alias("value")), "fingerprint_neighbours")
    met = values.groupBy("value").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
    return values.join(met.where("low < high"), "value").select(F.col("fingerprint").alias("a"), F.col("low").alias("b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row; a component is named by its smallest id."""
    rows = saved(docs.select(F.col(doc_id).alias("doc_id"), fingerprint_column(F.col(text), shingle).alias("fingerprint")),
                 "fingerprints")
    distinct = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    groups = connected_components(close_links(distinct)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id names their group; rows without an id cannot be told apart and stay."""
    found = near_duplicates(docs, shingle, doc_id, text)
    others = saved(found.where("doc_id <> component_id").select(F.col("doc_id").alias(doc_id)).distinct(), "near_duplicates")
    return docs.join(others, doc_id, "left_anti").select(*docs.columns)
