"""Find benchmark passages inside documents.

Every benchmark item is cut into windows of consecutive words; an item shorter
than a window is one window.  A document word is hit if it lies inside an
occurrence of any window.

The search is a prefix-filtered join.  The words of the benchmark are ordered
by how many documents hold them, counted over all documents.  A window that
occurs whole in a document brings its rarest word along, so only documents with
such a word are looked at (for full containment the necessary prefix is one
word).  The word's place in the window fixes where the window would have to
start; if it fits between the ends of the text, all its words are compared.

The windows are broadcast in blocks of at most ``block_windows``, whatever the
size of the benchmark; each further block is a further pass over the documents
that adds to the hits found so far.

NULL texts have no words; items without words are ignored, and items without
an id hit words but are not listed.  Repeated rows are judged one by one; empty
tables on either side give no hits.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.storage import saved

HIT_TYPE = "n_words bigint, hits array<struct<begin:int,end:int>>, items array<string>"
_NO_HITS = "cast(array() as array<struct<begin:int,end:int>>)"

# ASCII letters and digits and every byte of a non-ASCII character belong to words.
_WORD_BYTES = bytes(
    b if b >= 128 or chr(b) in string.ascii_lowercase + string.digits else b + 32 if 65 <= b <= 90 else 32
    for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Words in order, A-Z lower-cased; only ASCII characters other than letters and digits separate them."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """(words, items): every distinct window with the ids of the items that hold it, as text."""

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series) -> pd.Series:
        def windows(words: list[bytes]) -> list[str]:
            last = max(len(words) - size, 0) + 1 if words else 0
            return [b" ".join(words[i:i + size]).decode() for i in range(last)]

        return texts.map(lambda t: windows(words_of(t)))

    return (
        items.select(F.col("item_id").cast("string").alias("item"), F.explode(F.array_distinct(cut("text"))).alias("words"))
        .groupBy("words").agg(F.collect_set("item").alias("items"))
    )


def document_frequency(docs: DataFrame, words: frozenset[bytes]) -> dict[bytes, int]:
    """The number of documents that hold each of a bounded set of words."""
    wanted = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(wanted.value.intersection(words_of(text)))
        yield pd.DataFrame({"word": list(seen.keys()), "n": list(seen.values())})

    counts = docs.select("text").mapInPandas(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counts.collect()}


def _index(windows: list, frequency: dict[bytes, int]) -> dict[bytes, list]:
    """Windows by their rarest word: (place of that word, words, items)."""
    found = defaultdict(list)
    for row in windows:
        words = row.words.encode().split()
        place = min(range(len(words)), key=lambda i: (frequency.get(words[i], 0), words[i]))
        found[words[place]].append((place, words, row.items))
    return dict(found)


def search(text: str | None, index: dict[bytes, list]) -> tuple[int, set[tuple[int, int]], set[str]]:
    """Word count, ranges of hit words and the ids of the items found in a text."""
    words = words_of(text)
    rare = index.keys() & set(words)
    ranges, items = set(), set()
    if rare:
        for at, word in enumerate(words):
            if word in rare:
                for place, window, names in index[word]:
                    begin = at - place
                    if begin >= 0 and words[begin:begin + len(window)] == window:
                        ranges.add((begin, begin + len(window)))
                        items.update(names)
    return len(words), ranges, items


def joined(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching ranges joined, in order."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(ranges):
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((begin, end))
    return out


def _search_block(docs: DataFrame, windows: list, earlier: Column) -> Column:
    """What one block of windows adds to the hits found ``earlier``."""
    words = frozenset(w for row in windows for w in row.words.encode().split())
    index = docs.sparkSession.sparkContext.broadcast(_index(windows, document_frequency(docs, words)))

    @F.pandas_udf(HIT_TYPE)
    def found(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, hits, items in zip(texts, before["hits"], before["items"]):
            n, ranges, names = search(text, index.value)
            ranges.update((h["begin"], h["end"]) for h in hits)
            pairs = [{"begin": b, "end": e} for b, e in joined(ranges)]
            rows.append((n, pairs, sorted(names.union(items))))
        return pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return found(F.col("text"), earlier)


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10, block_windows: int = 500_000) -> DataFrame:
    """(row, found): every row of ``docs`` with its n_words, hits (ranges of word positions) and sorted items."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    earlier = F.expr(f"named_struct('n_words', 0L, 'hits', {_NO_HITS}, 'items', cast(array() as array<string>))")
    windows = item_windows(items, window).toLocalIterator()
    block = list(islice(windows, block_windows))
    while True:
        following = list(islice(windows, block_windows))
        rows = rows.select("row", "text", _search_block(docs, block, earlier).alias("found"))
        if not following:
            return rows.select("row", "found")
        rows, block, earlier = saved(rows, "benchmark_hits"), following, F.col("found")


def hit_words(found: Column | str) -> Column:
    """The number of distinct words inside the ranges of ``hits``."""
    found = F.col(found) if isinstance(found, str) else found
    return F.aggregate(found["hits"], F.lit(0).cast("bigint"), lambda n, h: n + h["end"] - h["begin"])


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage."""
    return benchmark_hits(docs, items, window).where(F.size("found.hits") == 0).select("row.*")
