"""Remove passages that already stand in an earlier document, byte by byte.

A byte goes if some string of ``length`` bytes around it also starts in a document
with a smaller id.  Every such string counts, wherever it begins, so this is the work
of a suffix array over all texts.  Prefix doubling builds one: positions are named by
their next bytes; pairs of names at growing offsets are sorted and named anew, which
doubles the bytes compared, until ``length`` bytes are reached.

Sorting every position of a large corpus would move many times its size, so exact
steps settle most positions first:

1. Of the short grams within each window of ``length`` bytes the one with the smallest
   hash stands for it.  Equal windows have equal grams.  Neighbouring windows mostly
   share theirs and form a run; runs whose gram stands in one document only are done.
   Only the hashes travel, each once for a chunk of some thousand documents.
2. Runs with equal text are settled together: all but those in the first document that
   holds the text are repeats.  This covers the inside of long passages and all copies.
3. What is left, mostly the ends of passages, meets by gram, and prefix doubling decides
   it in buckets that fit a task.  A bucket that is too large for one goes through all
   steps again with longer grams, and in the end through prefix doubling on the cluster.

NULL texts are empty.  Documents without an id come after all others and are no
repeats of each other; nor are rows with the same id.  An empty table gives an empty
result, and texts of fewer than ``length`` bytes stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.storage import Steps

_SLICE = 1 << 20  # windows looked at together
_CHUNK = 8 << 20  # bytes of text whose grams are sent together
_MOST = 64 << 20  # bytes of runs that one task decides
_KEY = ["id", "version"]  # version tells texts with the same id apart
_LAST = (1 << 63) - 1  # stands for a missing id


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of the ``gram`` bytes from each position on, put together from hashes of doubling lengths."""
    hashes, have, factor = data.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    found, done = None, 0
    while True:
        if gram & have:
            if found is None:
                found = hashes
            else:
                n = len(hashes) - done
                found = found[:n] * np.uint64(factor) + hashes[done:]
            done += have
        if 2 * have > gram:
            break
        hashes = hashes[:-have] * np.uint64(factor) + hashes[have:]
        have, factor = 2 * have, factor * factor % (1 << 64)
    found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def window_runs(texts: list[bytes], length: int, gram: int) -> list[np.ndarray]:
    """[text, gram hash, first, last]: runs of windows, by their place in the text, that the same gram stands for."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    owners, data = np.repeat(np.arange(len(texts), dtype=np.int32), sizes), np.frombuffer(b"".join(texts), dtype=np.uint8)
    found = []
    for at in range(0, len(data) - length + 1, _SLICE):
        part = data[at:at + _SLICE + length - 1]
        least, have, width = _gram_hashes(part, gram), 1, length - gram + 1
        while 2 * have <= width:
            least, have = np.minimum(least[:-have], least[have:]), 2 * have
        if have < width:
            least = np.minimum(least[:have - width], least[width - have:])
        owner = owners[at:at + len(least)]
        inside = np.arange(at + length, at + length + len(least)) <= ends[owner]
        new = np.ones(len(least) + 1, dtype=bool)
        new[1:-1] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | ~inside[1:]
        first, last = np.flatnonzero(new[:-1] & inside), np.flatnonzero(new[1:] & inside)
        begin = at - (ends - sizes)[owner[first]]
        found.append((owner[first], least[first].view(np.int64), first + begin, last + begin))
    return [np.concatenate(column) for column in zip(*found)] if found else [np.zeros(0, dtype=np.int64)] * 4


def repeated_in_spans(spans: list[bytes], ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """[span, start, end]: stretches of spans made of strings of ``length`` bytes that also stand in a span of a smaller id.

    Prefix doubling over the spans put together.
    """
    sizes = np.array([len(s) for s in spans], dtype=np.int64)
    owner, names, known = np.repeat(np.arange(len(spans)), sizes), np.frombuffer(b"".join(spans), dtype=np.uint8).astype(np.uint64), 1
    while known < length:
        offset = min(known, length - known)
        if known + offset > 8:  # up to eight bytes are their own name
            names = np.unique(names, return_inverse=True)[1].astype(np.uint64)
            names = names[:-offset] << np.uint64(32) | names[offset:]
        else:
            names = names[:-offset] << np.uint64(8 * offset) | names[offset:] & np.uint64((1 << 8 * offset) - 1)
        known += offset
    at = np.flatnonzero(np.arange(length, length + len(names)) <= np.cumsum(sizes)[owner[:len(names)]])
    owner, (_, name) = owner[at], np.unique(names[at], return_inverse=True)
    earliest = np.full(len(at), _LAST)
    np.minimum.at(earliest, name, ids[owner])
    hit = earliest[name] < ids[owner]
    at, owner = at[hit], owner[hit]
    new = np.ones(len(at) + 1, dtype=bool)
    new[1:-1] = (at[1:] != at[:-1] + 1) | (owner[1:] != owner[:-1])
    begin = (np.cumsum(sizes) - sizes)[owner]
    return owner[new[:-1]], (at - begin)[new[:-1]], (at - begin)[new[1:]] + length


def _whole_repeats(spans: list[bytes], ids: np.ndarray) -> np.ndarray:
    """Which spans also stand, as a whole, under a smaller id."""
    first: dict[bytes, int] = {}
    numbers = ids.tolist()
    for span, number in zip(spans, numbers):
        if first.setdefault(span, number) > number:
            first[span] = number
    return np.fromiter((first[s] < n for s, n in zip(spans, numbers)), dtype=bool, count=len(spans))


def _in_several(values: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """The values, sorted, that different owners have."""
    order = np.lexsort((owners, values))
    values, owners = values[order], owners[order]
    return np.unique(values[1:][(values[1:] == values[:-1]) & (owners[1:] != owners[:-1])])


def _among(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(wanted):
        return np.zeros(len(values), dtype=bool)
    return wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values


def _dealt(grams: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that holds any of the grams, with their places."""
    bucket = (grams.view(np.uint64) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for places in np.split(order, cuts) if len(order) else []:
        yield int(bucket[places[0]]), places


def _joined(column: pd.Series, dtype: type = np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=dtype)


_RANGE_SCHEMA = "id bigint, version bigint, start int, end int"
_RUN_SCHEMA = "bucket int, grams binary, ids binary, versions binary, firsts binary, sizes binary, spans binary"


def _shared_grams(texts: DataFrame, length: int, gram: int, buckets: int) -> DataFrame:
    """(chunk, grams): for each chunk of texts the gram hashes that it shares with others."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, rows in batch.groupby("chunk"):
                grams = np.unique(window_runs(list(rows["text"]), length, gram)[1])
                dealt = [(bucket, chunk, grams[places].tobytes()) for bucket, places in _dealt(grams, buckets)]
                yield pd.DataFrame(dealt, columns=["bucket", "chunk", "grams"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        grams, sizes = _joined(rows["grams"]), rows["grams"].map(len).to_numpy() // 8
        shared = _among(grams, _in_several(grams, np.repeat(np.arange(len(rows)), sizes)))
        parts = zip(np.split(grams, np.cumsum(sizes)[:-1]), np.split(shared, np.cumsum(sizes)[:-1]))
        return pd.DataFrame({"chunk": rows["chunk"], "grams": [g[s].tobytes() for g, s in parts]})

    sent = texts.select("chunk", "text").mapInPandas(find, "bucket int, chunk bigint, grams binary")
    return sent.groupBy("bucket").applyInPandas(compare, "chunk bigint, grams binary").where(F.length("grams") > 0)


def _open_runs(texts: DataFrame, shared: DataFrame, length: int, gram: int, buckets: int) -> DataFrame:
    """Runs of shared grams with their text, packed by bucket; those that repeat a text of their chunk have no bucket."""
    def find(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        texts, ids, versions = list(rows["text"]), rows["id"].to_numpy(), rows["version"].to_numpy()
        owner, grams, first, last = window_runs(texts, length, gram)
        keep = _among(grams, np.union1d(_joined(known["grams"]), _in_several(grams, owner)))
        owner, grams, first, end = owner[keep], grams[keep], first[keep], last[keep] + length
        spans = [texts[o][a:b] for o, a, b in zip(owner.tolist(), first.tolist(), end.tolist())]
        settled = _whole_repeats(spans, ids[owner])
        # Neighbouring runs overlap, so those of one passage make one range.
        done = np.flatnonzero(settled)
        new = np.ones(len(done) + 1, dtype=bool)
        new[1:-1] = (owner[done][1:] != owner[done][:-1]) | (first[done][1:] > end[done][:-1])
        begin, stop = done[new[:-1]], done[new[1:]]
        packed = [(None, b"", ids[owner[begin]], versions[owner[begin]], first[begin], end[stop] - first[begin], b"")]
        left = np.flatnonzero(~settled)
        for bucket, places in _dealt(grams[left], buckets):
            k = left[places]
            packed.append((bucket, grams[k], ids[owner[k]], versions[owner[k]], first[k], end[k] - first[k], b"".join(spans[i] for i in k)))
        packed = [(row[0], *(v if isinstance(v, bytes) else v.astype(np.int64).tobytes() for v in row[1:])) for row in packed]
        return pd.DataFrame(packed, columns=["bucket", "grams", "ids", "versions", "firsts", "sizes", "spans"]).astype({"bucket": "Int32"})

    return texts.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInPandas(find, _RUN_SCHEMA)


def _unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Grams, ids, versions, places in the text and texts of packed runs."""
    grams, ids, versions, firsts, sizes = (_joined(rows[c]) for c in ("grams", "ids", "versions", "firsts", "sizes"))
    data, ends = b"".join(rows["spans"]), np.cumsum(sizes)
    return grams, ids, versions, firsts, [data[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist())]


def _decided(runs: DataFrame, length: int) -> DataFrame:
    """(id, version, start, end): what the runs of each bucket repeat of each other."""
    def decide(rows: pd.DataFrame) -> pd.DataFrame:
        grams, ids, versions, firsts, spans = _unpacked(rows)
        sizes = np.array([len(s) for s in spans], dtype=np.int64)
        settled = _whole_repeats(spans, ids)
        found = [(np.flatnonzero(settled), np.zeros(settled.sum(), dtype=np.int64), sizes[settled])]
        left = np.flatnonzero(~settled)
        left = left[_among(grams[left], _in_several(grams[left], ids[left]))]
        left = left[np.argsort(grams[left], kind="stable")]
        # Only runs of one gram can share a string, so a slice ends where a gram does.
        slices = np.cumsum(sizes[left]) // _SLICE
        slices = slices[np.searchsorted(grams[left], grams[left])]
        for part in np.split(left, np.flatnonzero(np.diff(slices)) + 1) if len(left) else []:
            span, start, end = repeated_in_spans([spans[k] for k in part], ids[part], length)
            found.append((part[span], start, end))
        run, start, end = (np.concatenate(column) for column in zip(*found))
        return pd.DataFrame({"id": ids[run], "version": versions[run], "start": firsts[run] + start, "end": firsts[run] + end})

    return runs.groupBy("bucket").applyInPandas(decide, _RANGE_SCHEMA)


def _settled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, versions, firsts, sizes = (_joined(batch[c]) for c in ("ids", "versions", "firsts", "sizes"))
        yield pd.DataFrame({"id": ids, "version": versions, "start": firsts, "end": firsts + sizes})


def _single_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for k in range(len(batch)):
            _, ids, versions, firsts, spans = _unpacked(batch[k:k + 1])
            yield pd.DataFrame({"id": ids, "owner": versions, "first": firsts, "text": spans})


def _ranked(steps: Steps, positions: DataFrame, names: list[str], done: tuple[DataFrame, ...] = ()) -> DataFrame:
    """Positions (stretch, at, id) with the rank of their names as new ``name``; those unique to a document drop out.

    ``earliest`` is the first document with these names.
    """
    shared = positions.groupBy(*names).agg(F.min("id").alias("earliest"), F.max("id").alias("latest")).where("earliest < latest")
    ranks = steps.save(shared.orderBy(*names).select(*names, "earliest", F.monotonically_increasing_id().alias("rank")), "suffix_names")
    ranked = positions.join(ranks, names).select("stretch", "at", "id", F.col("rank").alias("name"), "earliest")
    return steps.save(ranked, "suffix_ranks", (ranks, *done))


def repeated_windows(stretches: DataFrame, length: int, known: int | None = None, steps: Steps | None = None) -> DataFrame:
    """(stretch, at) of each string of ``length`` bytes that also stands in a stretch of a smaller id.

    ``stretches`` holds (stretch, id, span).  Positions start out ranked by their next
    ``known`` bytes (default: half the length).
    """
    known = min(known or -(-length // 2), length)
    at = F.explode(F.sequence(F.lit(0), F.length("span") - known)).alias("at")
    positions = stretches.select("stretch", "id", "span", at)
    if 2 * known >= length:  # a single step follows, from where a string starts to where its second half does
        positions = positions.where((F.col("at") <= F.length("span") - length) | (F.col("at") >= length - known))
    steps = steps or Steps(stretches.sparkSession)
    positions = _ranked(steps, positions.select("stretch", "id", "at", F.substring("span", F.col("at") + 1, F.lit(known)).alias("name")), ["name"])
    while known < length:
        offset = min(known, length - known)
        ahead = positions.select("stretch", (F.col("at") - offset).alias("at"), F.col("name").alias("next"))
        pairs = positions.drop("earliest").join(ahead, ["stretch", "at"])
        positions, known = _ranked(steps, pairs, ["name", "next"], (positions,)), known + offset
    return positions.where("earliest < id").select("stretch", "at")


def repeats(texts: DataFrame, length: int, grams: tuple[int, ...], steps: Steps) -> DataFrame:
    """(id, version, start, end): byte ranges of each text (id, version, place, text) that stand in a text of a smaller id.

    Ranges may overlap.  ``place`` numbers the rows of each partition in order.  The first
    of ``grams`` settles all but buckets too large for a task, whose runs are short texts
    themselves and go through the same steps with the next one.
    ``texts`` must be a saved step; its files go as soon as they were read for the last time.
    """
    if not grams:
        hits = repeated_windows(texts.select(F.col("place").alias("stretch"), "id", F.col("text").alias("span")), length, steps=steps)
        hits = hits.join(texts.select(F.col("place").alias("stretch"), *_KEY), "stretch")
        return hits.select(*_KEY, F.col("at").alias("start"), (F.col("at") + length).alias("end"))

    rows, size = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    buckets = max(2 * texts.sparkSession.sparkContext.defaultParallelism, size // (2 * _CHUNK))
    chunked = texts.withColumn("chunk", F.floor(F.col("place") / max(1, rows * _CHUNK // max(1, size))))
    shared = steps.save(_shared_grams(chunked, length, grams[0], buckets), "shared_grams")
    runs = steps.save(_open_runs(chunked, shared, length, grams[0], buckets), "open_runs", (shared, texts))
    sizes = runs.where("bucket IS NOT NULL").groupBy("bucket").agg(F.sum(F.length("spans")).alias("size"))
    large = [r.bucket for r in sizes.where(F.col("size") > _MOST).collect()]
    ranges = runs.where("bucket IS NULL").select("ids", "versions", "firsts", "sizes").mapInPandas(_settled, _RANGE_SCHEMA)
    ranges = ranges.unionByName(_decided(runs.where(F.col("bucket").isNotNull() & ~F.col("bucket").isin(large)), length))
    if large:
        single = runs.where(F.col("bucket").isin(large)).mapInPandas(_single_runs, "id bigint, owner bigint, first int, text binary")
        single = steps.save(single.withColumn("place", F.monotonically_increasing_id()), "single_runs")
        again = steps.save(single.select("id", F.col("place").alias("version"), "place", "text"), "run_texts")
        inner = repeats(again, length, grams[1:], steps).select(F.col("version").alias("place"), "start", "end")
        ranges = ranges.unionByName(single.join(inner, "place").select(
            "id", F.col("owner").alias("version"), (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end")).alias("end")))
    return steps.save(ranges, "repeated_ranges", (runs,))


def drop_repeats(docs: DataFrame, length: int = 50, grams: tuple[int, ...] = (24, 40)) -> DataFrame:
    """(row, kept, starts, ends): every row with the bytes that stay and the byte ranges that were removed."""
    @F.pandas_udf("kept binary, starts array<int>, ends array<int>")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, start, end in zip(texts, starts, ends):
            if start is None:
                rows.append((text, [], []))
                continue
            depth = np.zeros(len(text) + 2, dtype=np.int64)
            np.add.at(depth, np.asarray(start) + 1, 1)
            np.add.at(depth, np.asarray(end) + 1, -1)
            gone = np.cumsum(depth) > 0
            edges = np.flatnonzero(gone[1:] != gone[:-1])
            rows.append((np.frombuffer(text, dtype=np.uint8)[~gone[1:-1]].tobytes(), edges[::2], edges[1::2]))
        return pd.DataFrame(rows, columns=["kept", "starts", "ends"])

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    key = [F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST)).alias("id"), F.xxhash64("text").alias("version")]
    # Of equal texts only the first goes on; the others are repeats as a whole.
    steps, texts = Steps(docs.sparkSession), docs.select(*key, text)
    firsts = texts.groupBy("version", "text").agg(F.min("id").alias("id"))
    firsts = steps.save(firsts.withColumn("place", F.monotonically_increasing_id()), "different_texts")
    digest = F.sha2("text", 256).alias("digest")
    copies = texts.select(*_KEY, digest, F.length("text").alias("end")).join(firsts.select(F.col("id").alias("first_id"), digest), "digest")
    copies = steps.save(copies.where(f"id > first_id AND end >= {int(length)}").select(*_KEY, F.lit(0).alias("start"), "end"), "copies")
    ranges = repeats(firsts, length, grams, steps).unionByName(copies)
    ranges = ranges.groupBy(*_KEY).agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    found = docs.select(F.struct("*").alias("row"), *key, text).join(ranges, _KEY, "left")
    result = cut(F.col("text"), F.transform("ranges", lambda r: r["start"]), F.transform("ranges", lambda r: r["end"]))
    return found.select("row", result.alias("cut")).select("row", "cut.*")
