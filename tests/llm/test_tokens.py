import io
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratus.llm.packing import best_fit_decreasing, pack_documents, pack_pieces
from stratus.llm.storage import saved
from stratus.llm.token_records import frame, read_index, read_records, unframe, write_records
from stratus.llm.word_tokens import TextEncoder, tokenizer_file
from stratus.session import run_dir

TEXTS = ["", None, "Plain words, it's 12 o'clock", "ΑΣ J̌ǰ É É", "<|endoftext|>x <|ENDOFTEXT|>", "A\x1cB a\u2003b c\x85d ½²", "İI İ",
         "  two  spaces\n\tand\r\nlines "]


def ids_of(text, tokenizer):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, dtype="<u4").tobytes()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_words_give_the_ids_of_the_whole_text(name, odd_texts):
    texts = TEXTS + [t for _, t in odd_texts]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encode = TextEncoder(tokenizer_file(name), max_words=50).encode
    assert list(encode(texts)) == [ids_of(t, tokenizer) for t in texts]


def test_plain_new_words_go_straight_to_the_model(monkeypatch):
    apart = "e\u0301te\u0301"  # accents as characters of their own
    text = f"the weather, \u00e9t\u00e9 \u0153uvre na\u00efve... Stra\u00dfe! the end. I'm 7 x\u00b2 {apart}"
    coder = TextEncoder(tokenizer_file())
    whole, sent = coder._encode([text]), []
    monkeypatch.setattr(coder, "_encode", lambda words, encode=coder._encode: sent.extend(words) or encode(words))
    assert list(coder.encode([text])) == whole
    assert {"weather,", "\u00e9t\u00e9", "na\u00efve...", "end."}.isdisjoint(sent) and {apart, "x\u00b2"} <= set(sent)


def test_frames_survive_a_round_trip_and_show_damage():
    for doc_id, ids in [(5, [1, 70_000]), (-3, [2, 3]), (None, []), (2**62, list(range(999)))]:
        raw = np.array(ids, dtype="<u4").tobytes()
        record = frame(doc_id, raw)
        assert unframe(io.BytesIO(record)) == (doc_id, raw)
        for at in (0, 9, len(record) - 5, len(record) - 1):
            damaged = record[:at] + bytes([record[at] ^ 4]) + record[at + 1:]
            with pytest.raises(ValueError):
                unframe(io.BytesIO(damaged))


def test_records_hold_every_document_in_order(spark, documents, odd_texts):
    folder = run_dir(spark, "records")
    write_records(documents, folder, tokenizer_file(), end_id=2)
    records = read_records(spark, folder, chunk_bytes=5000)
    assert records.rdd.getNumPartitions() > 4  # chunks are read by several tasks
    rows = records.collect()
    tokenizer, end = Tokenizer.from_file(tokenizer_file()), np.array([2], dtype="<u4").tobytes()
    assert sorted((r.doc_id is not None, r.doc_id, bytes(r.ids)) for r in rows if r.doc_id is not None) == sorted(
        (True, i, ids_of(t, tokenizer) + end) for i, t in odd_texts if i is not None)
    rows.sort(key=lambda r: r.start)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    ids = [r.doc_id for r in rows]
    assert ids[:2] == [None, None] and ids[2:] == sorted(ids[2:])
    assert read_index(spark, folder).count() == len(odd_texts)


def test_no_documents_no_records(spark, no_documents):
    folder = run_dir(spark, "records")
    write_records(no_documents, folder, tokenizer_file(), end_id=2)
    assert read_records(spark, folder).collect() == []
    assert pack_documents(no_documents, tokenizer_file(), end_id=0).collect() == []


def plain_best_fit(lengths, capacity):
    """Remaining room of each sequence, searching all of them for the tightest fit."""
    room = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= length]
        if fits:
            room[room.index(min(fits))] -= length
        else:
            room.append(capacity - length)
    return sorted(room)


def test_best_fit_equals_a_plain_search():
    rng = random.Random(1)
    for capacity in (1, 5, 16, 31, 2048):
        for _ in range(20):
            lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 120))]
            spans = {}
            for length, (sequence, offset) in zip(lengths, best_fit_decreasing(lengths, capacity)):
                spans.setdefault(sequence, []).append((offset, length))
            for pieces in spans.values():
                pieces.sort()
                assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
            assert sorted(capacity - sum(n for _, n in p) for p in spans.values()) == plain_best_fit(lengths, capacity)


@pytest.mark.parametrize("group_size", [50_000, 20])
def test_packed_pieces_cover_every_document(documents, odd_texts, group_size):
    rows = pack_documents(documents, tokenizer_file(), end_id=0, capacity=100, group_size=group_size).collect()
    tokenizer, end = Tokenizer.from_file(tokenizer_file()), np.array([0], dtype="<u4").tobytes()
    wanted = []
    for doc_id, text in odd_texts:
        ids = ids_of(text, tokenizer) + end
        for piece, at in enumerate(range(0, len(ids), 400)):
            part = ids[at:at + 400]
            wanted.append((str(doc_id), piece, at // 4, len(part) // 4, zlib.crc32(part)))
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(wanted)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end_at = 0
        for offset, length in sorted(pieces):
            assert offset == end_at
            end_at += length
        assert end_at <= 100
    least = -(-sum(r.length for r in rows) // 100)
    assert len(sequences) <= least * (1.02 if group_size > 100 else 1.1) + 1


def test_many_groups_pack_about_as_well_as_one(spark):
    rng = random.Random(5)
    lengths = [min(2048, int(rng.lognormvariate(5.5, 1)) + 1) for _ in range(8000)]
    pieces = saved(spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "piece bigint, length bigint"), "lengths")
    counts = []
    for size in (8000, 1000, 200):
        placed = pack_pieces(pieces, 2048, group_size=size)
        assert placed.count() == placed.select("piece").distinct().count() == 8000
        filled = placed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
        assert filled.where("n > 2048 or n <> end").count() == 0
        counts.append(filled.count())
    assert counts[0] <= -(-sum(lengths) // 2048) + 1
    assert max(counts) <= counts[0] + 1


def test_large_ids_stay_exact_beside_missing_ones(spark):
    docs = spark.createDataFrame([(2**60 + 1, "a"), (None, "b")], "doc_id bigint, text string")
    assert {r.doc_id for r in pack_documents(docs, tokenizer_file(), end_id=0).collect()} == {2**60 + 1, None}
