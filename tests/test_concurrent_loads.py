"""Loads that write one observation table at the same time."""

import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from stratus.operators import catalog, ids
from stratus.schemas import OBSERVATION_COLUMNS
from stratus.sources.inputs import read_table
from stratus.streaming import ingest
from tests import brute
from tests.test_jobs import namespace, stored_rows

VALUES = [c for c in OBSERVATION_COLUMNS if c not in ("id", "inserted_at")]


def test_reservations_made_at_the_same_moment_differ(spark, scratch_dir):
    with ThreadPoolExecutor(16) as pool:
        sizes = [1, 5, 1 << 32, (1 << 33) + 1] * 10
        starts = list(pool.map(lambda n: ids.reserve_ids(spark, f"{scratch_dir}/ledger", 7, n), sizes))
    spans = sorted((start + 1, start + n) for start, n in zip(starts, sizes))
    assert spans[0][0] > 7 and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_a_partition_is_replaced_as_a_whole(spark, scratch_dir):
    table = f"{namespace(spark, scratch_dir)}.observations"
    catalog.ensure_observation_table(spark, table, batch_column="load_batch")
    for rows in (stored_rows(spark, 5), stored_rows(spark, 3, start=50)):
        catalog.publish_partition(rows, table, "load_batch", 4)
    catalog.publish_partition(stored_rows(spark, 2, start=90), table, "load_batch", 5)
    try:
        catalog.publish_partition(stored_rows(spark, 9).withColumn("city", F.raise_error(F.lit("made up"))), table, "load_batch", 4)
    except Exception as error:
        assert "made up" in str(error)
    assert sorted((r.load_batch, r.id) for r in spark.table(table).collect()) == [(4, 50), (4, 51), (4, 52), (5, 90), (5, 91)]


def test_backlog_loads_beside_the_continuous_load(spark, scratch_dir, odd):
    ns = namespace(spark, scratch_dir)
    table, rejects, counts = f"{ns}.observations", f"{ns}.rejects", f"{ns}.outcomes"
    ingest.ensure_stream_tables(spark, table, rejects, counts)
    catalog.append_rows(stored_rows(spark, 5, start=100).withColumn("load_batch", F.lit(-1).cast("bigint")), table)
    ingest.allow_concurrent_loads(spark, table)
    payloads = read_table(spark, odd, "payloads")
    landing = os.path.join(scratch_dir, "landing")
    payloads.where("landing_id % 5 = 0").repartition(3).write.parquet(landing)
    loads = {f"part {k}": payloads.where(F.col("landing_id") % 5 == k) for k in range(1, 5)}
    broken = F.when(F.col("landing_id") % 40 == 3, F.raise_error(F.lit("made up"))).otherwise(F.col("payload"))
    first = loads | {"part 3": loads["part 3"].repartition(4).withColumn("payload", broken)}

    stream = ingest.start_ingest(spark, landing, table, rejects, counts, os.path.join(scratch_dir, "checkpoint"),
                                 until_caught_up=True, max_files_per_trigger=1)
    failed = ingest.load_together(spark, first, table, rejects, counts)
    assert list(failed) == ["part 3"]
    assert ingest.load_together(spark, {name: loads[name] for name in ["part 3", "part 1"]}, table, rejects, counts) == {}
    stream.awaitTermination()

    source = {r.landing_id: r.payload for r in payloads.collect()}
    rows = spark.table(table).where("load_batch <> -1").collect()
    flat = [brute.flatten(p) for p in source.values() if brute.reason(p) is None]
    assert Counter(tuple(r[c] for c in VALUES) for r in rows) == Counter(tuple(f[c] for c in VALUES) for f in flat)
    assert len({r.id for r in rows}) == len(rows) and min(r.id for r in rows) > 104
    assert sorted((r.landing_id, r.reason) for r in spark.table(rejects).collect()) == sorted(
        (k, brute.reason(p)) for k, p in source.items() if brute.reason(p) is not None)
    assert spark.table(table).where("load_batch = -1").count() == 5
