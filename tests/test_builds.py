"""Writing jobs over a data folder, each in a fresh namespace under the shared folder."""

from collections import Counter

from pyspark.sql import functions as F

from stratus.plans import builds, reports
from stratus.sources.inputs import read_table


def test_keys_model_table_keeps_every_id(spark, odd):
    got = Counter(r.id for r in builds.keys_model_table(spark, odd).collect())
    assert got == Counter(r.id for r in read_table(spark, odd, "db_rows").select("id").collect())


def test_keys_model_view_after_rebuild(spark, odd):
    ids = [r.id for r in read_table(spark, odd, "db_rows").select("id").collect()]
    smallest = min(i for i in ids if i is not None)
    got = [r.id for r in builds.keys_model_view(spark, odd).collect()]
    assert got == [smallest] * ids.count(smallest)


def test_append_batch_twice(spark, odd):
    table = builds.append_batch_twice(spark, odd)
    flat = reports.flatten_payloads(spark, odd)
    assert table.count() == 2 * flat.count()
    assert table.select("id").distinct().count() == table.count()
    stamps = table.groupBy("inserted_at").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).orderBy("lo").collect()
    # each append has its own load time, and the second append's ids are all above the first's
    assert len(stamps) == 2 and stamps[1].lo > stamps[0].hi


def test_land_fetch_results(spark, odd):
    landed = builds.land_fetch_results(spark, odd)
    assert sorted(tuple(r) for r in landed.collect()) == sorted(tuple(r) for r in reports.fetched_payloads(spark, odd).collect())


def test_view_of_an_export_without_ids_is_empty(spark, scratch_dir, odd):
    folder = f"{scratch_dir}/data"
    read_table(spark, odd, "db_rows").where("id IS NULL").write.parquet(f"{folder}/db_rows.parquet")
    assert builds.keys_model_view(spark, folder).collect() == []
