"""Find what documents hold beyond the fields that the loader knows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import documents as D
from stratus.operators.decode import parseable
from stratus.operators.payloads import DOC
from stratus.schemas import DOCUMENT_LEAVES

_VALUES = "array<struct<path:string,value:variant>>"
_LEVELS = 4  # levels of a document that are opened in one pass


def _parts(entry: Column) -> Column:
    """The (path, value) of each member of an object or list; NULL for other values."""
    path, value = entry["path"], entry["value"]
    members = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    prefix = F.when(path == "", "").otherwise(F.concat(path, F.lit(".")))
    named = F.transform(members, lambda m: F.struct(F.concat(prefix, m["key"]).alias("path"), m["value"].alias("value")))
    listed = F.transform(F.try_variant_get(value, "$", "array<variant>"),
                         lambda item: F.struct(F.concat(path, F.lit("[]")).alias("path"), item.alias("value")))
    return F.coalesce(named, listed)


def _kind(value: Column) -> Column:
    type_name = D.value_type(value)
    return (F.when(type_name == "STRING", "string").when(type_name == "BOOLEAN", "boolean").when(type_name == "VOID", "null")
            .when(type_name.startswith("OBJECT"), "object").when(type_name.startswith("ARRAY"), "list").otherwise("number"))


def unknown_fields(landed: DataFrame, key: str = "landing_id", known: list[str] | None = None) -> DataFrame:
    """(path, type, rows, first_landed_at) of every value that no known field covers.

    Paths join keys by dots, with ``[]`` for each list passed through.  What lies below a
    known field is known too.  Objects and lists count only if they are empty.
    """
    known = [path for path, _ in DOCUMENT_LEAVES] if known is None else known
    open_values = parseable(landed).select(key, "landed_at", F.array(F.struct(F.lit("").alias("path"), F.col(DOC).alias("value"))).alias("open"))
    found = None
    while found is None or not open_values.isEmpty():
        rows = open_values.withColumn("leaves", F.array().cast(_VALUES))
        for _ in range(_LEVELS):
            # Inside generators each level is worked out once, though two columns use it.
            opened = rows.select(key, "landed_at", "leaves", F.explode(F.array(F.transform("open", lambda e: F.struct(
                e.alias("entry"), _parts(e).alias("parts"))))).alias("opened"))
            leaves = F.transform(F.filter("opened", lambda o: o["parts"].isNull() | (F.size(o["parts"]) == 0)), lambda o: o["entry"])
            parts = F.flatten(F.transform(F.filter("opened", lambda o: F.size(o["parts"]) > 0), lambda o: o["parts"]))
            rows = opened.select(key, "landed_at", F.concat("leaves", leaves).alias("leaves"),
                                 F.explode(F.array(F.filter(parts, lambda e: ~e["path"].isin(known)))).alias("open"))
        # Saved before it is read twice; most documents hold nothing unknown and end here.
        rows = rows.where((F.size("leaves") > 0) | (F.size("open") > 0)).checkpoint(eager=True)
        some = rows.select(key, "landed_at", F.explode("leaves").alias("leaf")).select(
            key, "landed_at", "leaf.path", _kind(F.col("leaf.value")).alias("type"))
        found = some if found is None else found.unionByName(some)
        open_values = rows.where(F.size("open") > 0).select(key, "landed_at", "open")
    return found.distinct().groupBy("path", "type").agg(F.count(F.lit(1)).alias("rows"), F.min("landed_at").alias("first_landed_at"))
