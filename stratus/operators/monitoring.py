"""Reports for the landing and polling side: re-deliveries, delays, re-added places, poll health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.text import utc_instant
from stratus.operators import payloads
from stratus.operators.fetch_log import is_error_document
from stratus.operators.payloads import DOC, with_document


def repeated_documents(landed: DataFrame, key: str = "landing_id") -> DataFrame:
    """Document texts held by more than one row, identified by their SHA-256.

    Rows are grouped on the 64-character digest rather than the text, so the
    shuffle carries a fixed-size key whatever the document length; counts are
    combined map-side first.
    """
    return (
        landed.select(key, F.sha2(F.col("payload"), 256).alias("document_sha256"))
        .groupBy("document_sha256")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(key).alias(f"first_{key}"),
            F.max(key).alias(f"last_{key}"),
        )
        .where(F.col("rows") > 1)
    )


def _utc_day(ts):
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def landing_delays(landed: DataFrame, late_after_minutes: int = 60) -> DataFrame:
    """Per UTC landing day: accepted rows, rows landed late, and the largest delay.

    The observation instant is the local time minus the offset; rows whose
    instant cannot be derived count as accepted but never as late.
    """
    flat = payloads.flatten(payloads.classify(landed), ["landed_at"])
    instant = utc_instant(F.col("time"), F.col("utc_offset"))
    delay = (F.unix_seconds(F.col("landed_at")) - F.unix_seconds(instant)) / 60.0
    return (
        flat.select(_utc_day(F.col("landed_at")).alias("landing_day"), delay.alias("delay_minutes"))
        .groupBy("landing_day")
        .agg(
            F.count(F.lit(1)).alias("accepted_rows"),
            F.count_if(F.col("delay_minutes") > late_after_minutes).alias("late_rows"),
            F.max("delay_minutes").alias("max_delay_minutes"),
        )
    )


def late_landings(landed: DataFrame, hours: float = 1) -> DataFrame:
    """Accepted rows that landed more than ``hours`` after their observation instant."""
    places = ["landing_id", "source_file", "line_no", "landed_at"]
    flat = payloads.flatten(payloads.classify(landed), places)
    # Inside a generator the instant is computed once, not again in the filter and for each column.
    instant = F.explode(F.array(utc_instant(F.col("time"), F.col("utc_offset")))).alias("observed_at")
    late = flat.select(*places, "city", instant)
    delay = F.unix_micros("landed_at") - F.unix_micros("observed_at")
    return late.where(delay > int(hours * 3_600_000_000)).select(
        *places, "city", "observed_at", (delay / 3_600_000_000.0).alias("delay_hours"))


def normalized_query(query):
    """Query text with white-space runs collapsed to one space, trimmed and lower-cased."""
    return F.lower(F.trim(F.regexp_replace(query, r"\s+", " ")))


def readded_locations(locations: DataFrame) -> DataFrame:
    """Locations sharing a normalized query with another location (one row per location)."""
    keyed = locations.select("location_id", "query", normalized_query(F.col("query")).alias("normalized_query"))
    shared = (
        keyed.groupBy("normalized_query")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    return keyed.join(shared, "normalized_query").select("location_id", "query", "normalized_query", "copies")


def poll_health(fetch_log: DataFrame) -> DataFrame:
    """Per location: requests, documents, error documents, failed calls, slowest answer."""
    answered = (F.col("status") == 200) & F.col("payload").isNotNull()
    error_doc = answered & F.coalesce(is_error_document(F.col(DOC)), F.lit(False))
    parsed = with_document(fetch_log.select("location_id", "status", "elapsed_ms", "payload"))
    return parsed.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(answered & ~error_doc).alias("documents"),
        F.count_if(error_doc).alias("error_documents"),
        F.count_if(~F.coalesce(answered, F.lit(False))).alias("failed_calls"),
        F.max("elapsed_ms").alias("slowest_ms"),
    )
