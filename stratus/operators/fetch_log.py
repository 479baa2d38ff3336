"""Reports and landing over the log of calls to the weather service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import documents as D
from stratus.functions.text import scrub_access_key
from stratus.operators.payloads import DOC, with_document


def is_error_document(doc: Column) -> Column:
    """True for a JSON object whose top-level key ``success`` holds ``false``."""
    success = D.value_at(doc, "success")
    return F.coalesce(
        (D.value_type(success) == F.lit("BOOLEAN")) & (D.as_text(success) == F.lit("false")), F.lit(False)
    )


def successful_responses(fetch_log: DataFrame) -> DataFrame:
    """Status-200 calls with a body that is not an error document, with the parsed ``doc``.

    Bodies that are not JSON stay in: the loader rejects them with a reason.
    """
    answered = fetch_log.where((F.col("status") == 200) & F.col("payload").isNotNull())
    return with_document(answered).where(~is_error_document(F.col(DOC)))


def land_responses(fetch_log: DataFrame) -> DataFrame:
    """Payload rows to land for loading: request_id, location_id, requested_at, payload."""
    return successful_responses(fetch_log).select("request_id", "location_id", "requested_at", "payload")


def status_summary(fetch_log: DataFrame) -> DataFrame:
    """Requests per HTTP status; calls without a response form the NULL-status row."""
    return fetch_log.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))


def scrubbed_errors(fetch_log: DataFrame) -> DataFrame:
    """Failed calls with every access key in the error text replaced by ``***``."""
    return fetch_log.where(F.col("error").isNotNull()).select(
        "request_id", "location_id", "status", scrub_access_key(F.col("error")).alias("error")
    )


def poll_requests(locations: DataFrame, ticks: int) -> DataFrame:
    """One request per active location and tick 0..ticks-1 (a generator, not a join)."""
    if ticks < 1:
        raise ValueError("ticks must be at least 1")
    return locations.where(F.col("active")).select(
        "location_id", "query", F.explode(F.sequence(F.lit(0), F.lit(ticks - 1))).alias("tick")
    )


def with_success(fetch_log: DataFrame) -> DataFrame:
    """location_id, request_id, requested_at and ``ok``: whether the call brought an answer that can be landed."""
    body = F.when(F.col("status") == 200, F.col("payload"))
    parsed = with_document(fetch_log.select("location_id", "request_id", "requested_at", body.alias("payload")))
    return parsed.select("location_id", "request_id", "requested_at", (F.col("payload").isNotNull() & ~is_error_document(F.col(DOC))).alias("ok"))


def outages(fetch_log: DataFrame) -> DataFrame:
    """Each location's unbroken runs of failed calls, with the successful call that ended them.

    The number of successes so far names a run together with the success that follows
    it, so one sort per location is all the work.
    """
    in_order = Window.partitionBy("location_id").orderBy("requested_at", "request_id").rowsBetween(Window.unboundedPreceding, 0)
    run = F.count_if("ok").over(in_order) - F.col("ok").cast("int")
    calls = with_success(fetch_log).withColumn("run", run)
    failed, at = ~F.col("ok"), F.col("requested_at")
    first = F.min(F.when(failed, F.struct("requested_at", "request_id")))
    return calls.groupBy("location_id", "run").agg(
        first.alias("first"), F.max(F.when(failed, at)).alias("last_failed_at"), F.count_if(failed).alias("failed_calls"),
        F.max(F.when(F.col("ok"), at)).alias("recovered_at"),
    ).where("failed_calls > 0").select("location_id", F.col("first.request_id").alias("first_request_id"),
                                       F.col("first.requested_at").alias("started_at"), "last_failed_at", "failed_calls", "recovered_at")
