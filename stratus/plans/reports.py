"""Read-only reports over a data folder of Parquet tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir/<table>.parquet`` and returns a lazy DataFrame; nothing is
written.  Tables: ``payloads`` (landed JSON lines), ``observations`` (the
stored observation table), ``db_rows`` (its export from the operational
database), ``fetch_log`` (calls to the weather service), ``locations`` and
``check_specs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import checks, decode, fetch_log, ids, monitoring, observations, payloads, unknown_fields
from stratus.sources.inputs import read_table

PAYLOAD_KEY = "landing_id"


# -- landed payloads ---------------------------------------------------------

def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations a batch of raw payloads yields: accepted rows with the six fields."""
    classified = payloads.classify(read_table(spark, data_dir, "payloads"))
    return payloads.flatten(classified, [PAYLOAD_KEY])


def reject_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected payload rows with the first reason that applies."""
    classified = payloads.classify(read_table(spark, data_dir, "payloads"))
    return payloads.rejects(classified, [PAYLOAD_KEY])


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload rows per load outcome: always six rows."""
    return payloads.outcome_counts(payloads.classify(read_table(spark, data_dir, "payloads")))


def load_summary_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload lines per landed file and outcome, to find bad deliveries."""
    classified = payloads.classify(read_table(spark, data_dir, "payloads"))
    return payloads.outcome_counts_by(classified, ["source_file"])


def decode_payloads_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parseable payload as one typed column per document leaf."""
    return decode.decode_full(read_table(spark, data_dir, "payloads"), PAYLOAD_KEY)


def payload_field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parseable payload and loaded field: present, null or missing."""
    return decode.field_presence(read_table(spark, data_dir, "payloads"), PAYLOAD_KEY)


def first_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """First weather description and list size of every parseable payload."""
    return decode.first_description(read_table(spark, data_dir, "payloads"), PAYLOAD_KEY)


def coerce_payload_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric measure of every parseable payload as DOUBLE (NULL when unreadable)."""
    return decode.numeric_measures(read_table(spark, data_dir, "payloads"), PAYLOAD_KEY)


def parse_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local observation time text and its wall-clock reading."""
    return decode.local_times(read_table(spark, data_dir, "payloads"), PAYLOAD_KEY)


def assign_observation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids for the flattened payload rows that continue the stored ids, and one load time.

    Two scalars are read first (largest stored id, smallest landing id);
    the ids are then a per-row expression: no shuffle, sort or window.
    """
    raw = read_table(spark, data_dir, "payloads")
    start_after = ids.largest_id(read_table(spark, data_dir, "observations"))
    smallest = ids.smallest_key(raw, PAYLOAD_KEY) or 0
    flat = payloads.flatten(payloads.classify(raw), [PAYLOAD_KEY])
    return ids.assign_ids(flat, PAYLOAD_KEY, start_after, smallest).select(PAYLOAD_KEY, "id", "inserted_at")


# -- stored observations and the database export ---------------------------------

CITY = "Port Aldvane"


# Reference SQL (DuckDB dialect) for reports that plain SQL states exactly.
# Tests run it over the same Parquet tables and compare row multisets.
CITY_OBSERVATIONS_SQL = "SELECT * FROM observations WHERE city = 'Port Aldvane'"

OBSERVATION_UTC_TIME_SQL = """
SELECT id, "time", utc_offset,
       CASE WHEN regexp_full_match(utc_offset, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*')
            THEN timezone('UTC', "time" - to_seconds(
                CAST(round(CAST(trim(utc_offset) AS DECIMAL(20, 6)) * 3600) AS BIGINT)))
       END AS time_utc
FROM observations
"""

UNION_OBSERVATION_SOURCES_SQL = "SELECT * FROM observations UNION ALL SELECT * FROM db_rows"

NULL_COUNTS_PER_COLUMN_SQL = """
SELECT column_name, nulls, (SELECT count(*) FROM observations) AS "rows" FROM (
  SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS nulls FROM observations
  UNION ALL SELECT 'city', count(*) FILTER (WHERE city IS NULL) FROM observations
  UNION ALL SELECT 'temperature', count(*) FILTER (WHERE temperature IS NULL) FROM observations
  UNION ALL SELECT 'weather_description', count(*) FILTER (WHERE weather_description IS NULL) FROM observations
  UNION ALL SELECT 'wind_speed', count(*) FILTER (WHERE wind_speed IS NULL) FROM observations
  UNION ALL SELECT 'time', count(*) FILTER (WHERE "time" IS NULL) FROM observations
  UNION ALL SELECT 'inserted_at', count(*) FILTER (WHERE inserted_at IS NULL) FROM observations
  UNION ALL SELECT 'utc_offset', count(*) FILTER (WHERE utc_offset IS NULL) FROM observations
)
"""

REPEATED_CITY_TIMES_SQL = """
SELECT city, "time", count(*) AS "rows" FROM observations
WHERE city IS NOT NULL AND "time" IS NOT NULL
GROUP BY city, "time" HAVING count(*) > 1
"""

CHECK_UNIQUE_IDS_SQL = 'SELECT id, count(*) AS "rows" FROM db_rows WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1'

CHECK_NOT_NULL_IDS_SQL = "SELECT * FROM db_rows WHERE id IS NULL"

KEYS_MODEL_NOT_NULL_SQL = "SELECT id FROM db_rows WHERE id IS NOT NULL"

PRIMARY_KEY_GATE_SQL = """
SELECT NULL::BIGINT AS id, 'null' AS violation, count(*) AS "rows" FROM db_rows WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT id, 'repeated', count(*) FROM db_rows WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT id, 'stored', count(*) FROM db_rows WHERE id IN (SELECT id FROM observations) GROUP BY id
"""

FETCH_STATUS_SUMMARY_SQL = "SELECT status, count(*) AS requests FROM fetch_log GROUP BY status"

SCRUB_FETCH_ERRORS_SQL = """
SELECT request_id, location_id, status, regexp_replace(error, '(access_key=)[^&\\s]*', '\\1***', 'g') AS error
FROM fetch_log WHERE error IS NOT NULL
"""

POLL_FIRST_TICKS_SQL = """
SELECT location_id, query, 0 AS tick FROM locations WHERE active
UNION ALL
SELECT location_id, query, 1 AS tick FROM locations WHERE active
"""


OBSERVATION_DAILY_EXTREMES_SQL = """
SELECT city, CAST("time" AS DATE) AS local_day, count(*) AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       max(wind_speed) AS max_wind_speed
FROM observations WHERE city IS NOT NULL AND "time" IS NOT NULL
GROUP BY city, CAST("time" AS DATE)
"""


def city_observations(spark: SparkSession, data_dir: str, city: str = CITY) -> DataFrame:
    """All stored observations of one city, by exact text equality."""
    return observations.for_city(read_table(spark, data_dir, "observations"), city)


def observation_utc_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The true instant of each stored observation from its local time and offset."""
    return observations.with_utc_time(read_table(spark, data_dir, "observations"))


def observation_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and local day, the temperature range and the strongest wind stored."""
    return observations.daily_extremes(read_table(spark, data_dir, "observations"))


def union_observation_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation table and the database export as one bag of rows."""
    return observations.union_sources(
        read_table(spark, data_dir, "observations"), read_table(spark, data_dir, "db_rows")
    )


def null_counts_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every observation-table column, with the row count."""
    return checks.null_counts(read_table(spark, data_dir, "observations"))


def repeated_city_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and local time pairs stored more than once (kept by design)."""
    return checks.repeated_pairs(read_table(spark, data_dir, "observations"), ["city", "time"])


def check_unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique check on the export's ids: each id value stored more than once."""
    return checks.duplicate_values(read_table(spark, data_dir, "db_rows"), "id")


def check_not_null_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null check on the export's ids: each row with a NULL id."""
    return checks.null_rows(read_table(spark, data_dir, "db_rows"), "id")


def estimate_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate uniqueness check on the export's ids in one pass."""
    return checks.distinct_estimate(read_table(spark, data_dir, "db_rows"), "id")


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enabled declared check over the data set's tables: failures and verdict."""
    specs = read_table(spark, data_dir, "check_specs")
    named = {r.table_name for r in specs.where(F.col("enabled")).select("table_name").distinct().collect()}
    tables = {name: read_table(spark, data_dir, name) for name in sorted(named)}
    return checks.run_checks(specs, tables)


def primary_key_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the export that would break the observation table's id primary key."""
    return checks.key_violations(
        read_table(spark, data_dir, "db_rows"), read_table(spark, data_dir, "observations"), "id"
    )


def keys_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keys model: the id column of the database export, NULL and repeated ids kept."""
    return read_table(spark, data_dir, "db_rows").select("id")


def keys_model_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keys model with its optional not-null filter switched on."""
    return checks.not_null_rows(keys_model(spark, data_dir), "id")


# -- weather-service calls ----------------------------------------------------------

def fetch_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per HTTP status, calls without a response as NULL status."""
    return fetch_log.status_summary(read_table(spark, data_dir, "fetch_log"))


def scrub_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed calls with the access key removed from the error text."""
    return fetch_log.scrubbed_errors(read_table(spark, data_dir, "fetch_log"))


def fetched_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful responses of the fetch log as payload rows to land."""
    return fetch_log.land_responses(read_table(spark, data_dir, "fetch_log"))


def poll_first_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request list of the first two polling ticks: every active location once per tick."""
    return fetch_log.poll_requests(read_table(spark, data_dir, "locations"), 2)


# -- landing and polling health -------------------------------------------------------

REPEATED_DOCUMENTS_SQL = """
SELECT sha256(payload) AS document_sha256, count(*) AS "rows",
       min(landing_id) AS first_landing_id, max(landing_id) AS last_landing_id
FROM payloads GROUP BY payload HAVING count(*) > 1
"""

READDED_LOCATIONS_SQL = """
WITH keyed AS (
  SELECT location_id, query, lower(trim(regexp_replace(query, '\\s+', ' ', 'g'))) AS normalized_query FROM locations
), shared AS (
  SELECT normalized_query, count(*) AS copies FROM keyed GROUP BY normalized_query HAVING count(*) > 1
)
SELECT location_id, query, normalized_query, copies FROM keyed JOIN shared USING (normalized_query)
"""


def repeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed document texts delivered more than once (kept as data by the loader)."""
    return monitoring.repeated_documents(read_table(spark, data_dir, "payloads"))


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day, accepted rows and how many landed over an hour after observation."""
    return monitoring.landing_delays(read_table(spark, data_dir, "payloads"))


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted payload rows that landed more than an hour after their observation."""
    return monitoring.late_landings(read_table(spark, data_dir, "payloads"), hours=1)


def offset_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored observations taken under another offset than their place has now."""
    return observations.offset_mismatches(read_table(spark, data_dir, "observations"), read_table(spark, data_dir, "locations_current"))


def readded_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations re-added under a new id with a query differing only in case or spaces."""
    return monitoring.readded_locations(read_table(spark, data_dir, "locations"))


def location_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location, outcome of its calls to the weather service."""
    return monitoring.poll_health(read_table(spark, data_dir, "fetch_log"))


def unknown_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the weather service sends that the loader doesn't know."""
    return unknown_fields.unknown_fields(read_table(spark, data_dir, "payloads"))


def compare_with_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id for which the stored observations and the database's export differ."""
    return checks.differences(read_table(spark, data_dir, "observations"), read_table(spark, data_dir, "db_rows"))


# Every read-only report of this module by name, for the command line.
REPORTS = {
    name: function
    for name, function in dict(globals()).items()
    if callable(function)
    and getattr(function, "__module__", None) == __name__
    and not name.startswith("_")
    and list(getattr(function, "__code__", None).co_varnames[:2]) == ["spark", "data_dir"]
}
