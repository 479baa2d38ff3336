"""Classify landed weather documents and flatten the accepted ones.

Every payload row gets exactly one outcome: ``accepted`` or the first
rejection reason that applies, tried in this order:

``malformed_json``
    the line is not one JSON object (truncated, empty, blank, a list or a
    scalar, or an object with a repeated key);
``missing_field``
    one of the six loaded fields is absent (keys match case-sensitively;
    an explicit JSON null counts as present);
``no_description``
    ``current.weather_descriptions`` is not a list with at least one element;
``bad_number``
    temperature or wind speed is neither null, a JSON number, nor text
    holding a decimal number;
``bad_timestamp``
    ``location.localtime`` is neither null nor a real ``yyyy-MM-dd H:mm`` time.

Repeated documents are data: two equal lines give two rows.  The document
is parsed once per row (see ``with_document``) and every field is read
from that one VARIANT.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import documents as D
from stratus.schemas import OUTCOMES

DOC = "doc"
REASON = "reason"
OUTCOME = "outcome"


def with_document(df: DataFrame, text_col: str = "payload", doc_col: str = DOC) -> DataFrame:
    """Add the parsed document (VARIANT, NULL when the text is not one JSON object).

    The parse sits inside a generator so the optimizer cannot copy it into
    filters pushed below later projections: one parse per row, whatever
    filters follow.
    """
    return df.select("*", F.explode(F.array(D.parse_document(F.col(text_col)))).alias(doc_col))


def _fields(doc: Column) -> dict[str, Column]:
    return {
        "name": D.value_at(doc, "location.name"),
        "localtime": D.value_at(doc, "location.localtime"),
        "offset": D.value_at(doc, "location.utc_offset"),
        "temperature": D.value_at(doc, "current.temperature"),
        "wind_speed": D.value_at(doc, "current.wind_speed"),
        "descriptions": D.value_at(doc, "current.weather_descriptions"),
        "first_description": F.try_variant_get(
            doc, D.json_path("current.weather_descriptions") + "[0]", "variant"
        ),
    }


def reason_of(doc: Column, fields: dict[str, Column] | None = None) -> Column:
    """First rejection reason for a parsed document; NULL when it is accepted."""
    f = fields or _fields(doc)
    missing = (
        f["name"].isNull()
        | f["localtime"].isNull()
        | f["offset"].isNull()
        | f["temperature"].isNull()
        | f["wind_speed"].isNull()
        | f["descriptions"].isNull()
    )
    localtime = f["localtime"]
    bad_time = ~D.is_json_null(localtime) & D.local_time(D.as_text(localtime)).isNull()
    return (
        F.when(doc.isNull(), F.lit("malformed_json"))
        .when(missing, F.lit("missing_field"))
        .when(f["first_description"].isNull(), F.lit("no_description"))
        .when(D.is_bad_number(f["temperature"]) | D.is_bad_number(f["wind_speed"]), F.lit("bad_number"))
        .when(bad_time, F.lit("bad_timestamp"))
    )


def observation_values(doc: Column, fields: dict[str, Column] | None = None) -> list[Column]:
    """The six observation columns read from an accepted document."""
    f = fields or _fields(doc)
    return [
        D.as_text(f["name"]).alias("city"),
        D.number_or_null(f["temperature"]).alias("temperature"),
        D.as_text(f["first_description"]).alias("weather_description"),
        D.number_or_null(f["wind_speed"]).alias("wind_speed"),
        D.local_time(D.as_text(f["localtime"])).alias("time"),
        D.as_text(f["offset"]).alias("utc_offset"),
    ]


def classify(df: DataFrame, text_col: str = "payload", doc_col: str = DOC) -> DataFrame:
    """Add ``doc`` and ``reason`` (NULL for accepted rows) to every payload row.

    If ``doc_col`` already exists the document is not parsed again.
    """
    if doc_col not in df.columns:
        df = with_document(df, text_col, doc_col)
    return df.withColumn(REASON, reason_of(F.col(doc_col)))


def slim_classified(batch: DataFrame, keep: list[str], text_col: str = "payload") -> DataFrame:
    """Classified rows reduced to what a load writes: ``keep`` columns, ``reason`` and the
    six observation values.  The raw text is kept only for rejected rows, so a
    persisted batch holds little more than the typed values."""
    parsed = batch if DOC in batch.columns else with_document(batch, text_col)
    # As with the document itself, the generator keeps the optimizer from looking up a field at each of its uses.
    found = F.struct(*[value.alias(name) for name, value in _fields(F.col(DOC)).items()])
    parsed = parsed.select("*", F.explode(F.array(found)).alias("_found"))
    fields = {name: F.col("_found")[name] for name in _fields(F.col(DOC))}
    classified = parsed.withColumn(REASON, reason_of(F.col(DOC), fields))
    reason = F.col(REASON)
    kept = [F.when(reason.isNotNull(), F.col(c)).alias(c) if c == text_col else F.col(c) for c in keep]
    return classified.select(*kept, reason, *observation_values(F.col(DOC), fields))


def flatten(classified: DataFrame, keep: list[str], doc_col: str = DOC) -> DataFrame:
    """Accepted rows of a classified frame: ``keep`` columns plus the six observation values."""
    return classified.where(F.col(REASON).isNull()).select(*keep, *observation_values(F.col(doc_col)))


def rejects(classified: DataFrame, keep: list[str]) -> DataFrame:
    """Rejected rows of a classified frame: ``keep`` columns plus ``reason``."""
    return classified.where(F.col(REASON).isNotNull()).select(*keep, REASON)


def outcome_col() -> Column:
    return F.coalesce(F.col(REASON), F.lit("accepted")).alias(OUTCOME)


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Row count for every outcome, always six rows (zero when an outcome never occurs).

    One global aggregate of six conditional counts (partial counts per task,
    one tiny merge), unpivoted afterwards; no join or shuffle of rows.
    """
    outcome = outcome_col()
    sums = classified.select(outcome).agg(
        *[F.count_if(F.col(OUTCOME) == F.lit(o)).alias(o) for o in OUTCOMES]
    )
    stack = "stack({n}, {pairs}) as (outcome, rows)".format(
        n=len(OUTCOMES), pairs=", ".join(f"'{o}', `{o}`" for o in OUTCOMES)
    )
    return sums.selectExpr(stack)


def outcome_counts_by(classified: DataFrame, by: list[str]) -> DataFrame:
    """Row count per group and outcome, only for outcomes that occur."""
    return classified.groupBy(*by, outcome_col()).agg(F.count(F.lit(1)).alias("rows"))
