"""Column expressions over weather documents held as JSON text.

A document is parsed once into a VARIANT (``parse_document``); every other
expression here works on that VARIANT, so the JSON text is never scanned
twice.  All expressions are built-in Spark SQL functions and stay inside
whole-stage code generation.

Conventions for a value taken from a path:

* SQL NULL      - the key (or its section) is absent, or the section is not an object;
* VARIANT null  - the key is present and holds JSON ``null``;
* anything else - the key is present with a value of any JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An object starts with "{" after JSON white space.
_OBJECT_START = r"^[ \t\r\n]*\{"

# Text holding a decimal number: optional sign, digits with an optional
# fraction, surrounding white space allowed.  No exponent, no words.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"

# Local observation time: yyyy-MM-dd H:mm or yyyy-MM-dd HH:mm.
LOCAL_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}\z"

# Text of a number without a fraction; zeros after the point are allowed.
_WHOLE_TEXT = r"^\s*[+-]?([0-9]+(\.0*)?|\.0+)\s*$"

# Type names that schema_of_variant gives for JSON numbers.
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_path(path: str) -> str:
    """Dotted document path -> VARIANT path, quoting keys that are not identifiers."""
    parts = []
    for key in path.split("."):
        if key.replace("_", "a").isalnum():
            parts.append("." + key)
        else:
            parts.append('["' + key + '"]')
    return "$" + "".join(parts)


def parse_document(text: Column | str) -> Column:
    """JSON text -> VARIANT, or SQL NULL when the text is not one JSON object.

    The parser refuses truncated text and repeated keys but ignores whatever
    follows the first value.  So the text is parsed as the first element of a
    list that ends with a hash of the text, which no text can hold by chance: text
    after the object would shift, replace or cut off that last element.
    """
    text = _col(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))

    def only_object(parsed: Column) -> Column:
        ends_well = F.try_variant_get(parsed, "$[1]", "string") == F.xxhash64(text).cast("string")
        alone = F.try_variant_get(parsed, "$[2]", "variant").isNull()
        return F.when(ends_well & alone, F.try_variant_get(parsed, "$[0]", "variant"))

    return F.when(text.rlike(_OBJECT_START), F.transform(F.array(listed), only_object)[0])


def value_at(doc: Column | str, path: str) -> Column:
    """The VARIANT value at a dotted path; SQL NULL when absent (keys are case-sensitive)."""
    return F.try_variant_get(_col(doc), json_path(path), "variant")


def is_json_null(value: Column) -> Column:
    """True when a present value is JSON null."""
    return F.is_variant_null(value)


def value_type(value: Column) -> Column:
    """Spark type name of a VARIANT value (BIGINT, DECIMAL(p,s), STRING, ARRAY<..>, ...)."""
    return F.schema_of_variant(value)


def is_number(value: Column) -> Column:
    """True when the VARIANT holds a JSON number."""
    typ = value_type(value)
    return typ.isin(*_NUMBER_TYPES) | typ.startswith("DECIMAL")


def is_string(value: Column) -> Column:
    return value_type(value) == F.lit("STRING")


def as_text(value: Column) -> Column:
    """The VARIANT rendered as text: strings unchanged, numbers as their decimal text."""
    return F.try_variant_get(value, "$", "string")


def number_or_null(value: Column) -> Column:
    """A JSON number, or a string holding a decimal number, as DOUBLE; else NULL.

    Booleans, lists, objects and other text give NULL (a direct VARIANT cast
    would turn ``true`` into 1.0 and accept exponent notation in strings).
    """
    text = F.try_variant_get(value, "$", "string")
    return (
        F.when(is_number(value), F.try_variant_get(value, "$", "double"))
        .when(is_string(value) & text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))
    )


def whole_number_or_null(value: Column, spark_type: str) -> Column:
    """A JSON number or decimal text with a whole value, cast to an integral type; else NULL."""
    text = F.try_variant_get(value, "$", "string")
    double = F.try_variant_get(value, "$", "double")
    return (
        F.when(value_type(value).isin("DOUBLE", "FLOAT"), F.when(double == F.floor(double), double.try_cast(spark_type)))
        .when((is_number(value) | is_string(value)) & text.rlike(_WHOLE_TEXT),
              F.trim(text).try_cast("decimal(38,0)").try_cast(spark_type))
    )


def is_bad_number(value: Column) -> Column:
    """True when a present, non-null value cannot be read as a number."""
    return value.isNotNull() & ~is_json_null(value) & number_or_null(value).isNull()


def local_time(text: Column) -> Column:
    """Wall-clock TIMESTAMP_NTZ from ``yyyy-MM-dd H:mm`` text; NULL for any other layout
    or for a date or clock time that does not exist.  No zone is applied, so a
    time inside a daylight-saving gap is kept as written."""
    return F.when(text.rlike(LOCAL_TIME_TEXT), text.try_cast("timestamp_ntz"))


def string_list_or_null(value: Column) -> Column:
    """A JSON list of strings (null elements kept) as ARRAY<STRING>; anything else NULL."""
    return F.when(
        value_type(value).isin("ARRAY<STRING>", "ARRAY<VOID>"),
        F.try_variant_get(value, "$", "array<string>"),
    )


def list_size(value: Column) -> Column:
    """Number of elements when the VARIANT is a list, else NULL."""
    return F.array_size(F.try_variant_get(value, "$", "array<variant>"))


def string_or_null(value: Column) -> Column:
    """JSON string unchanged, JSON number as decimal text, anything else NULL.

    Numbers are stored by VARIANT without trailing fractional zeros, so
    ``76.0`` reads as ``76`` and ``-3.0`` as ``-3``.
    """
    return F.when(is_string(value) | is_number(value), as_text(value))
