"""Strict JSON parsing for untrusted input, built on Spark's lenient parser."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# The sentinel field name is random so that producers cannot forge it.
_SENTINEL = f"seal_{secrets.token_hex(8)}"


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def json_object(
    text: Column, schema_ddl: str, *, all_or_nothing: bool = False
) -> Column:
    """Parse `text` into a struct matching `schema_ddl`. Return null unless it is exactly one JSON object.

    A type mismatch sets the field to null, or the whole result if `all_or_nothing` is true.
    """
    # Spark stops parsing after the first value, so wrap the text in an array and append a sentinel. The text is a
    # single complete value only if the sentinel is the second element; closing the array early drops the sentinel.
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )

    def parse_envelope(*item_fields: str) -> Column:
        item_ddl = ", ".join([*item_fields, f"{_SENTINEL} boolean"])
        return F.from_json(
            wrapped, f"{_SENTINEL} array<struct<{item_ddl}>>, fault string", _OPTIONS
        )

    def is_valid_envelope(envelope: Column) -> Column:
        return envelope["fault"].isNull() & F.get(envelope[_SENTINEL], 1)[_SENTINEL]

    def unwrap(envelope: Column) -> Column:
        is_valid = is_valid_envelope(envelope)
        if not all_or_nothing:
            # Reparse without data fields to distinguish syntax errors from type mismatches. Runs only for failed rows.
            is_valid = is_valid | F.exists(F.array(parse_envelope()), is_valid_envelope)
        return F.when(is_valid, F.get(envelope[_SENTINEL], 0).dropFields(_SENTINEL))

    return F.transform(F.array(parse_envelope(schema_ddl)), unwrap)[0]


def as_string(value: Column) -> Column:
    """Extract a JSON string from a variant. Return null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_whole_number(value: Column) -> Column:
    """Convert a whole-number variant, such as 30, 30.0, 3e1 or "30", to a long. Return null for any other value."""
    from_text = F.regexp_extract(
        value.cast("string"), r"^([+-]?\d+)(?:\.0+)?\z", 1
    ).try_cast("long")
    number = value.try_cast("double")
    from_double = F.when(
        (number == F.rint(number)) & (number < 2.0**63), number.try_cast("long")
    )
    return F.when(F.schema_of_variant(value) == "DOUBLE", from_double).otherwise(
        from_text
    )


def is_absent_or_null(value: Column) -> Column:
    """Return whether a variant field is missing or JSON null."""
    return value.isNull() | F.is_variant_null(value)
