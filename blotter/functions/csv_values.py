"""CSV field parsing. Whitespace is not trimmed, and numbers must be in plain decimal notation."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quotes inside a quoted field are escaped by doubling them.
CSV_DIALECT = {"quote": '"', "escape": '"'}

_QUOTED_FIELD = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"?'


def split_fields(line: Column, field_names: Iterable[str]) -> Column:
    """Parse a CSV line into a struct of strings. Empty and missing fields are null; extra fields are ignored."""
    return F.from_csv(
        line, ", ".join(f"{name} string" for name in field_names), CSV_DIALECT
    )


def count_fields(line: Column) -> Column:
    """Count the fields in a CSV line, including empty ones."""
    return F.regexp_count(F.regexp_replace(line, _QUOTED_FIELD, ""), F.lit(",")) + 1


def parse_int(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer. Return null on invalid input or overflow."""
    return F.when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Parse digits with an optional sign and fractional part as a double. Return null on invalid input."""
    return F.when(text.rlike(r"^[+-]?\d+(?:\.\d+)?\z"), text.try_cast("double"))


def parse_as(text: Column, type_name: str) -> Column:
    """Parse a field as its declared type: `int`, `double` or `string`."""
    if type_name == "string":
        return text
    return {"int": parse_int, "double": parse_double}[type_name](text)
