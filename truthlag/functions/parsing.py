"""Strict parsing of untrusted strings. Values that cannot be parsed become null."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MAX_COUNT = 10**9

_JSON_OPTIONS = {
    "allowNumericLeadingZeros": "true",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots literally."""
    return "`" + name.replace("`", "``") + "`"


def array_of(column_names: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(map(quoted, column_names))})")


def parse_json(text: Column | str, schema: StructType | str) -> Column:
    """Parse JSON with the given schema, allowing leading zeros in unquoted numbers."""
    return F.from_json(text, schema, _JSON_OPTIONS)


def parse_time(text: Column) -> Column:
    """Parse a full timestamp with an optional offset, defaulting to UTC.

    A plain cast would also accept date-only strings, zone names and keywords, and would interpret
    timestamps without an offset in the session time zone.
    """
    with_offset = F.when(
        text.rlike(_LOCAL_TIME_PATTERN + r"\z"), F.concat(text, F.lit("Z"))
    )
    return with_offset.when(
        text.rlike(_LOCAL_TIME_PATTERN + _TIMEZONE_PATTERN + r"\z"), text
    ).try_cast("timestamp")


def parse_numbers(strings: Column) -> Column:
    """Parse a string array as doubles; return null unless every element is a finite decimal.

    The cast validates the syntax. A single scan for disallowed characters rejects the other
    formats that it would accept ("NaN", "1d", "0x1p3", tabs).
    """
    numbers = strings.try_cast("array<double>")
    # array_contains returns null instead of false if any element is null.
    all_finite = ~F.array_contains(numbers, math.inf) & ~F.array_contains(
        numbers, -math.inf
    )
    return F.when(
        all_finite & ~F.array_join(strings, "").rlike("[^0-9eE+. -]"), numbers
    )


def is_numeric(text: Column) -> Column:
    return parse_numbers(F.array(text)).isNotNull()


def class_key(prediction: Column) -> Column:
    """Truncate a numeric prediction toward zero and cast it to a string comparable to true labels.

    Returns null for NaN, infinities and values outside the integer range.
    """
    return F.when(
        F.abs(prediction) < float(2**31), prediction.try_cast("int").cast("string")
    )


def parse_matrix(text: Column | str) -> Column:
    """Parse ``{actual: {predicted: count}}`` as a nested map. Counts are doubles to accept 3.0."""
    return parse_json(text, "map<string, map<string, double>>")


def has_valid_counts(matrix_col: str) -> Column:
    """Check that every row of a parsed matrix is a map of in-range integer counts or nulls."""
    is_valid_count = f"n is null or (n >= 0 and n <= {MAX_COUNT} and n = rint(n))"
    is_valid_row = f"row is not null and forall(map_values(row), n -> {is_valid_count})"
    return F.expr(f"forall(map_values({quoted(matrix_col)}), row -> {is_valid_row})")
