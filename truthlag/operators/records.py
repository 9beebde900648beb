"""Parse, validate and serialize messages. All functions also support streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from truthlag.functions.parsing import (
    array_of,
    class_key,
    is_numeric,
    parse_json,
    parse_numbers,
    parse_time,
    quoted,
)
from truthlag.schemas import FEATURES, LABEL, sample_schema

SAMPLE_COLUMNS = ("id", "features", "time_stamp")
LABEL_COLUMNS = ("id", "true_label", "time_stamp")
OUTCOME_COLUMNS = ("actual", "predicted", "time_stamp")


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add or replace an expensive column so that it is evaluated once per row.

    The optimizer inlines a projected expression into every filter that references it. It cannot
    inline a generator's output, so the value is passed through a single-element ``explode``.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(array_of([name])))


def decode(
    messages: DataFrame, schema: StructType, columns: Sequence[str] = ()
) -> DataFrame:
    """Parse each JSON ``payload`` once and add its fields as columns.

    All fields are null if the payload is not a JSON object; an invalid value nulls only its field.
    ``columns`` overrides the output names, to avoid column name collisions.
    """
    columns = columns or schema.names
    cast_fields = [field for field in schema.fields if _needs_cast(field)]
    raw_schema = StructType(
        [
            StructField(field.name, StringType()) if field in cast_fields else field
            for field in schema
        ]
    )
    parsed_fields = F.inline(F.array(parse_json("payload", raw_schema))).alias(*columns)
    decoded = messages.drop(*set(messages.columns) & set(columns)).select(
        "*", parsed_fields
    )
    for name, field in zip(columns, schema):
        if field in cast_fields:
            decoded = with_column_evaluated_once(
                decoded, name, _cast_from_text(StructField(name, field.dataType))
            )
    return decoded


def encode(*columns: Column | str, microseconds: bool = False) -> Column:
    """Serialize the columns to a JSON ``payload`` with UTC timestamps, omitting null fields.

    Timestamps are truncated to milliseconds, as consumers expect, unless ``microseconds`` is set.
    """
    fraction = "SSSSSS" if microseconds else "SSS"
    options = {
        "timeZone": "UTC",
        "timestampFormat": f"yyyy-MM-dd'T'HH:mm:ss.{fraction}XXX",
        "ignoreNullFields": "true",
    }
    return F.to_json(F.struct(*columns), options).alias("payload")


def all_not_null(columns: Sequence[str]) -> Column:
    return F.expr(" and ".join(f"{quoted(name)} is not null" for name in columns))


def drop_incomplete(
    df: DataFrame, required_cols: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null in any required column. All columns are required by default."""
    return df.filter(all_not_null(required_cols or df.columns))


def sample_records(
    messages: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Parse samples into ``id``, ``time_stamp`` and numeric ``features``, each null if invalid."""
    raw_cols = [f"_feature_{i}" for i in range(len(features))]
    decoded = decode(messages, sample_schema(features), ["id", *raw_cols, "time_stamp"])
    parsed = with_column_evaluated_once(
        decoded, "features", parse_numbers(array_of(raw_cols))
    )
    return parsed.drop("payload", *raw_cols)


def label_records(messages: DataFrame) -> DataFrame:
    """Parse labels into ``id``, ``true_label`` and ``time_stamp``, each null if invalid."""
    return decode(messages, LABEL).drop("payload")


def valid_samples(messages: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    return drop_incomplete(sample_records(messages, features), SAMPLE_COLUMNS)


def valid_labels(messages: DataFrame) -> DataFrame:
    return drop_incomplete(label_records(messages), LABEL_COLUMNS)


def outcome_records(outcomes: DataFrame) -> DataFrame:
    """Add ``actual`` and ``predicted`` classes, converting numeric predictions to class keys."""
    is_string = outcomes.schema["prediction"].dataType == StringType()
    predicted = F.col("prediction") if is_string else class_key(F.col("prediction"))
    return outcomes.withColumns({"actual": F.col("true_label"), "predicted": predicted})


def valid_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return outcomes with a timestamp and both classes, as required for a confusion matrix."""
    return drop_incomplete(outcome_records(outcomes), OUTCOME_COLUMNS)


def validate_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Decode messages and annotate each with its validation errors.

    ``reason`` is null for a valid message, else 'undecodable', 'missing_field' or 'not_numeric'.
    ``bad_fields`` lists the invalid fields in schema order.
    """
    missing = F.col("missing")
    not_numeric = F.col("not_numeric")
    reason = (
        F.when(F.size(missing) == len(schema), "undecodable")
        .when(F.size(missing) > 0, "missing_field")
        .when(F.size(not_numeric) > 0, "not_numeric")
    )
    invalid_names = F.array_intersect(
        F.lit(schema.names), F.concat(missing, not_numeric)
    )
    bad_fields = F.when(reason.isNotNull(), F.array_join(invalid_names, ","))
    error_cols = {"reason": reason, "bad_fields": bad_fields}
    return (
        _with_defects(messages, schema)
        .withColumns(error_cols)
        .drop("missing", "not_numeric")
    )


def count_defects(messages: DataFrame, schema: StructType, by: str) -> DataFrame:
    """Count messages with a missing or non-numeric value per sender and field.

    Messages are pre-aggregated by defect pattern, so that only the few distinct patterns are
    exploded to one row per field.
    """
    patterns = (
        _with_defects(messages, schema).groupBy(by, "missing", "not_numeric").count()
    )
    by_field = patterns.withColumn("field_name", F.explode(F.lit(schema.names)))
    defect_aggs = (
        F.expr(f"sum(if(array_contains({defect}, field_name), count, 0)) as {defect}")
        for defect in ("missing", "not_numeric")
    )
    counts = by_field.groupBy(by, "field_name").agg(
        F.sum("count").alias("messages"), *defect_aggs
    )
    return counts.withColumn(
        "defect_share", F.expr("(missing + not_numeric) / messages")
    )


def _with_defects(messages: DataFrame, schema: StructType) -> DataFrame:
    """Decode messages and add the names of their ``missing`` and ``not_numeric`` fields.

    Per-field checks run only on the few messages that fail the message-level check.
    """
    empty_array = F.array().cast("array<string>")
    is_null = F.array(*(F.isnull(quoted(name)) for name in schema.names))
    null_fields = F.filter(F.lit(schema.names), lambda _, i: is_null[i])
    missing = F.when(all_not_null(schema.names), empty_array).otherwise(null_fields)

    not_numeric = empty_array
    if features := [name for name in schema.names if name in FEATURES]:
        raw_values = array_of(features)
        non_numeric_fields = F.filter(
            F.lit(features),
            lambda _, i: raw_values[i].isNotNull() & ~is_numeric(raw_values[i]),
        )
        not_numeric = F.when(
            parse_numbers(raw_values).isNotNull(), empty_array
        ).otherwise(non_numeric_fields)
    with_missing = with_column_evaluated_once(
        decode(messages, schema), "missing", missing
    )
    return with_column_evaluated_once(with_missing, "not_numeric", not_numeric)


def _needs_cast(field: StructField) -> bool:
    """Check for a non-string scalar, parsed as text first as Spark's JSON casts are too lenient."""
    return isinstance(field.dataType, AtomicType) and field.dataType != StringType()


def _cast_from_text(field: StructField) -> Column:
    text = F.col(quoted(field.name))
    return (
        parse_time(text)
        if field.dataType == TimestampType()
        else text.try_cast(field.dataType)
    )
