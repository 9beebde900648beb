"""Parse numbered lines of labelled CSV files with differing headers into rows and messages.

Spark's CSV reader applies one header to all files. Here each file is parsed with its own header,
so files with different column orders or extra columns can be read together.
"""

import re
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truthlag.config import Faults
from truthlag.functions.counting import total
from truthlag.functions.parsing import parse_numbers
from truthlag.operators.faults import inject_nulls, add_clock_skew
from truthlag.operators.records import with_column_evaluated_once, drop_incomplete
from truthlag.schemas import FEATURES
from truthlag.session import materialize

LINE_KEYS = ("file_id", "line_no")

# Broadcast the headers if their total size is within this limit. Otherwise, join each file to its
# header in fixed-size chunks of lines, so that a huge file does not become a hot key.
_BROADCAST_HEADER_BYTES = 16 * 1024 * 1024
_LINES_PER_CHUNK = 10_000


def file_headers(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Return the ``header`` line and its field ``names`` for each ``file_id``."""
    first_lines = lines.filter("line_no = 1")
    return first_lines.select(
        "file_id",
        _trim_line().alias("header"),
        _split(_trim_line(), separator).alias("names"),
    )


def parse_dataset_rows(
    lines: DataFrame,
    separator: str = ",",
    target: str = "target",
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Parse each data line into ``id``, ``features`` and ``target``, as unvalidated strings."""
    selected_fields = F.lit(["id", target, *features])
    field_indexes = F.transform(selected_fields, _last_field_index)
    headers = file_headers(lines, separator).select(
        "file_id", "header", field_indexes.alias("places")
    )
    field_exprs = [
        f"nullif(get(values, places[{i}]), '')" for i in range(2 + len(features))
    ]
    return _data_lines(lines, headers, separator).selectExpr(
        *LINE_KEYS,
        "folder",
        f"{field_exprs[0]} as id",
        f"array({', '.join(field_exprs[2:])}) as features",
        f"{field_exprs[1]} as target",
    )


def with_numeric_features(df: DataFrame) -> DataFrame:
    """Parse the features as doubles and drop rows with a missing or non-numeric feature."""
    parsed = with_column_evaluated_once(
        df, "features", parse_numbers(F.col("features"))
    )
    return drop_incomplete(parsed, ["features"])


def usable_rows(lines: DataFrame, folder: str, separator: str = ",") -> DataFrame:
    """Return the rows in ``folder`` that have numeric features and a target."""
    rows = parse_dataset_rows(lines, separator).filter(F.col("folder") == folder)
    return drop_incomplete(with_numeric_features(rows), ["target"])


def split_into_messages(
    lines: DataFrame,
    separator: str = ",",
    target: str = "target",
    faults: Faults = Faults(),
    now: datetime | None = None,
    label_now: bool = False,
) -> DataFrame:
    """Build a ``sample_payload`` and a ``label_payload`` for each data line of a labelled file.

    Both carry the line's id and timestamp, defaulting to a generated id and ``now``. The defaults
    are fixed before the job runs, so that retried tasks and both sinks see the same values.
    ``faults`` injects null fields and adds independent clock skew to ``now`` for each message. With
    ``label_now``, labels use ``now`` even if the line has a timestamp.
    """
    names = F.col("names")
    reserved_fields = ("id", "time_stamp", target)
    field_indexes = F.array_distinct(F.transform(names, _last_field_index))
    headers = (
        file_headers(lines, separator)
        .filter(F.array_contains(names, target))
        .withColumn(
            "places", F.transform(F.lit(list(reserved_fields)), _last_field_index)
        )
        .withColumn(
            "others",
            F.filter(field_indexes, lambda i: ~names[i].isin(*reserved_fields)),
        )
    )

    def get_field(index: Column) -> Column:
        return F.nullif(F.get("values", index), F.lit(""))

    source_id, source_time, true_label = (
        get_field(F.get("places", i)) for i in range(len(reserved_fields))
    )
    sample_id = F.coalesce(
        source_id, F.concat_ws("-", F.lit(uuid.uuid4().hex), *LINE_KEYS)
    )
    label_time = F.lit(None) if label_now else source_time
    run_time = F.lit(now or datetime.now(UTC))

    def build_payload(topic: str, content: Column, event_time: Column) -> Column:
        skewed_time = add_clock_skew(
            run_time, [F.lit(topic), *LINE_KEYS], faults.skew_seconds, faults.seed
        )
        timestamp = F.coalesce(
            event_time, F.date_format(skewed_time, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
        )
        key_fields = F.create_map(
            F.lit("id"), sample_id, F.lit("time_stamp"), timestamp
        )
        return F.to_json(F.map_concat(key_fields, content)).alias(f"{topic}_payload")

    feature_map = F.map_from_entries(
        F.transform("others", lambda i: F.struct(names[i], get_field(i)))
    )
    rows = _data_lines(lines, headers, separator)
    return inject_nulls(rows, ["values"], LINE_KEYS, faults.loss, faults.seed).select(
        *LINE_KEYS,
        "folder",
        source_id.alias("own_id"),
        true_label.alias("true_label"),
        build_payload("sample", feature_map, source_time),
        build_payload(
            "label", F.create_map(F.lit("true_label"), true_label), label_time
        ),
    )


def _data_lines(lines: DataFrame, headers: DataFrame, separator: str) -> DataFrame:
    """Join lines to their header, drop blank and header lines, and split them into ``values``."""
    body_lines = lines.filter("line_no > 1").withColumn("text", _trim_line())
    headers = materialize(headers)
    if (
        headers.select(total(F.octet_length("header") + 100)).first()[0]
        <= _BROADCAST_HEADER_BYTES
    ):
        joined = body_lines.join(F.broadcast(headers), "file_id")
    else:
        body_lines = body_lines.withColumn(
            "piece", F.expr(f"line_no div {_LINES_PER_CHUNK}")
        )
        chunk_headers = (
            body_lines.select("file_id", "piece").distinct().join(headers, "file_id")
        )
        joined = body_lines.join(chunk_headers, ["file_id", "piece"])
    data = joined.filter("text != '' and text != header")
    return with_column_evaluated_once(data, "values", _split(F.col("text"), separator))


def _trim_line() -> Column:
    return F.btrim("line_text", F.lit(" \t\r"))


def _split(text: Column, separator: str) -> Column:
    if not separator:
        raise ValueError("the separator must not be empty")
    return F.split(text, re.escape(separator), -1)


def _last_field_index(field: Column) -> Column:
    """Return the zero-based index of the field's last occurrence in ``names``, null if absent."""
    from_end = F.nullifzero(F.array_position(F.reverse("names"), field))
    return (F.size("names") - from_end).cast("int")
