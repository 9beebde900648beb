"""Builders for small test inputs. Timestamps are naive and interpreted as UTC."""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from truthlag import schemas
from truthlag.config import Sink
from truthlag.models.linear import LinearModel
from truthlag.schemas import FEATURES

SAMPLE_FEATURE_VALUES = (
    13.2,
    1.78,
    2.14,
    11.2,
    100.0,
    2.65,
    2.76,
    0.26,
    1.28,
    4.38,
    1.05,
    3.4,
    1050.0,
)

# Predicts "1" when Alcohol <= 13 and "2" otherwise.
ALCOHOL_MODEL = LinearModel(
    ("1", "2"), np.array([13.0, 0.0]), np.eye(2, len(FEATURES), -1)
)


def timestamp_at(seconds: float) -> datetime:
    return datetime(2025, 6, 1) + timedelta(seconds=seconds)


def sample(id: Any, event_time: Any, **features: Any) -> str:
    defaults = dict(zip(FEATURES, map(str, SAMPLE_FEATURE_VALUES)))
    return json.dumps(
        {"id": id, **defaults, **features, "time_stamp": event_time}, default=str
    )


def label_payload(id: Any, true_label: Any, event_time: Any) -> str:
    return json.dumps(
        {"id": id, "true_label": true_label, "time_stamp": event_time}, default=str
    )


def heartbeat_payload(event_time: datetime, field: str = "time_stamp") -> str:
    return json.dumps({"heartbeat": True, field: event_time}, default=str)


def matrix_payload(start: datetime | None, counts: Any) -> str:
    end = start and start + timedelta(minutes=1)
    message = {"window_start": start, "window_end": end, "confusion_matrix": counts}
    return json.dumps(message, default=str)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_messages_df(spark: SparkSession, payloads: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of messages numbered from 0, with arrival times one second apart."""
    rows = (
        (index, 1, timestamp_at(index), payload)
        for index, payload in enumerate(payloads)
    )
    return make_df(spark, schemas.MESSAGES_DDL, rows)


def cells(
    spark: SparkSession, matrices: Mapping[str, Mapping[str, Mapping]]
) -> DataFrame:
    """Flatten {name: {actual: {predicted: n}}} confusion matrices into one row per cell."""
    rows = (
        (name, actual, predicted, n)
        for name, counts in matrices.items()
        for actual, row in counts.items()
        for predicted, n in row.items()
    )
    return make_df(
        spark, "name string, actual string, predicted string, n bigint", rows
    )


class FileTopic:
    """A topic backed by a directory of text files with one JSON message per line."""

    def __init__(self, folder: Path) -> None:
        folder.mkdir(exist_ok=True)
        self._folder = folder
        self.sink = Sink("text", {"path": str(folder)})
        self.source = self.sink.as_source()

    def send(self, *payloads: str) -> None:
        temp_file = self._folder / ".unfinished"
        temp_file.write_text("\n".join(payloads))
        temp_file.rename(self._folder / f"{uuid.uuid4().hex}.txt")

    def read(self) -> list[dict]:
        files = (
            file for file in self._folder.rglob("*.txt") if "_staging" not in file.parts
        )
        lines = (line for file in files for line in file.read_text().splitlines())
        return [json.loads(line) for line in sorted(lines)]
