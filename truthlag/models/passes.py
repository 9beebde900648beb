"""Helpers for one pass of an iterative fit: sum a fixed-size vector per partition, then merge."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truthlag.session import ship_package


def sum_over_rows(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``batch_fn`` to each Arrow batch and sum the resulting arrays of the given shape.

    Partial sums are shuffled by element index, so the driver collects just one array regardless of
    the number of tasks.
    """
    ship_package(df.sparkSession)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        nonzero_indexes = np.flatnonzero(partial)
        yield pa.record_batch(
            {"place": nonzero_indexes, "value": partial[nonzero_indexes]}
        )

    partials = df.mapInArrow(sum_partition, "place bigint, value double")
    sums = partials.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(shape)
    result.flat[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return result


def feature_matrix(features: pa.Array) -> np.ndarray:
    """Convert a column of feature arrays to a matrix with one row per sample."""
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def class_indexes(labels: pa.Array, classes: Sequence[str]) -> np.ndarray:
    """Return each label's index in ``classes``, or -1 for unknown labels."""
    return pc.index_in(labels, pa.array(classes, labels.type)).fill_null(-1).to_numpy()


def log_softmax(scores: np.ndarray) -> np.ndarray:
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
