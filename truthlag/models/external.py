"""Adapters for black-box classifiers loaded from a file or served over HTTP."""

import json
import pickle
import time
import urllib.request
from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import Any
from urllib.error import HTTPError

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from truthlag.models.passes import feature_matrix
from truthlag.schemas import FEATURES
from truthlag.session import ship_package, work_folder
from truthlag.sources.files import SharedPath

Transport = Callable[[str, bytes, float], bytes]

_TRANSIENT_STATUSES = frozenset({408, 429, 500, 502, 503, 504})


class FileModel:
    """A pickled model with a ``predict`` method that takes a pandas DataFrame of features.

    Unpickling runs code, so the file must be trusted. It is first copied to the shared folder
    under a unique name, so that executors added later load the same version.
    """

    def __init__(
        self, spark: SparkSession, path: str, features: Sequence[str] = FEATURES
    ) -> None:
        ship_package(spark)
        snapshot = SharedPath(spark, work_folder(spark, "model"))
        SharedPath(spark, path).copy(snapshot)
        spark.sparkContext.addFile(snapshot.uri)
        self._name = snapshot.uri.rpartition("/")[2]
        self._features = list(features)

    def prediction(self) -> Column:
        return _build_prediction_column(self._classify)

    def _classify(self, features: np.ndarray) -> ArrayLike:
        return _unpickle(self._name).predict(
            pd.DataFrame(features, columns=self._features)
        )


def http_post(url: str, body: bytes, timeout: float) -> bytes:
    request = urllib.request.Request(url, body, {"Content-Type": "application/json"})
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.read()


class ServiceModel:
    """An HTTP client for a model too large to ship to executors. Each task sends its own rows.

    Requests are ``{"dataframe_split": {"columns": [...], "data": [[...], ...]}}`` and responses
    are ``{"predictions": [...]}``. Transient failures are retried with exponential backoff; any
    other failure fails the task, so that no sample is left unscored.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        rows_per_request: int = 2000,
        attempts: int = 4,
        timeout: float = 30.0,
        first_pause: float = 0.5,
        transport: Transport = http_post,
        features: Sequence[str] = FEATURES,
    ) -> None:
        if rows_per_request < 1 or attempts < 1:
            raise ValueError("rows_per_request and attempts must be positive")
        ship_package(spark)
        self._url = url
        self._transport = transport
        self._timeout = timeout
        self._rows_per_request = rows_per_request
        self._features = list(features)
        self._pauses = [first_pause * 2**retry for retry in range(attempts - 1)]

    def prediction(self) -> Column:
        return _build_prediction_column(self._classify)

    def _classify(self, features: np.ndarray) -> list:
        predictions = []
        for start in range(0, len(features), self._rows_per_request):
            rows = features[start : start + self._rows_per_request].tolist()
            payload = json.dumps(
                {"dataframe_split": {"columns": self._features, "data": rows}}
            )
            labels = json.loads(self._send(payload.encode()))["predictions"]
            if len(labels) != len(rows):
                raise ValueError(
                    f"the service gave {len(labels)} classes for {len(rows)} rows"
                )
            predictions += labels
        return predictions

    def _send(self, body: bytes) -> bytes:
        for delay in self._pauses:
            try:
                return self._transport(self._url, body, self._timeout)
            except OSError as error:
                if (
                    isinstance(error, HTTPError)
                    and error.code not in _TRANSIENT_STATUSES
                ):
                    raise
                time.sleep(delay)
        return self._transport(self._url, body, self._timeout)


def write_model_file(spark: SparkSession, predictor: Any, path: str) -> None:
    """Pickle a predictor to a new file that ``FileModel`` can load."""
    SharedPath(spark, path).write_bytes(cloudpickle.dumps(predictor))


def _build_prediction_column(classify: Callable[[np.ndarray], ArrayLike]) -> Column:
    @F.arrow_udf("string")
    def predict_classes(features: pa.Array) -> pa.Array:
        return _to_class_labels(classify(feature_matrix(features)))

    # Mark the UDF non-deterministic so that the optimizer never evaluates it twice for a row.
    return predict_classes.asNondeterministic()("features")


def _to_class_labels(predictions: ArrayLike) -> pa.Array:
    """Convert predictions to string class labels.

    Floats are truncated toward zero, consistent with raw predictions in outcomes.
    """
    labels = pa.array(predictions, from_pandas=True)
    if pa.types.is_floating(labels.type):
        in_range = pc.less(pc.abs(labels), float(2**31))
        labels = pc.if_else(in_range, pc.trunc(labels), None).cast(pa.int64())
    string_labels = labels.cast(pa.string())
    return (
        pc.ascii_capitalize(string_labels)
        if pa.types.is_boolean(labels.type)
        else string_labels
    )


@lru_cache(maxsize=2)
def _unpickle(name: str) -> Any:
    """Load a model once per Python worker. Also supports joblib files if joblib is installed."""
    try:
        from joblib import load
    except ImportError:
        load = pickle.load
    with open(SparkFiles.get(name), "rb") as file:
        return load(file)
