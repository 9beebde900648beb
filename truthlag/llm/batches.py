"""Apply vectorized functions to document texts in small Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from truthlag.llm.documents import broadcast_if_small, document_key
from truthlag.llm.text import coalesce_text
from truthlag.session import settings, ship_package, materialize_as_parquet

_MAX_BATCH_ROWS = 512
_SMALL_BATCH_OPTIONS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def slices[Rows: (pa.RecordBatch, pa.Array)](batches: Iterable[Rows]) -> Iterator[Rows]:
    """Split batches so that the data derived from their texts fits in worker memory."""
    for batch in batches:
        for start in range(0, len(batch), _MAX_BATCH_ROWS):
            yield batch.slice(start, _MAX_BATCH_ROWS)


def map_texts(
    docs: DataFrame, func: Callable[..., Iterable[list]], schema: str, *extra_cols: str
) -> DataFrame:
    """Apply ``func`` to batches of texts, returning ``doc`` and the columns in ``schema``.

    ``func`` receives the texts as ASCII-lowercased UTF-8 bytes (empty for null), then the
    ``extra_cols``. It yields lists of columns; the first holds each output row's input index.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(
        document_key(), coalesce_text("text").cast("binary"), *extra_cols
    )
    output_schema = StructType([texts.schema["doc"], *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, raw_texts, *extras = batch.columns
            for indices, *columns in func(
                [text.lower() for text in raw_texts.to_pylist()], *extras
            ):
                yield pa.record_batch(
                    [keys.take(pa.array(indices)), *columns], arrow_schema
                )

    return texts.mapInArrow(map_batches, output_schema)


def materialize_mapped(df: DataFrame) -> DataFrame:
    """Materialize ``map_texts`` output, using small Arrow batches to limit off-heap memory."""
    with settings(df.sparkSession, _SMALL_BATCH_OPTIONS):
        return materialize_as_parquet(df)


def texts_with(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Inner-join documents to their ``wanted`` rows, collected into an array of the same name."""
    item = F.struct(*wanted.drop("doc").columns)
    grouped = materialize_as_parquet(
        wanted.groupBy("doc").agg(F.collect_list(item).alias("wanted"))
    )
    lookup = broadcast_if_small(grouped, F.size("wanted"))
    return docs.select(document_key(), "doc_id", "text").join(lookup, "doc")


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
