"""Run Python functions over text in Spark tasks, with memory use independent of partition size."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Generic, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from crosstab_metrics.llm.arrays import bounded_slices

T = TypeVar("T")

# Maximum bytes of text that a task converts to arrays at a time.
SLICE_BYTES = 4 * 1024 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"


class BroadcastModel(Generic[T]):
    """A model of bounded size that is broadcast once and cached by Python workers across tasks."""

    def __init__(self, spark: SparkSession, value: T):
        self._box = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get(self) -> T:
        cache = self._box.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["pickled"])
        return cache["value"]


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only the columns an operator reads, avoiding name collisions with the ones it adds."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text(), *extra_cols
    )


def map_texts(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``df.mapInArrow(func, schema)`` with the input split by ``iter_text_batches``."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(lambda batches: func(iter_text_batches(batches)), schema)


def iter_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into non-empty batches of up to about ``SLICE_BYTES`` of ``text`` each."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _slice_by_bytes(batch["text"])
    )


def batch_by_size(
    items: Iterable[T], get_size: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Batch consecutive ``items``, yielding each batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += get_size(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def with_text_columns(
    documents: DataFrame, schema: str, func: Callable[[pa.Array], Sequence[Sequence]]
) -> DataFrame:
    """Add the columns in ``schema`` without a shuffle, replacing any with the same names.

    ``func`` receives a slice of the texts and returns the values for each new column. The other
    columns never leave the JVM.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(struct_type))

    def process_slice(texts: pa.Array) -> pa.StructArray:
        columns = zip(func(texts), arrow_fields, strict=True)
        arrays = [pa.array(values, field.type) for values, field in columns]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @F.arrow_udf(struct_type)
    def text_columns(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_slice(texts[row_slice]) for row_slice in _slice_by_bytes(texts)]
        )

    _limit_arrow_batch_size(documents.sparkSession)
    temp_col = f"_{uuid.uuid4().hex}"
    result_df = documents.withColumn(temp_col, text_columns(sanitized_text()))
    return result_df.withColumns(
        {name: F.col(temp_col)[name] for name in struct_type.names}
    ).drop(temp_col)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size, unless a limit is already configured.

    By default, Spark sends up to 64 MB of text per batch and holds several copies of it off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
