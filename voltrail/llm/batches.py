"""Apply NumPy functions to a text column in batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from voltrail.sources.shipping import ship_package

# Small enough that the arrays derived from one slice fit in the CPU cache.
SLICE_BYTES = 2**20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 64

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Just under four slices. Each task holds several off-heap copies of a batch, in the JVM and in its Python worker.
_BATCH_BYTES = 4_000_000

DocumentSlice = tuple[pa.Array, list[bytes]]


def apply_to_texts(
    spark: SparkSession,
    func: Callable[[list[bytes]], pa.Array | Sequence],
    result_type: str,
    column: str = "text",
) -> Column:
    """Apply `func` as an Arrow UDF. It takes a batch of complete UTF-8 texts and returns one `result_type` per text."""
    _configure_session(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(func(texts[rows].to_pylist()), arrow_type)
                for rows in _slices(texts)
            ]
        )

    return F.arrow_udf(apply, spark_type)(_cast_to_binary(column))


def map_documents(
    docs: DataFrame,
    func: Callable[[Iterator[DocumentSlice]], Iterable[pa.RecordBatch]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each partition to rows of `schema` with `func`, which receives slices of document ids and texts."""
    _configure_session(docs.sparkSession)

    def iter_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[DocumentSlice]:
        for ids, texts in (batch.columns for batch in batches):
            for rows in _slices(texts, slice_bytes):
                yield ids[rows], texts[rows].to_pylist()

    projected_df = docs.select(
        F.col("doc_id").cast("bigint"), _cast_to_binary("text").alias("text")
    )
    return projected_df.mapInArrow(lambda batches: func(iter_slices(batches)), schema)


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose n-th list is `values[bounds[n]:bounds[n + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def _configure_session(spark: SparkSession) -> None:
    """Ship the package to the workers and set a small Arrow batch size unless one is already configured."""
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, _BATCH_BYTES)


def _cast_to_binary(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def _slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES)
    split_indices = np.flatnonzero(np.diff(cumulative_bytes // slice_bytes)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_indices.tolist(), len(texts)])
    ]
