"""Helpers for running Python functions on executors over size-bounded Arrow batches."""

import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Python objects use far more memory than Arrow data, so batches are converted in slices.
SLICE_BYTES = 1 << 20


def _iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split texts or lists into slices of about ``SLICE_BYTES``, plus at most one large value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy()
    cut_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
    )
    bounds = [0, *cut_points.tolist(), len(values)]
    return (
        slice(start, end) for start, end in itertools.pairwise(bounds) if start < end
    )


def map_arrays(
    func: Callable[..., pa.Array | Sequence], return_type: str, *args: Column
) -> Column:
    """Apply ``func`` to ``args`` as an Arrow UDF and return a column of type ``return_type``.

    Batches are sliced by the size of the first column, so pass the largest one first. The UDF is
    marked nondeterministic only to stop Spark from re-evaluating it for a filter on its result.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in _iter_slices(columns[0]):
                result = func(*(values[row_slice] for values in columns))
                is_arrow = isinstance(result, pa.Array)
                yield (
                    result.cast(arrow_type)
                    if is_arrow
                    else pa.array(result, arrow_type)
                )

    args_struct = F.struct(*(arg.alias(f"_{i}") for i, arg in enumerate(args)))
    return F.arrow_udf(apply_in_slices, spark_type).asNondeterministic()(args_struct)


def map_texts(
    func: Callable[..., object], return_type: str, text: Column, *args: Column
) -> Column:
    """Like :func:`map_arrays`, but call ``func`` per row on the text's UTF-8 bytes and ``args``."""

    def apply_per_row(*columns: pa.Array) -> list:
        return list(map(func, *(values.to_pylist() for values in columns)))

    return map_arrays(apply_per_row, return_type, text.cast("binary"), *args)


def batches_to_rows(
    batches: Iterable[pa.RecordBatch], largest_col: str
) -> Iterator[tuple]:
    """Yield rows as tuples, converting each batch in slices sized by ``largest_col``."""
    for batch in batches:
        for row_slice in _iter_slices(batch[largest_col]):
            yield from zip(*(values[row_slice].to_pylist() for values in batch.columns))


def to_arrow_schema(columns: str) -> pa.Schema:
    """Convert a Spark DDL schema to Arrow. Driver-only, since it requires a SparkSession."""
    return pa.schema(list(to_arrow_type(DataType.fromDDL(columns))))


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches of about ``SLICE_BYTES``."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += sum(
            len(value) if isinstance(value, (bytes, str, list)) else 8 for value in row
        )
        if size >= SLICE_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, even if its class can't be imported."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each worker loads it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
