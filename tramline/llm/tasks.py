"""Helpers for applying Python functions to a column with bounded memory."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tramline.session import register_pickle_by_value

register_pickle_by_value(__name__)

ValueFunction = Callable[[Any], tuple]

# Arrow batches are converted to Python objects in slices of about this size.
_SLICE_BYTES = 2 << 20


def map_column(
    df: DataFrame, column: str, schema: str, mapper_factory: Callable[[], ValueFunction]
) -> DataFrame:
    """Map a Python function over ``column``, replacing it with the columns of ``schema``.

    Each task calls ``mapper_factory`` once, then applies the returned function to each value in order. Arrays
    are passed and returned as NumPy arrays.
    """
    added_schema = StructType.fromDDL(schema)
    output_schema = StructType(
        [field for field in df.schema if field.name != column] + added_schema.fields
    )
    types = [to_arrow_type(field.dataType) for field in added_schema]
    names = output_schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = mapper_factory()
        for batch in slice_batches(batches):
            outputs = zip(*map(mapper, batch[column].to_numpy(zero_copy_only=False)))
            yield pa.record_batch(
                [*batch.drop_columns(column).columns, *map(pa.array, outputs, types)],
                names=names,
            )

    return df.mapInArrow(map_batches, output_schema)


def slice_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * target_bytes // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def broadcast_with_worker_cache(
    spark: SparkSession, build: Callable[[Any], Any], model: Any
) -> Callable[[], Any]:
    """Broadcast a fixed-size model and return a getter for ``build(model)``, built once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"model": model})

    def get_or_build() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["model"])
        return cache["built"]

    return get_or_build
