"""Helpers for running NumPy code in Spark tasks, slicing Arrow batches to bound memory usage.

These helpers lower the Arrow batch size unless the session sets it explicitly. Results are not
affected; at Spark's default, one task holds hundreds of MB across the JVM and the Python worker.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import IO, Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbline.llm.arrays import slice_by_weight
from ebbline.sources.listings import Listing

T = TypeVar("T")
Columns = Sequence[np.ndarray | pa.Array | list]

BATCH_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3_800_000


def apply_arrow_udf(
    func: Callable[[pa.Array], Columns],
    input_col: Column,
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to ``input_col`` as an Arrow UDF and return a struct column with ``schema``.

    Input values must be non-null strings, binaries or lists. No other column leaves the JVM.
    """
    limit_arrow_batch_size(SparkSession.active())
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for batch_slice in slice_by_weight(estimate_row_sizes(values), batch_bytes):
                yield _to_record_batch(
                    func(values[batch_slice]), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so Catalyst doesn't re-evaluate it for a filter on one of its fields.
    return arrow_udf(process_batches, spark_schema).asNondeterministic()(input_col)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``mapInArrow`` with a function that yields lists of columns instead of record batches."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_batches, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to batches bounded by ``text`` size. It may return any number of rows."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for batch_slice in slice_by_weight(
                estimate_row_sizes(batch["text"]), BATCH_BYTES
            ):
                yield func(batch[batch_slice])

    return map_partitions(df, process_batches, schema)


def map_files(
    listing: Listing, func: Callable[[dict, IO[bytes]], Iterable[Columns]], schema: str
) -> DataFrame:
    """Call `Listing.parse` with a function that yields lists of columns instead of record batches."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def parse_file(entry: dict, file: IO[bytes]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema) for columns in func(entry, file)
        )

    return listing.parse(parse_file, spark_schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], T], source: Any
) -> Callable[[], T]:
    """Return a getter for use in tasks that lazily builds ``factory(source)`` once per Python worker.

    ``source`` is broadcast, so its size must not grow with the corpus.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_or_create


def estimate_row_sizes(values: pa.Array) -> np.ndarray:
    """Return each value's length in bytes or items, plus a fixed overhead so empty values count too."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).to_numpy() + _ROW_OVERHEAD_BYTES


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the maximum Arrow batch size unless the session already sets it."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
