"""Apply vectorized functions to a text column, slicing Arrow batches to bound task memory."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

# A task holds several copies of a batch outside the JVM heap, and Spark's default limit is 64 MB.
# These operators lower it for the session, unless it has been set explicitly.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

Columns = dict[str, np.ndarray | pa.Array | list]
BatchFunction = Callable[[pa.Array], Columns]


def text_or_empty(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by the empty string."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"working_{uuid.uuid4().hex}"


def slice_bounds(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about `limit` text bytes or list items each. Rows are never split."""
    size_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = size_fn(values).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def _release_memory() -> None:
    """Release memory freed by Arrow and NumPy, which reused workers would otherwise retain."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_slices(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    ddl: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Run `mapInArrow` over batches that hold at most about `limit` bytes of `text`."""
    _limit_arrow_batch_size(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from transform(
            batch[bounds]
            for batch in batches
            for bounds in slice_bounds(batch["text"], limit)
        )
        _release_memory()

    return df.mapInArrow(process_partition, ddl)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def from_slices(
    make_batch_fn: Callable[[], BatchFunction],
    ddl: str,
    source: Column,
    limit: int = SLICE_BYTES,
) -> Column:
    """Compute a struct column from `source` slice by slice, with one struct per input row.

    Each task calls `make_batch_fn` once to create its batch function. Only `source` is sent to
    Python. The UDF is marked nondeterministic solely to stop Spark inlining it into a later filter.
    """
    _limit_arrow_batch_size(SparkSession.active())
    schema = arrow_schema(ddl)

    @F.arrow_udf(StructType.fromDDL(ddl))
    def compute_struct(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for values in batches:
            for bounds in slice_bounds(values, limit):
                yield pa.record_batch(
                    batch_fn(values[bounds]), schema=schema
                ).to_struct_array()
        _release_memory()

    return compute_struct.asNondeterministic()(source)


def map_text_slices(
    batch_fn: BatchFunction, ddl: str, column: str = "text", limit: int = SLICE_BYTES
) -> Column:
    """Apply a stateless batch function to a text column using `from_slices`."""
    return from_slices(lambda: batch_fn, ddl, text_or_empty(column), limit)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add every field of a struct as a top-level column."""
    temp_column = temp_column_name()
    packed = df.withColumn(temp_column, struct)
    fields = packed.schema[temp_column].dataType.names
    return packed.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def sample_by_hash(df: DataFrame, limit: int, *key_columns: str) -> DataFrame:
    """Sample at most `limit` rows in hash order, independent of partitioning and input order."""
    return df.orderBy(F.xxhash64(*(key_columns or df.columns))).limit(limit)
