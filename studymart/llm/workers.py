"""Helpers for running NumPy kernels on text columns in Spark's Python workers with bounded memory."""

from __future__ import annotations

import ctypes
import gc
import io
import platform
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from studymart.llm.texts import TextBatch, sizes_to_bounds, is_run_start
from studymart.sources import files
from studymart.sources.scratch import new_scratch_path

# Small enough for a kernel's temporary arrays to stay in the CPU cache.
SLICE_BYTES = 1 << 18
_BYTES_PER_ROW = 256
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def _enable_memory_reuse() -> None:
    """Configure glibc malloc to reuse up to 128 MB of freed memory instead of returning it to the OS.

    Otherwise every slice incurs new page faults for its temporary arrays, which takes as long as
    the computation itself.
    """
    if platform.libc_ver()[0] == "glibc":
        mallopt = ctypes.CDLL(None).mallopt
        trim_threshold = -1
        mmap_threshold = -3
        mallopt(trim_threshold, 128 << 20)
        mallopt(mmap_threshold, 32 << 20)
        pa.set_memory_pool(pa.system_memory_pool())


if TaskContext.get() is not None:
    _enable_memory_reuse()
    # Workers run garbage collection after every task; freezing avoids rescanning imported modules.
    gc.freeze()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the workers and cap the Arrow batch size unless it is already set."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    package = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    zip_path = f"{new_scratch_path(spark, package.name)}.zip"
    files.write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))
    _prepared_contexts.add(spark.sparkContext)


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("binary"), lit(b""))


def iter_slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices, each under ``limit`` bytes excluding its last row."""
    starts = np.flatnonzero(
        is_run_start(sizes_to_bounds(sizes + _BYTES_PER_ROW)[:-1] // limit)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def iter_text_slices(
    values: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[slice, TextBatch]]:
    """Split a binary array into small batches of whole texts, yielding each with its row slice."""
    for row_slice in iter_slices(pc.binary_length(values).to_numpy(), limit):
        yield row_slice, TextBatch.of(values[row_slice].to_pylist())


def apply_to_texts(
    spark: SparkSession,
    kernel: Callable[[TextBatch], pa.Array],
    return_type: str,
    text: Column | str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF that returns one value of ``return_type`` per text."""
    prepare_workers(spark)

    def apply_kernel(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts) for _, texts in iter_text_slices(values, slice_bytes)]
        )

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()(
        to_utf8_bytes(text)
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def pack_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a struct of all columns but ``text``, to avoid name collisions."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def unpack_columns(
    df: DataFrame, names: Sequence[str], **overrides: Column
) -> DataFrame:
    """Restore the columns ``names`` packed by ``pack_columns``, applying any ``overrides``."""
    overrides = {"text": col("text")} | overrides
    return df.select(
        *(overrides.get(name, col("others")[name]).alias(name) for name in names)
    )


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any of the same name."""
    name = unique_column_name(df, "fields")
    packed = df.withColumn(name, struct)
    fields = packed.schema[name].dataType.names
    return packed.withColumns({field: col(name)[field] for field in fields}).drop(name)
