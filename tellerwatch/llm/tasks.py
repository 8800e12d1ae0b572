"""Run this package's numpy code inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tellerwatch.llm.arrays import iter_row_slices
from tellerwatch.sources.folders import create_scratch_folder

# To bound memory use, a task processes this many bytes of text at a time, or one longer text.
SLICE_BYTES = 2 << 20

# Spark's default batches are several times larger, and each is held in both the JVM and Python.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICES_PER_BATCH = 3

_LIBRARY_DIR = Path(__file__).parents[1]
_shipped_to = WeakSet()

# Per Python worker: maps the id of the current UDF to the helpers it has created.
_helper_cache: dict[str, dict] = {}

Helper = TypeVar("Helper")


def ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors once per context, so they do not need it installed."""
    context = spark.sparkContext
    if context in _shipped_to or not _LIBRARY_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _LIBRARY_DIR.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_LIBRARY_DIR.parent)), module.read_bytes()
            )
    zip_path = create_scratch_folder(spark) / f"{_LIBRARY_DIR.name}-tasks.zip"
    zip_path.write_bytes(buffer.getvalue())
    context.addPyFile(zip_path.uri)
    _shipped_to.add(context)


def as_text(column: Column | str) -> Column:
    """Cast the column to valid UTF-8 text, replacing nulls with empty strings."""
    column = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def apply_in_slices(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply an Arrow array function to a non-null text or binary column, one slice at a time.

    If the session has no Arrow batch byte limit configured, this sets it to a few slices.
    """
    ship_library(spark)
    if not spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None):
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _SLICES_PER_BATCH * SLICE_BYTES)

    udf_id = uuid.uuid4().hex

    def apply(batch: pa.Array) -> pa.Array:
        _switch_helper_cache(udf_id)
        return pa.concat_arrays(
            [func(batch[rows]) for rows in iter_row_slices(batch, slice_bytes)]
        )

    return F.arrow_udf(apply, schema)(column)


def get_or_create_helper(factory: Callable[..., Helper], *args: object) -> Helper:
    """Return a helper that stays cached until the worker switches to another sliced UDF.

    Call this only from a function passed to `apply_in_slices`.
    """
    (helpers,) = _helper_cache.values()
    if factory not in helpers:
        helpers[factory] = factory(*args)
    return helpers[factory]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _switch_helper_cache(udf_id: str) -> None:
    """Free other UDFs' helpers and unused Arrow memory, which reused workers would retain."""
    if udf_id not in _helper_cache:
        _helper_cache.clear()
        _helper_cache[udf_id] = {}
    pa.default_memory_pool().release_unused()
