"""Helpers for running this package's functions on Arrow batches in the executors."""

from __future__ import annotations

import functools
import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import orderloom
from orderloom.sources.files import create_scratch_folder

# Intermediate arrays take about 20 times the sub-batch size and should fit in the CPU cache.
SUB_BATCH_BYTES = 1 << 20

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, so it need not be installed there."""
    context = spark.sparkContext
    package_dir = Path(orderloom.__file__).parent
    if context in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = create_scratch_folder(spark, package_dir.name)
    zip_path = folder / f"{folder.name}.zip"
    zip_path.write_bytes(zip_buffer.getvalue())
    context.addPyFile(zip_path.qualified())
    _shipped_contexts.add(context)


@functools.lru_cache(maxsize=1)
def kept_in_worker[T](factory: Callable[..., T], *args: Any) -> T:
    """Return ``factory(*args)``, caching the most recent result in the worker across tasks."""
    return factory(*args)


def iter_sub_batches(
    texts: pa.Array, target_bytes: int = SUB_BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts of about ``target_bytes``, to bound memory for any batch size."""
    batch_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // target_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to non-null texts, one sub-batch at a time."""
    ship_package(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[sub_batch]) for sub_batch in iter_sub_batches(texts)]
        )

    return arrow_udf(process_batch, return_type)
