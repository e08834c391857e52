"""Shared utilities for operators that run NumPy inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import wraps
from pathlib import Path
from threading import Lock
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import tonearm
from tonearm.storage.files import Files, join
from tonearm.storage.scratch import scratch_folder

Kept = TypeVar("Kept")

BATCH_SIZE = 2 << 20
# A block's intermediate arrays can use up to 50 times the memory of its text.
BLOCK_SIZE = 1 << 19
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipped_contexts_lock = Lock()
_worker_cache: dict[tuple[Callable, str], object] = {}


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the session's Python workers and limit Arrow batches to a few blocks.

    Default batches hold tens of megabytes of text, copied several times off-heap. The setting is
    not restored because plans run lazily, after the operator returns. A user-set value is kept.
    """
    if not spark.conf.get(BATCH_BYTES_SETTING, None):
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_SIZE))
    _ship_library(spark)


def kept_between_tasks(build: Callable[[str], Kept]) -> Callable[[str], Kept]:
    """Cache the result of `build` on the worker across tasks, until another workload evicts it."""

    @wraps(build)
    def get_or_build(definition: str) -> Kept:
        if (build, definition) not in _worker_cache:
            _worker_cache.clear()
            _worker_cache[build, definition] = build(definition)
        return _worker_cache[build, definition]

    return get_or_build


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it needs no installation."""
    package_dir = Path(tonearm.__file__).parent
    with _shipped_contexts_lock:
        # If the library runs from an archive, it was already submitted with the application.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = join(scratch_folder(spark, "code"), f"{package_dir.name}-code.zip")
        Files(spark).publish_bytes(path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(Files(spark).qualified(path))
        _shipped_contexts.add(spark.sparkContext)


def even_slices(sizes: np.ndarray, target_size: int = BATCH_SIZE) -> Iterator[slice]:
    """Return contiguous slices whose item sizes sum to roughly `target_size`."""
    block_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    boundaries = [*np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist(), len(sizes)]
    return map(slice, boundaries, boundaries[1:])


def block_slices(texts: pa.Array, block_size: int = BLOCK_SIZE) -> Iterator[slice]:
    """Group whole texts into slices of roughly `block_size` bytes to bound task memory usage."""
    return even_slices(pc.binary_length(texts).to_numpy(), block_size)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    uses_kept: bool = False,
) -> DataFrame:
    """Apply `func` to each block of rows in `df`, which must have a non-null `text` column.

    Workers are reused across stages, so each task releases unused memory and clears the worker
    cache unless `uses_kept` is set.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Unlike Arrow's default allocator, the system allocator shares freed memory with NumPy.
        pa.set_memory_pool(pa.system_memory_pool())
        if not uses_kept:
            _worker_cache.clear()
        for batch in batches:
            yield from (func(batch[block]) for block in block_slices(batch["text"]))
        pa.system_memory_pool().release_unused()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over `data`, split at `offsets` (in elements, not bytes)."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
