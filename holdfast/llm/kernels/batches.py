"""Utilities for running Python functions over Arrow batches with bounded memory."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

PACKED_SHARD_SCHEMA = "shard bigint, types string, columns array<binary>"

# Entry n is the bitmask for the lowest n bytes, for n from 0 to 8.
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Per-word or per-posting processing needs dozens of times a slice's size in memory, so it uses smaller slices.
SMALL_SLICE_BYTES = 2**19

_SLICE_BYTES = 5 * 2**20


class WorkerSingleton:
    """An object built lazily once per Python worker and reused, along with its caches, across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._slot = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps((factory, arguments))}
        )

    def get(self) -> Any:
        state = self._slot.value
        if "built" not in state:
            factory, arguments = pickle.loads(state["recipe"])
            state["built"] = factory(*arguments)
        return state["built"]

    def method(self, name: str) -> Callable[..., Any]:
        return lambda *arguments: getattr(self.get(), name)(*arguments)


def slice_by_bytes(rows: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of a batch, each at most ``max_bytes`` in size unless it is a single row."""
    if len(rows) <= 1 or rows.nbytes <= max_bytes:
        yield rows
    else:
        yield from slice_by_bytes(rows[: len(rows) // 2], max_bytes)
        yield from slice_by_bytes(rows[len(rows) // 2 :], max_bytes)


def per_slice(
    function: Callable[..., Any],
    returns: str,
    *arguments: Column,
    large_results: bool = False,
) -> Column:
    """Apply ``function`` to Arrow arrays of the argument columns as a UDF, a few megabytes at a time.

    With ``large_results``, results are streamed back slice by slice, at the cost of a dedicated worker.
    """

    def apply_streaming(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            function(*chunk.flatten())
            for batch in batches
            for chunk in slice_by_bytes(batch)
        )

    def apply_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(apply_streaming(iter([batch]))))

    args_struct = struct(
        *[argument.alias(f"argument_{i}") for i, argument in enumerate(arguments)]
    )
    return arrow_udf(
        apply_streaming if large_results else apply_batch, DataType.fromDDL(returns)
    )(args_struct)


def per_row(
    function: Callable[..., Any],
    returns: str,
    *arguments: Column,
    large_results: bool = False,
) -> Column:
    """Like ``per_slice``, but call ``function`` once per row. Array values are passed as NumPy arrays."""
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(
                    function,
                    *[column.to_numpy(zero_copy_only=False) for column in columns],
                )
            ),
            arrow_type,
        )

    return per_slice(apply, returns, *arguments, large_results=large_results)


def pack_by_shard(shards: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one ``PACKED_SHARD_SCHEMA`` row per shard, which shuffles far faster than a row per entry."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    sorted_shards = shards[order].astype(np.int64)
    starts = np.flatnonzero(np.diff(sorted_shards, prepend=-1))
    by_column = pa.concat_arrays(
        [
            to_binary_array(values[order], np.append(starts, len(order)))
            for values in columns
        ]
    )
    by_shard = by_column.take(
        np.arange(len(by_column)).reshape(len(columns), len(starts)).T.ravel()
    )
    packed = pa.ListArray.from_arrays(
        np.arange(len(starts) + 1, dtype=np.int32) * len(columns), by_shard
    )
    dtypes = pa.repeat(" ".join(values.dtype.str for values in columns), len(starts))
    return pa.record_batch(
        {"shard": sorted_shards[starts], "types": dtypes, "columns": packed}
    )


def unpack_columns(packed: pa.Table) -> list[np.ndarray]:
    """Unpack one or more ``PACKED_SHARD_SCHEMA`` rows into one NumPy array per column."""
    dtypes = packed["types"][0].as_py().split()
    columns = (
        pc.list_element(packed["columns"], i).combine_chunks()
        for i in range(len(dtypes))
    )
    return [
        get_bytes_and_offsets(column)[0].view(dtype)
        for column, dtype in zip(columns, dtypes)
    ]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose elements are the raw bytes of ``values`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the total length."""
    large_binary = texts.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
