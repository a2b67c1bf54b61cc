"""Ragged array helpers. Variable-length lists are stored in one flat array for vectorized NumPy operations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Binary-packed *vector* column types for long numeric lists without nulls. Spark copies a vector as one buffer,
# whereas it converts an array element by element on every transfer between Parquet, a shuffle and Python.
INTS, LONGS, FLOATS = (
    f"struct<{dtype}: binary>" for dtype in ("int32", "int64", "float32")
)
_VECTOR_DTYPES = {
    pa.struct({dtype: pa.binary()}): np.dtype(dtype)
    for dtype in ("int32", "int64", "float32")
}


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two index arrays, with their counts."""
    pairs, counts = np.unique(left << 32 | right, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def lookup_indices(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the ``values`` found in ``keys`` and the index of each matching key."""
    key_indices = pc.index_in(pa.array(values), pa.array(keys)).fill_null(-1).to_numpy()
    positions = np.flatnonzero(key_indices >= 0)
    return positions, key_indices[positions].astype(np.int64)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_single_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    return to_list_array(values, [len(values)])


def cast_to_declared_type(column: object, target_type: pa.DataType) -> object:
    """Pack a list column into vectors if ``target_type`` is a vector type; otherwise return the column unchanged."""
    if target_type not in _VECTOR_DTYPES or column.type == target_type:
        return column
    element_dtype = _VECTOR_DTYPES[target_type]
    values = pc.list_flatten(column).cast(pa.from_numpy_dtype(element_dtype)).to_numpy()
    offsets = pa.array(
        lengths_to_offsets(list_lengths(column)) * element_dtype.itemsize, pa.int32()
    )
    binary_array = pa.Array.from_buffers(
        pa.binary(), len(column), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )
    return pa.StructArray.from_arrays([binary_array], fields=list(target_type))


def factorize_pairs(
    left: np.ndarray, right: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs and their inverse indices. Input indices must be less than ``size``."""
    keys = left.astype(np.int64) * size + right
    position_bits = len(left).bit_length()
    if size * size << position_bits >= 2**63:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return *np.divmod(unique_keys, size), inverse
    # Packing each key's position into its low bits and sorting is several times faster than argsort.
    keys <<= position_bits
    keys |= np.arange(len(keys))
    keys.sort()
    starts, lengths = find_runs(keys >> position_bits)
    inverse = np.empty(len(keys), np.int32)
    inverse[keys & (1 << position_bits) - 1] = parent_indices(lengths)
    return *np.divmod(keys[starts] >> position_bits, size), inverse


def flatten_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list or vector column into a single NumPy array."""
    if lists.type in _VECTOR_DTYPES:
        return np.frombuffer(
            b"".join(pc.struct_field(lists, 0).drop_null().to_pylist()),
            _VECTOR_DTYPES[lists.type],
        )
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list or vector, or 0 for nulls."""
    if lists.type in _VECTOR_DTYPES:
        return (
            pc.binary_length(pc.struct_field(lists, 0)).fill_null(0).to_numpy()
            // _VECTOR_DTYPES[lists.type].itemsize
        )
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers where each input bit affects all output bits."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> 31)).view(np.int64)
