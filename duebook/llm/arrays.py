"""NumPy and Arrow helpers that represent batches of texts as flat arrays.

A list of lists is stored as a flat `values` array plus `offsets`: list `i` is
`values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans."""
    totals = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return totals


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode pairs of non-negative 32-bit integers as zero-based codes, one per distinct pair."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size <= `limit`; an oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of an Arrow list array without nulls."""
    return lists.flatten(), lengths_to_offsets(pc.list_value_length(lists).to_numpy())


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets; the inverse of `flatten`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array without nulls."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offset_buf, data = strings.buffers()
    offsets = np.frombuffer(offset_buf, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with the raw bytes of each list as one element."""
    offset_buf = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buf, pa.py_buffer(values)]
    )


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of a string array without nulls."""
    joined = to_byte_buffer(strings)[0].tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(pc.utf8_length(strings).to_numpy())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace only, returning the words and each text's offsets."""
    words, offsets = flatten(pc.ascii_split_whitespace(texts))
    non_empty = pc.binary_length(words).to_numpy() > 0
    if non_empty.all():
        return words, offsets
    return words.filter(non_empty), lengths_to_offsets(non_empty)[offsets]
