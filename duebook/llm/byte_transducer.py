"""Single-pass word, capital, code point and symbol counts using a finite-state transducer.

A transition table maps (state, byte) to the next state and the byte's output flags. The state after
a complete character does not depend on earlier input, so the buffer is split into lanes that run in
parallel, each warmed up on an overlap long enough for one character. The word spans delimited by
the flags are deduplicated in a hash table, with a byte comparison to rule out hash collisions.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from duebook.llm import arrays
from duebook.llm.workers import Columns

COUNTS = (
    "words long, distinct_words long, capitals long, code_points long, symbols long"
)
SYMBOLS = "#$%&*|"

# States: between words, inside a word, and expecting one, two or three UTF-8 continuation bytes.
_GAP, _WORD, _LACKS_ONE, _LACKS_TWO, _LACKS_THREE = _STATES = range(5)
_CODE_POINT, _CAPITAL, _SYMBOL, _OPENS_WORD, _FOLLOWS_WORD = (
    1 << bit for bit in range(5)
)

# Sentinel byte that never occurs in valid UTF-8.
_END_OF_TEXT = b"\xff"
_WHITE_SPACE = b" \t\n\v\f\r"

_LANE_BYTES = 64
_RUN_UP = 4

# Words are hashed and compared eight bytes at a time.
_CHUNK = 8
_CHUNK_MASKS = np.array([(1 << 8 * size) - 1 for size in range(_CHUNK + 1)], np.uint64)


def _transition(state: int, byte: int, symbols: bytes) -> tuple[int, int]:
    """Return the next state and the byte's output flags."""
    if 0x80 <= byte < 0xC0:
        return max(state - 1, _WORD), 0
    flags = _CODE_POINT * (byte not in _END_OF_TEXT) | _SYMBOL * (byte in symbols)
    if byte in _WHITE_SPACE + _END_OF_TEXT:
        return _GAP, flags | _FOLLOWS_WORD * (state != _GAP)
    flags |= _CAPITAL * (ord("A") <= byte <= ord("Z")) | _OPENS_WORD * (state == _GAP)
    return _WORD + sum(byte >= lead for lead in (0xC0, 0xE0, 0xF0)), flags


@cache
def _table(symbols: str) -> np.ndarray:
    """Build the transition table, mapping `state << 8 | byte` to `next_state << 8 | flags`."""
    symbol_bytes = symbols.encode("ascii")
    entries = [
        _transition(state, byte, symbol_bytes)
        for state in _STATES
        for byte in range(256)
    ]
    return np.array([state << 8 | flags for state, flags in entries], np.uint16)


def _run_transducer(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return the output flags for each byte."""
    padding = (_RUN_UP, _LANE_BYTES - len(data) % _LANE_BYTES)
    padded = np.pad(data, padding, constant_values=ord(_END_OF_TEXT))
    steps = sliding_window_view(padded, _RUN_UP + _LANE_BYTES)[::_LANE_BYTES].T.copy()
    entries = np.full(steps.shape[1], _GAP << 8, np.uint16)
    for step in steps:
        entries = table.take(entries & 0xFF00 | step)
        step[:] = entries & 0xFF
    return steps[_RUN_UP:].T.ravel()[: len(data)]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 31) * np.uint64(0x9E3779B97F4A7C15)
    return (values ^ values >> 29) * np.uint64(0xBF58476D1CE4E5B9)


class _WordSpans:
    """Word spans in a buffer, each with a `text` index. Words in different texts never match."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray
    ):
        lengths = ends - starts
        self._sizes = -(-lengths // _CHUNK)
        self._bounds = arrays.lengths_to_offsets(self._sizes)
        self._shapes = (text.astype(np.int64) << 32 | lengths).view(np.uint64)

        word_idx = arrays.parent_indices(self._bounds)
        offset = _CHUNK * arrays.places(self._bounds)
        uint64_windows = np.ndarray(
            len(data), "<u8", np.pad(data, (0, _CHUNK)), strides=(1,)
        )
        masks = _CHUNK_MASKS[np.minimum(lengths[word_idx] - offset, _CHUNK)]
        self._chunks = uint64_windows[starts[word_idx] + offset] & masks
        chunk_hashes = _mixed(self._chunks + _mixed(offset.view(np.uint64)))
        self._hashes = _mixed(
            np.add.reduceat(chunk_hashes, self._bounds[:-1]) + self._shapes
        )

    def _equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare spans pairwise by hash, text index, length and byte content."""
        is_equal = self._hashes[left] == self._hashes[right]
        is_equal &= self._shapes[left] == self._shapes[right]
        left, right = left[is_equal], right[is_equal]
        sizes = self._sizes[left]
        offsets = arrays.lengths_to_offsets(sizes)
        chunk_idx = arrays.places(offsets)
        lhs, rhs = (
            self._chunks[self._bounds[s].repeat(sizes) + chunk_idx]
            for s in (left, right)
        )
        is_equal[is_equal] = np.logical_and.reduceat(lhs == rhs, offsets[:-1])
        return is_equal

    def distinct(self) -> np.ndarray:
        """Return one span index per distinct word, using a hash table with linear probing."""
        bits = len(self._hashes).bit_length() + 1
        table = np.full(1 << bits, -1, np.int32)
        pending = np.arange(len(self._hashes))
        slot = (self._hashes >> 64 - bits).view(np.int64)
        while len(pending):
            is_free = table[slot] < 0
            table[slot[is_free]] = pending[is_free]
            collisions = np.flatnonzero(table[slot] != pending)
            to_probe = collisions[
                ~self._equal(pending[collisions], table[slot[collisions]])
            ]
            pending = pending[to_probe]
            slot = (slot[to_probe] + 1) % len(table)
        return table[table >= 0]


def compute_text_counts(texts: pa.Array, symbols: str = SYMBOLS) -> Columns:
    """Compute `COUNTS` per text. Words are split on ASCII whitespace; `symbols` must be ASCII."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", _END_OF_TEXT)
    data, offsets = arrays.to_byte_buffer(terminated)
    flags = _run_transducer(data, _table(symbols))
    starts, ends = (
        np.flatnonzero(flags & flag > 0) for flag in (_OPENS_WORD, _FOLLOWS_WORD)
    )
    word_offsets = np.searchsorted(starts, offsets)
    text_idx = arrays.parent_indices(word_offsets)
    distinct_spans = _WordSpans(data, starts, ends, text_idx).distinct()

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    return {
        "words": np.diff(word_offsets),
        "distinct_words": np.bincount(text_idx[distinct_spans], minlength=len(texts)),
        "capitals": count_per_text(flags & _CAPITAL > 0),
        "code_points": np.diff(offsets) - count_per_text(flags & _CODE_POINT == 0),
        "symbols": count_per_text(flags & _SYMBOL > 0),
    }
