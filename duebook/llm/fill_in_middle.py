"""Fill-in-the-middle examples (Bavarian et al., 2022): a text's middle is moved to its end.

Two split points are sampled at unit boundaries, where units are code points, words or lines. A
Fenwick tree counts the units and code points that start in each fixed-size byte block. Binary
lifting finds a split point's block and the code points before it, so only that block is scanned.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    left,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from duebook.functions import ColumnLike, to_column
from duebook.llm import arrays, workers
from duebook.llm.corpus import clean_text

PLAIN, PSM, SPM = "plain", "psm", "spm"

# Output order of the prefix (0), suffix (1) and middle (2) in each format.
_LAYOUTS = {PSM: (0, 1, 2), SPM: (1, 0, 2)}

_BLOCK_BYTES = 64
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# Flag unit starts from each byte and its predecessor. A text's first byte always starts a unit.
_UNIT_STARTS = {
    "code_point": lambda data: data & 0xC0 != 0x80,
    "word": lambda data: np.roll(_IS_SPACE[data], 1) & ~_IS_SPACE[data],
    "line": lambda data: np.roll(data == ord("\n"), 1),
}


@dataclass(frozen=True)
class InfillingConfig:
    """Splitting and sentinel settings for fill-in-the-middle.

    A word or line includes its trailing whitespace. `percent` of the eligible texts are
    transformed, and `spm_percent` of those use suffix-prefix-middle order. The `sentinels` mark the
    start of the prefix, suffix and middle.
    """

    unit: str = "code_point"
    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self):
        if self.unit not in _UNIT_STARTS:
            raise ValueError(f"The unit must be one of {list(_UNIT_STARTS)}.")
        suffixes = {token[i:] for token in self.sentinels for i in range(1, len(token))}
        overlap = any(
            token.startswith(suffix) for token in self.sentinels for suffix in suffixes
        )
        if overlap or sum(a in b for a in self.sentinels for b in self.sentinels) != 3:
            raise ValueError("Texts cannot be restored if two sentinels can overlap.")


class BlockFenwickTree:
    """A Fenwick tree over blocks of bytes. Its two rows count units and code points."""

    def __init__(self, unit_starts: np.ndarray, code_point_starts: np.ndarray):
        """Build the tree from per-byte flags. The buffer's end counts as an extra unit start."""
        flags = np.zeros(
            (2, (len(unit_starts) // _BLOCK_BYTES + 1) * _BLOCK_BYTES), bool
        )
        flags[:, : len(unit_starts)] = unit_starts, code_point_starts
        flags[0, len(unit_starts)] = True
        self._blocks = np.packbits(flags, axis=1, bitorder="little").view("<u8")
        self._nodes = np.pad(
            np.bitwise_count(self._blocks).astype(np.int64), ((0, 0), (1, 0))
        )
        self._spans = [
            1 << level for level in range(self._blocks.shape[1].bit_length())
        ]
        for span in self._spans:
            parents = self._nodes[:, 2 * span :: 2 * span]
            parents += self._nodes[:, span :: 2 * span][:, : parents.shape[1]]

    def _in_block(self, block: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Count the units and code points that start in the first `length` bytes of each block."""
        mask = (np.uint64(1) << length.astype(np.uint64)) - np.uint64(1)
        return np.bitwise_count(self._blocks[:, block] & mask).astype(np.int64)

    def before(self, offsets: np.ndarray) -> np.ndarray:
        """Count the units and code points that start before each byte offset."""
        node, length = np.divmod(offsets, _BLOCK_BYTES)
        counts = self._in_block(node, length)
        while node.any():
            counts += self._nodes[:, node]
            node &= node - 1
        return counts

    def points_in(self, n_units: np.ndarray) -> np.ndarray:
        """Count the code points in the first `n_units` units."""
        block = np.zeros(len(n_units), np.int64)
        prefix_sums = np.zeros((2, len(n_units)), np.int64)
        n_blocks = self._blocks.shape[1]
        for span in reversed(self._spans):
            node_counts = self._nodes[:, np.minimum(block + span, n_blocks)]
            can_advance = (block + span <= n_blocks) & (
                prefix_sums[0] + node_counts[0] <= n_units
            )
            block += span * can_advance
            prefix_sums += node_counts * can_advance
        block_counts = self._in_block(block[:, None], np.arange(_BLOCK_BYTES))
        is_before_split = block_counts[0] <= (n_units - prefix_sums[0])[:, None]
        return prefix_sums[1] + (block_counts[1] * is_before_split).max(axis=1)


def _choose_split_points(
    texts: pa.Array, *draws: pa.Array, unit: str
) -> workers.Columns:
    """Return each text's unit count and its `low` and `high` split offsets in code points."""
    data, offsets = arrays.to_byte_buffer(texts)
    unit_starts = _UNIT_STARTS[unit](data)
    unit_starts[offsets[offsets < len(data)]] = True
    tree = BlockFenwickTree(unit_starts, _UNIT_STARTS["code_point"](data))
    unit_offsets, char_offsets = tree.before(offsets)
    n = np.diff(unit_offsets)
    splits = [
        tree.points_in(unit_offsets[:-1] + draw.to_numpy() % (n + 1))
        - char_offsets[:-1]
        for draw in draws
    ]
    return {"n": n, "low": np.minimum(*splits), "high": np.maximum(*splits)}


def _seeded_random_bits(index: int, seed: int) -> Column:
    """Return the row's `index`-th 32-bit random value, derived only from the seed and `doc_id`."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    return conv(substring(digest, 8 * index + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame, rules: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Return `doc_id`, unit count `n`, `form`, `prefix_chars`, `middle_chars` and `text` per row.

    A text stays `plain`, with null lengths, if it is null or empty, contains a sentinel, or is not
    sampled; a null text becomes empty. Split points may coincide, leaving a segment empty. Rows
    with the same id (including null) get the same random values. Empty input returns no rows, and
    other columns are ignored.
    """
    draw_a, draw_b, sample_draw, form_draw = (
        _seeded_random_bits(i, rules.seed) for i in range(4)
    )
    split_udf = workers.make_struct_udf(
        docs.sparkSession,
        partial(_choose_split_points, unit=rules.unit),
        "n long, low int, high int",
    )
    texts_df = docs.select("doc_id", clean_text().alias("text"))
    splits_df = texts_df.withColumn("cuts", split_udf(col("text"), draw_a, draw_b))

    text = col("text")
    low = col("cuts.low")
    high = col("cuts.high")
    is_skipped = (text == "") | (sample_draw % 100 >= rules.percent)
    for sentinel in rules.sentinels:
        is_skipped |= text.contains(sentinel)
    form = (
        when(is_skipped, PLAIN)
        .when(form_draw % 100 < rules.spm_percent, SPM)
        .otherwise(PSM)
    )
    segments = [
        left(text, low),
        substr(text, high + 1),
        substr(text, low + 1, high - low),
    ]
    is_plain = col("form") == PLAIN
    output = when(is_plain, text)
    for name, layout in _LAYOUTS.items():
        pieces = [
            piece for i in layout for piece in (lit(rules.sentinels[i]), segments[i])
        ]
        output = output.when(col("form") == name, concat(*pieces))
    return splits_df.withColumn("form", form).select(
        "doc_id",
        "cuts.n",
        "form",
        when(~is_plain, low).cast("long").alias("prefix_chars"),
        when(~is_plain, high - low).cast("long").alias("middle_chars"),
        output.alias("text"),
    )


def restore_text(
    text: ColumnLike, form: ColumnLike, rules: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from `fill_in_middle` output in the given `form`."""
    original = when(to_column(form) == PLAIN, to_column(text))
    for name, layout in _LAYOUTS.items():
        sentinels = [rules.sentinels[i] for i in layout]
        segments = {
            i: substring_index(text, token, -1) for i, token in zip(layout, sentinels)
        }
        for i, next_sentinel in zip(layout, sentinels[1:]):
            segments[i] = substring_index(segments[i], next_sentinel, 1)
        original = original.when(
            to_column(form) == name, concat(segments[0], segments[2], segments[1])
        )
    return original
