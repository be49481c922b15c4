"""Byte-level BPE encoding and decoding, with a segment tree to select each merge.

Each pre-tokenized piece starts as single-byte tokens. The tree has one leaf per byte position,
which packs the rank of merging the token at that position with its right neighbour (high bits) and
the position itself (low bits). Internal nodes hold the minimum of their children, so the root is
the leftmost lowest-rank pair. A merge updates three leaves, so a piece of n bytes takes O(n log n).
"""

from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from duebook.llm import workers
from duebook.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    to_binary_array,
    to_list_array,
)
from duebook.llm.vocabularies import TOKEN_ID, ByteVocabulary, pretokenize

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_PAIR = 1 << 62
_NO_TOKEN = -1

# Vectorised merging of similar-length pieces: minimum pieces per batch, and batch size in bytes.
_LOCKSTEP_PIECES = 24
_LOCKSTEP_BYTES = 1 << 16


class SegmentTreeEncoder(ByteVocabulary):
    """BPE encoder that encodes each match of the split pattern independently."""

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array([self.ranks[bytes([byte])] for byte in range(256)])

    @cached_property
    def _merges(self) -> tuple[pd.Index, np.ndarray]:
        """An index of all mergeable token id pairs, and their ranks in the leaf encoding."""
        ranks = self.ranks
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank << _POSITION_BITS
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return pd.Index(list(pair_ranks), np.int64), np.array(
            [*pair_ranks.values(), _NO_PAIR]
        )

    def encode_all(self, texts: list[str]) -> np.ndarray:
        """Return the concatenated token ids of one or more texts."""
        pieces = (
            pa.array(pretokenize(texts), pa.string())
            .cast(pa.binary())
            .dictionary_encode()
        )
        return (
            self._encode_pieces(pieces.dictionary)
            .take(pieces.indices)
            .flatten()
            .to_numpy()
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return a list of token ids per piece. Pieces already in the vocabulary skip merging."""
        data, offsets = to_byte_buffer(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(data), _NO_TOKEN, np.int32)
        ids[starts] = pc.index_in(pieces, self.tokens).fill_null(_NO_TOKEN).to_numpy()
        widths = np.where(
            ids[starts] == _NO_TOKEN, 1 << np.frexp(lengths)[1].astype(np.int64), 0
        )
        for width in np.unique(widths[widths > 0]).tolist():
            indices = np.flatnonzero(widths == width)
            batch_size = max(_LOCKSTEP_BYTES // width, 1)
            for batch in np.split(indices, range(batch_size, len(indices), batch_size)):
                if len(batch) < _LOCKSTEP_PIECES:
                    for start, end in zip(starts[batch], offsets[batch + 1]):
                        ids[start:end] = self._merge_one(
                            data[start:end].tobytes(), width
                        )
                    continue
                mask = np.arange(width) < lengths[batch, None]
                positions = (starts[batch, None] + np.arange(width))[mask]
                padded_ids = np.full(mask.shape, _NO_TOKEN)
                padded_ids[mask] = self._byte_ids[data[positions]]
                ids[positions] = self._merge_in_lockstep(padded_ids)[mask]
        is_token_start = ids != _NO_TOKEN
        return to_list_array(
            ids[is_token_start], lengths_to_offsets(is_token_start)[offsets]
        )

    def _merge_one(self, piece: bytes, width: int) -> list[int]:
        """Return the token id starting at each byte of a piece, using a tree of `width` leaves."""
        size = len(piece)
        ids = self._byte_ids[list(piece)].tolist()
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        tree = [_NO_PAIR] * (2 * width)

        def update_leaf(position: int) -> None:
            neighbour, rank = next_pos[position], None
            if ids[position] != _NO_TOKEN and neighbour < size:
                rank = self.ranks.get(piece[position : next_pos[neighbour]])
            node = width + position
            min_value = _NO_PAIR if rank is None else rank << _POSITION_BITS | position
            while node and tree[node] != min_value:
                tree[node] = min_value
                min_value = min(min_value, tree[node ^ 1])
                node >>= 1

        for position in range(size):
            update_leaf(position)
        while tree[1] != _NO_PAIR:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            ids[left], ids[right] = tree[1] >> _POSITION_BITS, _NO_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for position in (right, left, max(prev_pos[left], 0)):
                update_leaf(position)
        return ids

    def _merge_in_lockstep(self, padded_ids: np.ndarray) -> np.ndarray:
        """Run a vectorised `_merge_one` over rows of byte ids. Every row must end in padding."""
        num_pieces, width = padded_ids.shape
        pairs, pair_ranks = self._merges
        ids = np.append(padded_ids, _NO_TOKEN)
        positions = np.arange(padded_ids.size)
        next_pos = positions + 1
        prev_pos = np.maximum(positions - 1, positions & -width)

        def compute_leaves(pos: np.ndarray) -> np.ndarray:
            return (
                pair_ranks[pairs.get_indexer(ids[pos] << 32 | ids[next_pos[pos]])] | pos
            )

        trees = np.full((num_pieces, 2 * width), _NO_PAIR)
        trees[:, width:] = compute_leaves(positions).reshape(padded_ids.shape)
        depth = width.bit_length() - 1
        for level in reversed(range(depth)):
            children = trees[:, 2 << level : 4 << level]
            trees[:, 1 << level : 2 << level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        nodes = trees.ravel()
        roots = trees[:, 1]
        while len(roots := roots[roots < _NO_PAIR]):
            left = roots & _POSITION_MASK
            right = next_pos[left]
            ids[left], ids[right] = roots >> _POSITION_BITS, _NO_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed = np.concatenate([right, left, prev_pos[left]])
            tree_offset = 2 * (changed & -width)
            node = width + (changed & width - 1)
            nodes[tree_offset + node] = compute_leaves(changed)
            for _ in range(depth):
                child = tree_offset + node
                node >>= 1
                nodes[tree_offset + node] = np.minimum(nodes[child], nodes[child ^ 1])
            roots = nodes[tree_offset[: len(left)] + 1]
        return ids[:-1].reshape(padded_ids.shape)


def encode(docs: DataFrame, ranks_file: Path | str) -> DataFrame:
    """Tokenize each row into `doc_id`, `n_tokens` and `ids` (little-endian 32-bit integers).

    Special token strings are treated as ordinary text. Null or empty text produces no token ids.
    Rows are encoded independently, so null and duplicate `doc_id` values pass through and empty
    input produces empty output. Other columns are ignored.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(SegmentTreeEncoder(ranks_file))

    def encode_batch(doc_ids: pa.Array, texts: pa.Array) -> workers.Columns:
        ids, offsets = encoder.value.encode(texts)
        return {
            "doc_id": doc_ids,
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(ids, offsets),
        }

    schema = f"{workers.field_ddl(docs, 'doc_id')}, n_tokens long, ids binary"
    return workers.map_documents(docs, encode_batch, schema)


def decode(encoded: DataFrame, ranks_file: Path | str) -> DataFrame:
    """Decode `ids` into a new or replaced `decoded` column; null `ids` decode to empty bytes.

    The result is binary because a token sequence may begin or end inside a multi-byte character.
    """
    spark = encoded.sparkSession
    vocabulary = spark.sparkContext.broadcast(ByteVocabulary(ranks_file))

    def decode_batch(ids: pa.Array) -> workers.Columns:
        data, offsets = to_byte_buffer(ids)
        return {
            "bytes": vocabulary.value.decode(
                data.view(TOKEN_ID), offsets // TOKEN_ID.itemsize
            )
        }

    decode_udf = workers.make_struct_udf(spark, decode_batch, "bytes binary")
    return encoded.withColumn("decoded", decode_udf(coalesce("ids", lit(b"")))["bytes"])
