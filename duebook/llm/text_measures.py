"""Text metrics used by the quality rules: basic counts and statistics from public tokenizers."""

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from duebook.llm import arrays
from duebook.llm.scripts import SCRIPTS, script_lookup_table
from duebook.llm.vocabularies import ByteVocabulary
from duebook.llm.workers import Columns

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "script string, chars_per_piece double, chars_per_byte_token double, "
    "byte_fallback_share double, token_entropy double"
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

# Words per SentencePiece call. Kept small because encoding takes O(n log n) time.
_WORDS_PER_CALL = 32


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines, offsets = arrays.flatten(pc.split_pattern(texts, "\n"))
    non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_idx = arrays.parent_indices(offsets)[non_blank].astype(np.int64)
    distinct = np.unique(
        text_idx << 32 | lines.dictionary_encode().indices.to_numpy()[non_blank]
    )
    return arrays.segment_sums(non_blank, offsets) - np.bincount(
        distinct >> 32, minlength=len(texts)
    )


def _count_repeated_trigram_words(
    word_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    text_idx = arrays.parent_indices(offsets)
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    ngram_ids = text_idx[starts]
    for position in range(3):
        ngram_ids = arrays.factorize_pairs(ngram_ids, word_ids[starts + position])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    covered = np.zeros(len(word_ids), bool)
    covered[starts[:, None] + np.arange(3)] = True
    return arrays.segment_sums(covered, offsets)


def _dominant_scripts(
    unique_words: pa.Array, word_ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Return the script whose words account for the most letters in each text."""
    code_points, code_point_offsets = arrays.to_code_points(unique_words)
    script_ids = script_lookup_table()[code_points]
    word_scripts = np.maximum.reduceat(script_ids, code_point_offsets[:-1])
    letter_counts = arrays.segment_sums(script_ids > 0, code_point_offsets)
    bin_idx = arrays.parent_indices(offsets) * len(SCRIPTS) + word_scripts[word_ids]
    totals = np.bincount(
        bin_idx, letter_counts[word_ids], (len(offsets) - 1) * len(SCRIPTS)
    )
    return pa.array(SCRIPTS).take(totals.reshape(-1, len(SCRIPTS)).argmax(axis=1))


def _entropies(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the Shannon entropy, in bits, of the id distribution in each list."""
    list_idx = arrays.parent_indices(offsets).astype(np.int64)
    keys, counts = np.unique(list_idx << 32 | ids, return_counts=True)
    probs = counts / np.diff(offsets)[keys >> 32]
    return np.bincount(keys >> 32, probs * np.log2(1 / probs), len(offsets) - 1)


def _ratio_or_null(numerator: np.ndarray, denominator: np.ndarray) -> pa.Array:
    return pa.array(numerator / np.maximum(denominator, 1), mask=denominator == 0)


class TextMetricsCalculator:
    """Compute text metrics using a byte-fallback SentencePiece model and a byte-level BPE.

    Each word is encoded as if preceded by a space, so whitespace does not affect tokenization.
    """

    def __init__(self, sentencepiece_path: Path | str, ranks_path: Path | str):
        self._piece_model = Path(sentencepiece_path).read_bytes()
        self._byte_vocabulary = ByteVocabulary(ranks_path)

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._piece_model)

    @cached_property
    def _piece_kinds(self) -> tuple[np.ndarray, np.ndarray]:
        """Boolean masks, indexed by piece id, for word-initial and byte-fallback pieces."""
        ids = list(range(self._processor.get_piece_size()))
        is_word_start = [
            piece.startswith("▁") for piece in self._processor.id_to_piece(ids)
        ]
        return np.array(is_word_start), np.array(self._processor.is_byte(ids))

    def _pieces(self, words: pa.Array) -> pa.Array:
        """Return each word's piece ids, treating a literal SentencePiece space marker as `_`."""
        offsets = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        words = pc.replace_substring(words, "▁", "_")
        chunks = pc.binary_join(arrays.to_list_array(words, offsets), " ").to_pylist()
        encoded = pa.array(
            self._processor.encode(chunks, num_threads=1), pa.list_(pa.int32())
        )
        ids = encoded.flatten().to_numpy()
        starts = np.flatnonzero(self._piece_kinds[0][ids])
        if len(starts) == len(words):
            return arrays.to_list_array(ids, np.append(starts, len(ids)))
        # The model's normalization can split or drop a word, so fall back to per-word encoding.
        return pa.array(
            self._processor.encode(words.to_pylist(), num_threads=1), encoded.type
        )

    def measure(self, texts: pa.Array) -> Columns:
        """Compute the `METRICS_SCHEMA` columns. Token metrics are null for texts without words."""
        words, offsets = arrays.split_words(texts)
        words = words.dictionary_encode()
        unique_words = words.dictionary
        word_ids = words.indices.to_numpy()

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return arrays.segment_sums(word_values[word_ids], offsets)

        data, byte_offsets = arrays.to_byte_buffer(unique_words)
        word_chars = sum_per_text(pc.utf8_length(unique_words).to_numpy())
        pieces = self._pieces(unique_words)
        ids, id_offsets = arrays.flatten(pieces)
        n_pieces = sum_per_text(np.diff(id_offsets))
        n_fallback_bytes = sum_per_text(
            arrays.segment_sums(self._piece_kinds[1][ids.to_numpy()], id_offsets)
        )
        entropy = _entropies(
            pieces.take(word_ids).flatten().to_numpy(),
            arrays.lengths_to_offsets(n_pieces),
        )
        space_prefixed = pc.binary_join_element_wise("", unique_words, " ")
        n_byte_tokens = sum_per_text(
            np.diff(self._byte_vocabulary.encode(space_prefixed)[1])
        )
        return {
            "n_words": np.diff(offsets),
            "word_chars": word_chars,
            "n_symbols": sum_per_text(
                arrays.segment_sums(_IS_SYMBOL[data], byte_offsets)
            ),
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": _count_repeated_trigram_words(word_ids, offsets),
            "script": _dominant_scripts(unique_words, word_ids, offsets),
            "chars_per_piece": _ratio_or_null(word_chars, n_pieces),
            "chars_per_byte_token": _ratio_or_null(word_chars, n_byte_tokens),
            "byte_fallback_share": _ratio_or_null(n_fallback_bytes, n_pieces),
            "token_entropy": pa.array(entropy, mask=n_pieces == 0),
        }
