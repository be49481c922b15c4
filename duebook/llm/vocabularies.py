"""Public byte-level BPE vocabularies, with batch encoding that encodes each distinct word once."""

import base64
import json
import os
import re
import sys
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from duebook.llm.arrays import (
    lengths_to_offsets,
    flatten,
    to_byte_buffer,
    to_binary_array,
    to_list_array,
)

# The published pre-tokenization regex that these vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are stored in the dtype that training jobs memory-map.
TOKEN_ID = np.dtype("<u4")

# Lookup tables for ASCII whitespace and for any byte that can start whitespace in UTF-8.
_IS_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
_MAY_BE_SPACE = _IS_SPACE | np.isin(np.arange(256), list(b"\xc2\xe1\xe2\xe3"))


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "Name the folder of the vocabulary files, or set TOKENIZER_DIR."
        )
    return Path(directory) / filename


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read non-special token ids from a .tiktoken file or a byte-level tokenizer's .json file."""
    content = Path(path).read_bytes()
    if Path(path).suffix != ".json":
        fields = content.split()
        return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    # The JSON format keeps printable bytes as is and maps the rest to code points from U+0100.
    non_printable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    unicode_to_byte = dict(enumerate(non_printable, 256))
    tokenizer = json.loads(content)
    special_ids = {token["id"] for token in tokenizer["added_tokens"]}
    return {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in tokenizer["model"]["vocab"].items()
        if rank not in special_ids
    }


def _code_point_ranges(character_class: str) -> str:
    """Return the code points tiktoken matches for a class, as regex ranges for use in `[...]`."""
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "", pat_str=character_class, mergeable_ranks=single_bytes, special_tokens={}
    )
    all_code_points = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4").tobytes()
    )
    matched = bytes(
        matcher.encode_ordinary(all_code_points.decode("utf-32-le"))
    ).decode()
    code_points = np.frombuffer(matched.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)


@cache
def _compile_split_pattern() -> re.Pattern:
    """Compile `SPLIT_PATTERN` with explicit ranges, since Unicode versions vary by library."""
    letters, numbers, spaces = map(_code_point_ranges, (r"\p{L}", r"\p{N}", r"\s"))
    classes = {
        r"[^\s\p{L}\p{N}]": f"[^{spaces}{letters}{numbers}]",
        r"\p{L}": f"[{letters}]",
        r"\p{N}": f"[{numbers}]",
        r"\s": f"[{spaces}]",
        r"\S": f"[^{spaces}]",
    }
    pattern = SPLIT_PATTERN
    for shorthand, expanded in classes.items():
        pattern = pattern.replace(shorthand, expanded)
    return re.compile(pattern)


def pretokenize(texts: list[str]) -> list[str]:
    """Split the texts with `SPLIT_PATTERN` and return a flat list of the matches."""
    split = _compile_split_pattern().findall
    return [piece for text in texts for piece in split(text)]


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of whitespace bytes followed by non-whitespace within the same text.

    A `SPLIT_PATTERN` match always starts at these positions, and the previous match ends as it
    would at the end of the text. Splitting or joining texts there leaves the token ids unchanged.
    """
    starts = np.zeros(len(data) + 1, bool)
    starts[:-2] = _IS_SPACE[data[:-1]] & ~_MAY_BE_SPACE[data[1:]]
    starts[offsets - 1] = False
    return starts


class ByteVocabulary:
    """A byte-level BPE vocabulary that includes all single bytes. A token's rank is its id."""

    def __init__(self, path: Path | str):
        self.ranks = read_ranks(path)

    @cached_property
    def tokens(self) -> pa.Array:
        """Token bytes, indexed by token id."""
        by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [by_id.get(rank, b"") for rank in range(max(by_id) + 1)], pa.binary()
        )

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _not_splitting(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    def encode_all(self, texts: list[str]) -> np.ndarray:
        """Encode one or more texts and return their concatenated token ids."""
        try:
            return np.concatenate(list(map(self._splitting.encode_to_numpy, texts)))
        except ValueError:
            # tiktoken's regex engine overflows its stack on a million consecutive spaces.
            pieces = pretokenize(texts)
            return np.concatenate(
                list(map(self._not_splitting.encode_to_numpy, pieces))
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, encoding each distinct word only once."""
        data, offsets = to_byte_buffer(texts)
        if not len(data):
            return np.zeros(0, TOKEN_ID), offsets
        is_boundary = _word_starts(data, offsets)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return ids.to_numpy(), id_offsets[np.searchsorted(word_offsets, offsets)]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, concatenating words where safe to reduce call overhead."""
        data, offsets = to_byte_buffer(words)
        must_split = ~_word_starts(data, offsets)[offsets]
        must_split[0] = True
        ids = self.encode_all(
            to_binary_array(data, offsets[must_split]).cast(pa.string()).to_pylist()
        )
        token_offsets = lengths_to_offsets(np.diff(to_byte_buffer(self.tokens)[1])[ids])
        return to_list_array(
            ids.astype(TOKEN_ID), np.searchsorted(token_offsets, offsets)
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        data, token_offsets = to_byte_buffer(self.tokens.take(ids))
        return to_binary_array(data, token_offsets[offsets])
