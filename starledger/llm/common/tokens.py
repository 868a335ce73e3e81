"""Byte-level BPE tokenization that encodes each distinct word in a batch only once."""

import json
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tiktoken import Encoding
from tokenizers import Tokenizer

from starledger.llm.common.arrays import (
    sizes_to_offsets,
    from_binary,
    concat_ranges,
    iter_row_slices,
    row_sums,
    to_binary,
)
from starledger.llm.common.words import SPACE

_ENCODE_BATCH_BYTES = 1 << 20
_BYTES_PER_CALL = 1 << 12

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_START_WHITE_SPACE = np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)

# The standard byte-level pre-tokenization regex, and the bytes that map to themselves in the vocabulary.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Characters classified the same in every Unicode version: Latin, Cyrillic, common punctuation, kana, Han and Hangul.
_STABLE_UNICODE_RANGES = "\t\n\r -~¡-ȟЀ-џ‐-‧ぁ-ゔァ-ヺ一-龥가-힣"


class Vocabulary(NamedTuple):
    """A tokenizer's JSON `definition`, `added` tokens, byte length per token id, and optional merge `ranks`."""

    definition: str
    added: list[str]
    token_bytes: np.ndarray
    ranks: dict[bytes, int] | None


def _validate_tokenizer_settings(settings: dict) -> None:
    """Raise `ValueError` if the tokenizer could produce tokens that cross a word boundary."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    splits_on_words = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    may_span_words = any(
        token["lstrip"]
        or token["rstrip"]
        or " " in token["content"]
        or not token["content"].isascii()
        for token in settings["added_tokens"]
    )
    if (
        not splits_on_words
        or may_span_words
        or any(settings[step] for step in ("normalizer", "truncation", "padding"))
    ):
        raise ValueError(
            "Only plain byte-level tokenizers, which split a text into words first, are supported"
        )


def _extract_merge_ranks(tokenizer: Tokenizer, model: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for use as merge ranks, or return None if that might not reproduce the merge list.

    The two are equivalent if ids increase along the merge list and each token's bytes encode to that single token.
    """
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(non_printable_bytes, start=256)
    )
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model.get("merges", [])]
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    if (
        not merged_tokens
        or model["ignore_merges"]
        or any(len(tokenizer.model.tokenize(token)) != 1 for token in tokens)
    ):
        return None
    if (np.diff([model["vocab"][token] for token in merged_tokens]) <= 0).any():
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


def parse_vocabulary(definition: str) -> Vocabulary:
    """Parse and validate a JSON tokenizer definition from the `tokenizers` library."""
    tokenizer = Tokenizer.from_str(definition)
    settings = json.loads(tokenizer.to_str())
    token_to_id = tokenizer.get_vocab()
    _validate_tokenizer_settings(settings)
    token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int32)
    token_bytes[list(token_to_id.values())] = [len(token) for token in token_to_id]
    added_tokens = [token["content"] for token in settings["added_tokens"]]
    return Vocabulary(
        definition,
        added_tokens,
        token_bytes,
        _extract_merge_ranks(tokenizer, settings["model"]),
    )


def _split_into_segments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space, unless the next byte could start a whitespace character.

    Returns the dictionary-encoded segments and each text's offsets into them.
    """
    data, text_offsets = from_binary(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    np.equal(data[:-1], SPACE, out=is_boundary[:-2])
    for start in range(0, len(data), _ENCODE_BATCH_BYTES):
        space_positions = start + np.flatnonzero(
            is_boundary[start : start + _ENCODE_BATCH_BYTES]
        )
        is_boundary[
            space_positions[_MAY_START_WHITE_SPACE[data[space_positions + 1]]]
        ] = False
    is_boundary[text_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    return to_binary(data, segment_offsets).dictionary_encode(), np.searchsorted(
        segment_offsets, text_offsets
    )


class WordwiseEncoder:
    """Batch encoder that exactly matches `Tokenizer.encode(text, add_special_tokens=False)`, several times faster."""

    def __init__(self, vocabulary: Vocabulary):
        self._definition, added_tokens, self._token_bytes, ranks = vocabulary
        self._unusual = re.compile(
            "|".join([f"[^{_STABLE_UNICODE_RANGES}]", *map(re.escape, added_tokens)])
        )
        self._by_rank = ranks and Encoding(
            "", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._tokenizer = None

    def _ids(self, text: str) -> list[int]:
        """Encode with the faster `tiktoken` when it is guaranteed to match, otherwise fall back to `tokenizers`."""
        if (
            self._by_rank
            and len(text) <= 2 * _BYTES_PER_CALL
            and not self._unusual.search(text)
        ):
            return self._by_rank.encode_ordinary(text)
        self._tokenizer = self._tokenizer or Tokenizer.from_str(self._definition)
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_distinct(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-segment offsets, batching segments into one call across safe word boundaries."""
        data, offsets = from_binary(segments)
        starts = offsets[:-1]
        second_bytes = data[np.minimum(starts + 1, offsets[1:] - 1)]
        is_chunk_start = (data[starts] != SPACE) | _MAY_START_WHITE_SPACE[second_bytes]
        is_chunk_start |= np.diff(starts // _BYTES_PER_CALL, prepend=-1) > 0
        chunks = (
            to_binary(data, np.append(starts[is_chunk_start], len(data)))
            .cast(pa.string())
            .to_pylist()
        )
        token_ids = np.concatenate(
            [
                np.zeros(0, np.uint32),
                *[np.array(self._ids(chunk), np.uint32) for chunk in chunks],
            ]
        )
        return token_ids, np.searchsorted(
            sizes_to_offsets(self._token_bytes[token_ids]), offsets
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts produce no tokens."""
        segments, text_offsets = _split_into_segments(texts)
        dict_token_ids, dict_offsets = self._encode_distinct(segments.dictionary)
        dict_indices = segments.indices.to_numpy()
        dict_sizes = np.diff(dict_offsets)
        token_ids, token_counts = [], []
        for rows in iter_row_slices(text_offsets, _ENCODE_BATCH_BYTES // 16):
            batch_offsets = text_offsets[rows.start : rows.stop + 1]
            batch_indices = dict_indices[batch_offsets[0] : batch_offsets[-1]]
            segment_sizes = dict_sizes[batch_indices]
            token_ids.append(
                dict_token_ids[
                    concat_ranges(dict_offsets[batch_indices], segment_sizes)
                ]
            )
            token_counts.append(
                row_sums(segment_sizes, batch_offsets - batch_offsets[0])
            )
        return np.concatenate(token_ids), sizes_to_offsets(np.concatenate(token_counts))
