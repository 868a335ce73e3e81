"""Vectorized word splitting and hashing over batches of UTF-8 text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from starledger.llm.common.arrays import from_binary, mix

SPACE = 0x20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps each separator to a space."""
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


# Translation tables for splitting words on ASCII whitespace or on any non-alphanumeric ASCII character.
WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Short spans are hashed in vectorized eight-byte steps."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = mix(
        uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.view(np.uint64)
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        hashes[pending] = mix(
            mix(hashes[pending])
            ^ (
                uint64_windows[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    view = memoryview(padded)
    long_spans = zip(starts[pending].tolist(), ends[pending].tolist())
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(view[start:end]) for start, end in long_spans),
        np.uint64,
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts, stored in a single buffer with a space on either side of each text."""

    original: np.ndarray
    folded: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Split texts using `WHITESPACE_TRANSLATION` or `PUNCTUATION_TRANSLATION`. Null texts produce no words."""
        data, byte_offsets = from_binary(texts)
        original = np.insert(data, byte_offsets, SPACE)
        folded = np.frombuffer(
            original.tobytes().translate(translation_table), np.uint8
        )
        text_starts = byte_offsets + np.arange(1, len(byte_offsets) + 1)
        is_word_byte = folded != SPACE
        transitions = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = transitions[::2] + 1
        ends = transitions[1::2] + 1
        return cls(
            original,
            folded,
            text_starts,
            starts,
            ends,
            np.searchsorted(starts, text_starts),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each lowercased word."""
        return hash_spans(self.folded, self.starts, self.ends)

    def slots(self, bits: int) -> np.ndarray:
        """Map each lowercased word to one of `2**bits` hash buckets."""
        return (self.hashes() >> (64 - bits)).view(np.int64)
