"""Vectorized word tokenization, n-gram hashing and winnowing fingerprints for batches of texts."""

from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from caseload.llm.batches import sizes_to_offsets, is_run_start

WHITE_SPACE = b" \t\n\v\f\r"
SPACE = ord(" ")

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
_LANES_PER_WORD = 4
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def make_translation_table(separators: Iterable[int], lower_case: bool = True) -> bytes:
    """Build a byte table that maps ASCII `separators` to spaces and optionally lowercases A-Z."""
    separators = set(separators)
    table = bytes(SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if lower_case else table


WHITE_SPACE_TABLE = make_translation_table(WHITE_SPACE)


def translate_texts(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the translated UTF-8 bytes of all texts, each space-terminated, and their offsets."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(padded) + 1)
    return (
        np.frombuffer(data[: offsets[-1]].to_pybytes().translate(table), np.uint8),
        offsets,
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that input differences avalanche across all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of `ngram_size` consecutive values."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= _GOLDEN
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return mix_bits(ngram_hashes)


class Words:
    """A tokenized batch of texts, with words indexed across the batch. Null texts have no words.

    `buffer` stores each word followed by one space, and word `n` begins at `starts[n]`. Text `t`
    spans words `bounds[t]:bounds[t + 1]`, and `owners[n]` is the text index of word `n`.
    """

    def __init__(self, texts: pa.Array, table: bytes = WHITE_SPACE_TABLE):
        data, self._text_offsets = translate_texts(texts, table)
        keep_mask = data != SPACE
        boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
        self._first_bytes = boundaries[::2]
        self._end_bytes = boundaries[1::2]
        keep_mask[self._end_bytes] = True
        self.buffer = data[keep_mask].tobytes()
        self.starts = sizes_to_offsets(self._end_bytes - self._first_bytes + 1)
        self.bounds = np.searchsorted(self._first_bytes, self._text_offsets)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def joined(self, start_indices: np.ndarray, end_indices: np.ndarray) -> list[bytes]:
        """Return the words in each half-open index range, joined by single spaces."""
        starts = self.starts[start_indices]
        buffer = self.buffer
        stops = np.maximum(self.starts[end_indices] - 1, starts)
        return [
            buffer[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        ]

    def byte_span(self, text_index: int, start: int, end: int) -> tuple[int, int]:
        """Convert the word range `start:end` within one text to UTF-8 byte offsets in that text."""
        base = self.bounds[text_index]
        offset = self._text_offsets[text_index]
        return (
            self._first_bytes[base + start] - offset,
            self._end_bytes[base + end - 1] - offset,
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        padded = self.buffer + bytes(_LANE_BYTES)
        lanes = np.ndarray(len(self.buffer), "<u8", padded, strides=(1,))
        offsets = self.starts[:-1]
        bytes_left = np.diff(self.starts) - 1
        hashes = bytes_left.astype(np.uint64) * _GOLDEN
        pending = np.arange(len(hashes))
        for _ in range(_LANES_PER_WORD):
            lane = lanes[offsets] & _LANE_MASKS[np.minimum(bytes_left, _LANE_BYTES)]
            hashes[pending] = mix_bits(hashes[pending] ^ lane)
            incomplete = np.flatnonzero(bytes_left > _LANE_BYTES)
            pending = pending[incomplete]
            offsets = offsets[incomplete] + _LANE_BYTES
            bytes_left = bytes_left[incomplete] - _LANE_BYTES
        long_words = self.joined(pending, pending + 1)
        hashes[pending] = np.fromiter(map(xxh64_intdigest, long_words), np.uint64)
        return hashes

    def gram_starts(self, ngram_size: int) -> np.ndarray:
        """Return the starting word index of each n-gram that lies within a single text."""
        last_text_indices = self.owners[ngram_size - 1 :]
        return np.flatnonzero(
            self.owners[: len(last_text_indices)] == last_text_indices
        )

    def winnowed(self, ngram_size: int, span: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash of the minimum-hash n-gram in every `span` words of a text.

        Selection depends only on the words in the window, so texts that share `span` consecutive
        words select the same fingerprint (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
        """
        hashes = hash_ngrams(self.hashes, ngram_size)
        # Pack the position into the low 32 bits so that ties resolve to the leftmost n-gram.
        minima = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
        covered, window_size = 1, span - ngram_size + 1
        while covered < window_size:
            step = min(covered, window_size - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        positions = (minima[self.gram_starts(span)] & _LOW_32_BITS_MASK).astype(
            np.int64
        )
        positions = positions[is_run_start(positions)]
        return positions, hashes[positions]
