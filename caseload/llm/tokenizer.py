"""Tokenize text with a `tokenizers` definition, caching words to avoid re-encoding common ones."""

import os
import zlib
from array import array
from collections.abc import Collection, Iterator
from functools import cached_property
from itertools import chain, filterfalse, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from caseload.llm.batches import to_list_array, sizes_to_offsets, concat_ranges
from caseload.llm.words import WHITE_SPACE_TABLE, SPACE, translate_texts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

# These two limits keep the word cache at about 100 MB per Python worker.
MAX_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_SEQUENCE = 128
_PROBE_TEXT = "It's  A\ttest,\nisn't IT?! Élan (x86_64) costs 1,024.50... a-b/c Fin."


class TextEncoder:
    """Caching encoder that exactly matches `Tokenizer.encode(text, add_special_tokens=False)`.

    A tokenizer that drops whitespace, ignores case and splits letters from punctuation encodes a
    word independently of its context, so each distinct word is encoded once and cached. A probe
    text checks for this property; any other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.ListArray:
        """Encode each text in full, appending `end_id` if given. Nulls are treated as empty."""
        use_word_cache = self._works_by_word and not self._holds_added_token(texts)
        ids, offsets = (
            self._encode_words(texts) if use_word_cache else self._encode_whole(texts)
        )
        if end_id is None:
            return to_list_array(offsets, ids)
        return to_list_array(
            offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], end_id)
        )

    def narrowest_type(self, end_id: int) -> np.dtype:
        """Return the smallest integer dtype that fits every vocabulary id and `end_id`."""
        max_id = max(self._tokenizer.get_vocab().values())
        return np.promote_types(np.min_scalar_type(max_id), np.min_scalar_type(end_id))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _works_by_word(self) -> bool:
        probe = pa.array([_PROBE_TEXT])
        return np.array_equal(
            self._encode_words(probe)[0], self._encode_whole(probe)[0]
        )

    @cached_property
    def _added_tokens(self) -> list[bytes]:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return [
            token.content.encode().translate(WHITE_SPACE_TABLE)
            for token in added_tokens
        ]

    def _holds_added_token(self, texts: pa.Array) -> bool:
        """Check for added tokens, which are matched before splitting and may span several words."""
        data = translate_texts(texts, WHITE_SPACE_TABLE)[0].tobytes()
        return any(token in data for token in self._added_tokens)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return ids, sizes_to_offsets([len(text_ids) for text_ids in encoded])

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, bounds = _pre_tokenize(texts)
        words = words.dictionary_encode()
        encoded = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        dictionary_token_ids = np.frombuffer(b"".join(encoded), np.int32)
        codes = words.indices.to_numpy()
        ids = dictionary_token_ids[
            concat_ranges(sizes_to_offsets(sizes)[codes], sizes[codes])
        ]
        return ids, sizes_to_offsets(sizes[codes])[bounds]

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        """Return the packed token ids of distinct words, encoding only the cache misses."""
        cache = self._remembered
        encoded = list(map(cache.get, words))
        cache_misses = {
            words[index]: index for index, ids in enumerate(encoded) if ids is None
        }
        for word, ids in self._encode_each(cache_misses):
            encoded[cache_misses[word]] = ids
            if len(word) <= _MAX_CACHED_WORD_BYTES:
                cache[word] = ids
        if len(cache) > MAX_REMEMBERED_WORDS:
            # Evict the newest entries first, since frequent words tend to be cached early.
            for _ in range(len(cache) - MAX_REMEMBERED_WORDS * 7 // 8):
                cache.popitem()
        return encoded

    def _encode_each(self, words: Collection[bytes]) -> Iterator[tuple[bytes, bytes]]:
        # Words of only a-z skip normalization and pre-tokenization, which cost more than the model.
        tokenize = self._tokenizer.model.tokenize
        for word in filter(bytes.isalpha, words):
            yield word, array(
                "i", [token.id for token in tokenize(word.decode())]
            ).tobytes()
        non_alpha_words = list(filterfalse(bytes.isalpha, words))
        for start in range(0, len(non_alpha_words), _WORDS_PER_SEQUENCE):
            chunk = non_alpha_words[start : start + _WORDS_PER_SEQUENCE]
            encoding = self._tokenizer.encode(
                list(map(bytes.decode, chunk)),
                is_pretokenized=True,
                add_special_tokens=False,
            )
            packed = array("i", encoding.ids).tobytes()
            bounds = 4 * np.searchsorted(encoding.word_ids, np.arange(len(chunk) + 1))
            yield from zip(
                chunk, (packed[low:high] for low, high in pairwise(bounds.tolist()))
            )


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase and split on whitespace and where an ASCII non-letter follows an ASCII letter."""
    data, offsets = translate_texts(texts, WHITE_SPACE_TABLE)
    is_non_space = data != SPACE
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_word_start = is_non_space.copy()
    is_word_start[1:] &= ~is_non_space[:-1] | (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    )
    content = data[is_non_space]
    starts = np.append(
        np.flatnonzero(is_word_start[is_non_space]), len(content)
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(starts), pa.py_buffer(content)]
    words = pa.Array.from_buffers(pa.binary(), len(starts) - 1, buffers)
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def broadcast_encoder(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a `TextEncoder`, which each Python worker reuses across tasks.

    `path` is a tokenizer's JSON file, by default `$TOKENIZER_DIR/word_bpe_49k.json`. Only the
    driver needs the file, and its size does not depend on the corpus.
    """
    file = (
        Path(path)
        if path
        else Path(os.environ[TOKENIZER_DIR_ENV_VAR]) / DEFAULT_TOKENIZER_FILE
    )
    return spark.sparkContext.broadcast(TextEncoder(file.read_text(encoding="utf-8")))


def compute_checksums(token_ids: pa.ListArray) -> list[int]:
    """Return the CRC-32 of each id list, serialized as little-endian unsigned 32-bit integers."""
    ids = token_ids.values.to_numpy().astype("<i4", copy=False)
    return [
        zlib.crc32(ids[start:end])
        for start, end in pairwise(token_ids.offsets.to_pylist())
    ]
