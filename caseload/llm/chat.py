"""Format multimodal conversations as training text with a loss mask and attachments.

Each turn is serialized as `<|turn|>role<|says|>content<|end|>` followed by a newline. Images, audio
and documents become numbered placeholders such as `<|image:0|>`. Anything in a role or text that
resembles a control token, including those of other common chat templates, is backslash-escaped.
Escaping is reversible and prevents text from injecting a turn.
"""

import hashlib
import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, floor, lit, struct

from caseload.llm.batches import (
    TEXT_BYTES_PER_CHUNK,
    Batches,
    to_column_batches,
    iter_dicts,
    map_batches,
)
from caseload.llm.tokenizer import broadcast_encoder
from caseload.operators.skew import transform_with_skew_handling

TURN = "<|turn|>"
SAYS = "<|says|>"
END = "<|end|>\n"

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
FORMATTED_SCHEMA = (
    "conv_id bigint, block bigint, segment int, n_turns int, text string,"
    " loss_spans array<struct<start int, end int>>,"
    " attachments array<struct<type string, uri string, position int, tokens bigint>>,"
    " n_tokens bigint"
)
SUMMARY_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint, n_attachments bigint, n_tokens bigint"
)

_CONTROL_TOKEN_PATTERN = re.compile(r"\\|<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile("(.*?)".join(map(re.escape, (TURN, SAYS, END))), re.DOTALL)


@dataclass(frozen=True)
class ChatFormat:
    """Settings for loss masking, attachment token counts and row size limits.

    An image costs one token per square patch of side `patch_pixels`. An attachment with a null,
    non-positive or non-finite size costs `unsized_tokens`. A conversation produces one row unless
    its turn numbers span multiple blocks of `block_turns` or its text exceeds `segment_chars`, in
    which case it is split at turn boundaries into independently formatted rows.
    """

    learned_roles: tuple[str, ...] = ("assistant",)
    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    unsized_tokens: int = 256
    block_turns: int = 1024
    segment_chars: int = 1 << 20


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a "text", "image", "audio" or "document" part struct from a subset of `PART_FIELDS`."""
    values = {"type": lit(part_type), **fields}
    return struct(
        *(
            lit(values.get(name)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def escape(text: str) -> str:
    return _CONTROL_TOKEN_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = ChatFormat(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and a `parts` array into `FORMATTED_SCHEMA` rows.

    `loss_spans` holds the code point offsets of text parts from `learned_roles`. `attachments` is
    in placeholder order, and `n_tokens` is the token count with every placeholder expanded.

    Null roles, texts and parts are treated as empty, and parts of null or unknown type as text.
    Rows with a null conv_id form one conversation. Null turn numbers sort last, ties are broken by
    role and then content, and duplicate rows are kept. Other columns are ignored. Empty input
    produces empty output.
    """
    encoder = broadcast_encoder(turns_df.sparkSession, tokenizer_path)
    return _shuffle_and_format(turns_df, chat_format, encoder, "conv_id", "block")


def summarize_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse each formatted conversation into one `SUMMARY_SCHEMA` row for validation.

    `turns_sha256` hashes each turn's role and content, each followed by a newline. `loss_sha256`
    hashes the text covered by the loss mask. Both use unescaped text. A digest must be computed
    sequentially, so a single task streams all rows of a conversation.
    """
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("block"), "segment"
    )
    return map_batches(sorted_df, _summarize_batches, SUMMARY_SCHEMA)


def format_and_summarize(
    turns_df: DataFrame,
    chat_format: ChatFormat = ChatFormat(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Format and summarize conversations, using a single shuffle for all but oversized ones."""
    encoder = broadcast_encoder(turns_df.sparkSession, tokenizer_path)
    return transform_with_skew_handling(
        turns_df,
        ["conv_id"],
        ordinary=lambda df: map_batches(
            _shuffle_and_format(df, chat_format, encoder, "conv_id"),
            _summarize_batches,
            SUMMARY_SCHEMA,
        ),
        oversized=lambda df: summarize_conversations(
            format_conversations(df, chat_format, tokenizer_path)
        ),
    )


class _TurnFormatter:
    """Visitor that serializes the parts of consecutive turns into a single string."""

    def __init__(self, chat_format: ChatFormat):
        self._format = chat_format
        self._written: list[str] = []
        self._without_placeholders: list[str] = []
        self._pending_text: list[str] = []
        self._learned = False
        self.length = self.turns = 0
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[tuple[str, str | None, int, int]] = []

    def visit_turn(
        self, role: str | None, parts: Iterable[Mapping | None] | None
    ) -> None:
        self._learned = role in self._format.learned_roles
        self._write(TURN + escape(role or "") + SAYS)
        for part in filter(None, parts or ()):
            self._VISITS.get(part["type"], _TurnFormatter.visit_text)(self, part)
        self._close_text()
        self._write(END)
        self.turns += 1

    def visit_text(self, part: Mapping) -> None:
        # Escape adjacent text parts together, since a control token could be split across them.
        self._pending_text.append(part.get("text") or "")

    def visit_image(self, part: Mapping) -> None:
        patch_cols, patch_rows = (
            math.ceil(_get_part_size(part, dim) / self._format.patch_pixels)
            for dim in ("width", "height")
        )
        self._attach(part, patch_cols * patch_rows)

    def visit_audio(self, part: Mapping) -> None:
        self._attach(
            part,
            math.ceil(_get_part_size(part, "seconds") * self._format.tokens_per_second),
        )

    def visit_document(self, part: Mapping) -> None:
        self._attach(part, _get_part_size(part, "pages") * self._format.tokens_per_page)

    _VISITS = {"image": visit_image, "audio": visit_audio, "document": visit_document}

    def text(self, placeholders: bool = True) -> str:
        return "".join(self._written if placeholders else self._without_placeholders)

    def _attach(self, part: Mapping, n_tokens: int) -> None:
        self._close_text()
        placeholder = f"<|{part['type']}:{len(self.attachments)}|>"
        n_tokens = n_tokens or self._format.unsized_tokens
        self.attachments.append((part["type"], part.get("uri"), self.length, n_tokens))
        self._write(placeholder, counted_as=" ")

    def _close_text(self) -> None:
        text, self._pending_text = escape("".join(self._pending_text)), []
        if text and self._learned:
            self.loss_spans.append((self.length, self.length + len(text)))
        self._write(text)

    def _write(self, text: str, counted_as: str | None = None) -> None:
        self._written.append(text)
        self._without_placeholders.append(counted_as or text)
        self.length += len(text)


def _get_part_size(part: Mapping, field: str) -> float:
    value = part.get(field) or 0
    return value if 0 < value < 2**31 else 0


def _shuffle_and_format(
    turns_df: DataFrame,
    chat_format: ChatFormat,
    encoder: Broadcast,
    *partition_cols: str,
) -> DataFrame:
    block = floor(col("turn") / chat_format.block_turns).alias("block")
    sorted_df = (
        turns_df.select(col("conv_id").cast("bigint"), block, "turn", "role", "parts")
        .repartition(*partition_cols)
        .sortWithinPartitions("conv_id", asc_nulls_last("turn"), "role", "parts")
    )
    return map_batches(
        sorted_df, partial(_format, chat_format, encoder), FORMATTED_SCHEMA
    )


def _build_segments(
    chat_format: ChatFormat, batches: Batches
) -> Iterator[tuple[tuple, _TurnFormatter]]:
    for key, turns in groupby(iter_dicts(batches), itemgetter("conv_id", "block")):
        segment_index = 0
        segment = _TurnFormatter(chat_format)
        for turn in turns:
            if segment.length >= chat_format.segment_chars:
                yield (*key, segment_index), segment
                segment_index = segment_index + 1
                segment = _TurnFormatter(chat_format)
            segment.visit_turn(turn["role"], turn["parts"])
        yield (*key, segment_index), segment


def _format(chat_format: ChatFormat, encoder: Broadcast, batches: Batches) -> Iterator:
    def with_token_counts(
        segments: list[tuple[tuple, _TurnFormatter]],
    ) -> Iterator[tuple]:
        texts = pa.array([segment.text(placeholders=False) for _, segment in segments])
        token_counts = encoder.value.encode(texts).value_lengths().to_pylist()
        for (key, formatter), text_tokens in zip(segments, token_counts):
            total_tokens = text_tokens + sum(
                attachment[-1] for attachment in formatter.attachments
            )
            yield *key, formatter.turns, formatter.text(), formatter.loss_spans, formatter.attachments, total_tokens

    buffer, buffered_chars = [], 0
    for key, segment in _build_segments(chat_format, batches):
        buffer.append((key, segment))
        buffered_chars += segment.length
        if buffered_chars >= TEXT_BYTES_PER_CHUNK:
            yield from to_column_batches(with_token_counts(buffer))
            buffer, buffered_chars = [], 0
    if buffer:
        yield from to_column_batches(with_token_counts(buffer))


def _summarize_batches(batches: Batches) -> Iterator:
    conversations = groupby(iter_dicts(batches), itemgetter("conv_id"))
    return to_column_batches(
        (conv_id, *_summarize_segments(segments)) for conv_id, segments in conversations
    )


def _summarize_segments(segments: Iterable[Mapping]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_attachments = n_tokens = 0
    for segment in segments:
        text = segment["text"]
        for role, content in _TURN_PATTERN.findall(text):
            turns_hash.update(f"{unescape(role)}\n{unescape(content)}\n".encode())
            n_turns += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(text[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(text)
        n_attachments += len(segment["attachments"])
        n_tokens += segment["n_tokens"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_attachments,
        n_tokens,
    )
