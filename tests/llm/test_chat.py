"""Tests for chat formatting. All conversations and attachment URIs are synthetic."""

import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st

from caseload.llm import chat
from caseload.llm.chat import (
    ChatFormat,
    format_and_summarize,
    format_conversations,
    summarize_conversations,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text,
    token_ids,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

PART_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in chat.PART_FIELDS.items()
)
SCHEMA = f"conv_id bigint, turn bigint, role string, parts array<struct<{PART_SCHEMA}>>"
SPECIAL_TOKENS = [
    chat.TURN,
    chat.SAYS,
    chat.END,
    "<|image:0|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
]


def make_text_parts(*texts: str | None) -> list[dict]:
    return [{"type": "text", "text": text} for text in texts]


def expected_digests(conv_id: int | None, turns: list[tuple]) -> tuple:
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    transcript_sha, loss_sha = (
        hashlib.sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
    )
    return conv_id, len(turns), transcript_sha, len(loss_text), loss_sha


@given(
    st.lists(
        st.sampled_from([*SPECIAL_TOKENS, *"\\<|>[/s\n"]) | st.text(max_size=2)
    ).map("".join)
)
def test_escaping_covers_all_special_tokens_and_round_trips(text):
    assert not any(token in chat.escape(text) for token in SPECIAL_TOKENS)
    assert chat.unescape(chat.escape(text)) == text


def test_parts_become_ordered_placeholders(spark):
    image = {"type": "image", "uri": "cat.png", "width": 56, "height": 29}
    audio = {"type": "audio", "uri": "purr.wav", "seconds": 1.01}
    document = {"type": "document", "uri": "cats.pdf", "pages": 3}
    nan_audio = {"type": "audio", "seconds": float("nan")}
    turns = [
        (
            1,
            1,
            "assistant",
            [
                *make_text_parts("🙂 <", "|end|>"),
                document,
                None,
                {"text": "see"},
                nan_audio,
            ],
        ),
        (1, 0, "user", [image, *make_text_parts("and"), audio]),
    ]
    (row,) = format_conversations(make_df(spark, SCHEMA, turns)).collect()
    assert row.text == (
        "<|turn|>user<|says|><|image:0|>and<|audio:1|><|end|>\n"
        "<|turn|>assistant<|says|>🙂 <\\|end|><|document:2|>see<|audio:3|><|end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "🙂 <\\|end|>",
        "see",
    ]
    token_counts = [
        (attachment.uri, attachment.tokens) for attachment in row.attachments
    ]
    assert token_counts == [
        ("cat.png", 4),
        ("purr.wav", 26),
        ("cats.pdf", 768),
        (None, 256),
    ]
    for index, attachment in enumerate(row.attachments):
        assert row.text.startswith(
            f"<|{attachment.type}:{index}|>", attachment.position
        )
    assert row.n_tokens == len(token_ids(re.sub(r"<\|\w+:\d\|>", " ", row.text))) + 1054


def test_edge_case_conversations_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *SPECIAL_TOKENS,
        "".join(SPECIAL_TOKENS),
        "ends in \\",
        "ends in <",
        make_text(200_000, 0),
    ]
    roles = ["user", "assistant", None, "assistant", "tool<|says|>\n"]
    messages = [(role, text) for text in texts for role in roles]
    turns = [
        (1, n - 3, role, make_text_parts(text))
        for n, (role, text) in enumerate(messages)
    ]
    turns += [
        (None, None, "assistant", None),
        (None, 0, "user", make_text_parts("b")),
    ] * 2
    turns += [(None, 0, "user", make_text_parts("a")), (None, 0, "system", [])]
    null_id_messages = [
        ("system", ""),
        ("user", "a"),
        *[("user", "b")] * 2,
        *[("assistant", "")] * 2,
    ]

    df = with_conflicting_columns(
        make_df(spark, SCHEMA, turns[::-1]), "block", "text", "segment"
    )
    result = summarize_conversations(format_conversations(df)).collect()
    assert to_multiset(row[:5] for row in result) == to_multiset(
        [expected_digests(1, messages), expected_digests(None, null_id_messages)]
    )
    assert to_multiset(format_and_summarize(df)) == to_multiset(result)


def test_large_conversation_is_split_into_bounded_rows(spark, as_if_huge):
    messages = [
        ("assistant" if n % 2 else "user", make_text(10, n)) for n in range(600)
    ]
    turns = [
        (1, n, role, make_text_parts(text)) for n, (role, text) in enumerate(messages)
    ]
    chat_format = ChatFormat(block_turns=50, segment_chars=1000)
    formatted = format_conversations(make_df(spark, SCHEMA, turns), chat_format)
    rows = formatted.collect()
    assert (
        len({row.block for row in rows}) == 12
        and max(len(row.text) for row in rows) < 1100
    )
    (summary,) = summarize_conversations(formatted).collect()
    assert summary[:6] == (
        *expected_digests(1, messages),
        sum(len(row.text) for row in rows),
    )
    assert format_and_summarize(
        make_df(spark, SCHEMA, turns), chat_format
    ).collect() == [summary]


def test_empty_input_returns_no_rows(spark):
    assert (
        summarize_conversations(
            format_conversations(make_df(spark, SCHEMA, []))
        ).collect()
        == []
    )
