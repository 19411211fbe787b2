from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseload.llm import tokenizer
from caseload.llm.tokenizer import TextEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_text, token_ids, tokenizer_path

EDGE_CASE_FRAGMENTS = [
    *"aBsStl'.,<|>1 \n\u00a0\u0301\u0338Σİßé漢\x00\x1c\x85",
    "'re",
    "<|endoftext|>",
]


def load_encoder(name: str = "word_bpe_49k.json") -> TextEncoder:
    return TextEncoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return load_encoder()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=3,
    )
)
def test_token_ids_match_reference_tokenizer(encoder, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(token_ids, texts)
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encodes_edge_cases_with_tokenizers_that_drop_or_keep_whitespace(name):
    encoded = load_encoder(name).encode(pa.array(EDGE_CASE_TEXTS), end_id=7)
    assert encoded.to_pylist() == [
        [*token_ids(text, name), 7] for text in EDGE_CASE_TEXTS
    ]


def test_word_cache_is_bounded_and_does_not_affect_output(monkeypatch):
    monkeypatch.setattr(tokenizer, "MAX_REMEMBERED_WORDS", 100)
    encoder = load_encoder()
    for seed in range(3):
        text = make_text(2000, seed)
        assert encoder.encode(pa.array([text])).to_pylist() == [token_ids(text)]
        assert 0 < len(encoder._remembered) <= 100
