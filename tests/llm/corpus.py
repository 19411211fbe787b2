"""Small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two  WORDS\n",
    "ÉLAN élan İstanbul ΟΔΟΣ Straße e\u0301 no\u00a0break wide\u3000space unit\x1fseparator",
    "it's DON'T we'll ''s x86_64 1,024.50 a<\u0338b 漢字かな 🙂🙂 nul\x00byte",
    "x" * 5000,
]


def words(count: int, seed: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def make_text(count: int, seed: int, vocabulary: int = 5000) -> str:
    return " ".join(words(count, seed, vocabulary))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one with a dot in its name."""
    return df.withColumns(
        dict.fromkeys([*names, "_hash", "_salt", "odd.name"], lit("extra"))
    )


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def token_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids
