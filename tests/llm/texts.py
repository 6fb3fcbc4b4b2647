"""Synthetic texts and shared helpers for the corpus tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spokehouse.sources.tables import create_metadata_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "Two words",
    "TWO  words",
    "  leading and trailing  \n",
    "It's 12,345.6 o'clock; they'd've gone!!  Really?\r\n\r\n\tYes.",
    "no\u00a0break \u00a0 thin\u2009 wide\u3000 next\u0085 line\u2028 ogham\u1680 end\x1c \x00 x",
    "ÉCOLE école e\u0301cole İstanbul ΟΔΟΣ straße \u0301mark ﬁ ①",
    "中文没有空格所以是一个词。日本語も。😀👩‍👩‍👧 \U000e0041",
    "a<|endoftext|>b <|endoftext|> c\n<|startoftext|><|ENDOFTEXT|> <s>",
    "1234 5678 ... $$$ ### | <>",
    "same line\nsame line\n\n\nsame line \nsame line",
]

# Column names that the operators use for outputs and intermediate results.
_CONFLICTING_COLUMNS = (
    "count",
    "row",
    "score",
    "kept",
    "found",
    "length",
    "ids",
    "digest",
    "size",
    "signals",
    "host",
    "tokens",
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi tu ra ne so vi"
) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.choice((1, 1, 2, 3, 4, 4))))
        for _ in range(num_words)
    )
    return " ".join(word + ("." if rng.random() < 0.12 else "") for word in words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in _CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, with up to three partitions and extra conflicting columns."""
    return with_conflicting_columns(
        create_metadata_table(spark, rows, "doc_id BIGINT, text STRING").coalesce(3)
    )
