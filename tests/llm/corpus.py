"""Small synthetic test corpora, including the edge cases that every operator must handle."""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi né su ta ve zö".split()
VOCABULARY = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in ("", *SYLLABLES)]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "One two",
    "a a a a a a a",
    "É é É É x\x00y \U0001fae8 漢字 ▁ <s>",
    "same line\nsame line\n\n\nsame line\r\n \n ",
    "# ** $5 % & | <b>",
]


def generate_text(rng: Random, n_words: int) -> str:
    """Generate `n_words` synthetic words, grouped into sentences with a few sentences per line."""
    words = rng.choices(VOCABULARY, k=n_words)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1], k=n_words)
    return (
        "".join(word + sep for word, sep in zip(words, separators)).strip(" ,.\n") + "."
    )


def documents(spark: SparkSession, rows: list, id_col: str = "doc_id") -> DataFrame:
    """Create an `(id, text)` DataFrame in up to two partitions. Ids default to the row index."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    ids, texts = zip(*pairs) if pairs else ((), ())
    table = pa.table(
        {id_col: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal "mine" column for each of `names`, plus one whose name contains a dot."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "my.notes")})
