"""Small test corpora. All texts, including the malformed ones, are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "same same same same same same same",
    "ÉCOLE école İstanbul ΟΔΟΣ ß ǅ",
    "é ́x a  b  c\u0085 d e　 f  g \nh",
    "漢字 かな 🎵🎵 \U0010ffff \x00 \x1c\x1f x�",
    "It's 12,345.6 o'clock,  isn't it?\n\n\nYes.\nNo.\r\n 'll é. a..b \n",
    "a<|endoftext|>b <|startoftext|>  <|ENDOFTEXT|> <|endoftext|>\n",
    "line\nline\n \n \nline \nline\n# * $ % & | < >\n- item...\n",
    "x" * 3_000,
    " ".join(f"w{n * n % 1009}" for n in range(30_000)),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "row",
    "found",
    "words",
    "ids",
    "block",
    "fingerprint",
    "count",
    "n",
    "leaked",
)


def random_texts(
    seed: int, count: int, vocabulary: int = 12, longest: int = 60
) -> list[str]:
    """Generate random texts from a small vocabulary so that n-grams repeat."""
    rng = random.Random(seed)
    words = [f"{rng.choice('aBcé')}{n}" for n in range(vocabulary)]
    return [
        "".join(rng.choice(words) + rng.choice("    \n.,") for _ in range(num_words))
        for num_words in rng.choices(range(longest), k=count)
    ]


def make_document_rows(texts: Iterable[str | None]) -> list[dict]:
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def make_edge_case_rows(*extra_texts: str) -> list[dict]:
    """Build rows of edge-case texts, plus a duplicate row, a negative ID and a null ID."""
    rows = make_document_rows([*EDGE_CASE_TEXTS, *extra_texts])
    return [
        *rows,
        rows[4],
        {"doc_id": -7, "text": "below zero"},
        {"doc_id": None, "text": "no id"},
    ]


def documents(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names conflict or need escaping."""
    docs_df = frame(spark, "doc_id long, text string, lang string", rows)
    return docs_df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, "dotted.name")}
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
