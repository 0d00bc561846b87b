"""Synthetic test documents and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t",
    "One",
    "one",
    "  two   Words\r\n",
    "no break spaces ÄÖÜ äöü İı ß",
    "日本語のテキスト。🙂🙃 \x00 �",
    "a b c d e",
    "a " * 300,
    "x" * 5_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "word bits key copies spans entry block shard size node digest count Row _salt".split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_COLUMNS = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER))


def prose(rng: random.Random, num_words: int) -> str:
    """Generate random sentences and paragraphs of synthetic words."""
    syllables = ["ba", "de", "fi", "go", "ku", "lä", "me", "no", "pe", "ri", "so", "tu"]
    separators = rng.choices([" ", ". ", ".\n"], [20, 2, 1], k=num_words)
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) + sep for sep in separators
    ).strip()


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(id, text[, source])`` rows, adding columns to expose name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(_COLUMNS.names, row)) for row in rows], _COLUMNS
    )
    extra_cols = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return spark.createDataFrame(table).repartition(partitions).withColumns(extra_cols)


def label_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    labels, edges = {node: node for node in ids}, list(edges)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
