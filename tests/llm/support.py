"""Synthetic text, edge-case data and helpers for the corpus operator tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import require_generated_data, to_tuples, write_rows
from twinarm.llm.tables import SCHEMAS
from twinarm.session import create_local_dataframe
from twinarm.sources.inputs import input_path

_SYLLABLES = "an ble con de er ful ing la men no or pre ra sion ter un ve with".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "\x00",
    "\ufeffé 中文 😀\xa0\u2028\x85\x1c end",
    "a" * 200_000,
    "la " * 60_000,
]


def random_words(seed: int, num_words: int) -> list[str]:
    """Return `num_words` random words from the vocabulary."""
    return random.Random(seed).choices(VOCABULARY, k=num_words)


def random_text(seed: int, num_words: int = 80) -> str:
    """Return `num_words` random words joined by spaces."""
    return " ".join(random_words(seed, num_words))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def sha256(text: str) -> str:
    """Return the lowercase hex SHA-256 digest of the UTF-8 encoded text."""
    return hashlib.sha256(text.encode()).hexdigest()


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    doc_ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a `(doc_id, text)` DataFrame. IDs are sequential from 0 unless provided."""
    return create_local_dataframe(
        spark,
        enumerate(texts) if doc_ids is None else zip(doc_ids, texts),
        "doc_id bigint, text string",
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses."""
    return df.withColumns({name: F.lit("clash") for name in names})


def read_generated_rows(
    table: str, *columns: str, scale: str = "sf0.001"
) -> list[tuple]:
    """Read the given columns of a generated table as row tuples."""
    return to_tuples(
        pq.read_table(
            input_path(require_generated_data(scale), table), columns=list(columns)
        )
    )


def write_corpus(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write the corpus tables to `data_dir` and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_rows(input_path(str(data_dir), name), tables.get(name, []), schema)
    return str(data_dir)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without executing the query."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the DataFrame's physical plan executes no Python code."""
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", get_physical_plan(df))


def format_spans(spans: Iterable[tuple[str, int, int]]) -> str:
    """Serialize spans in the report format: comma-separated `kind:start:end` entries."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
