"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = ("ba", "ce", "di", "fo", "gu", "ha", "je", "ki", "lo", "mu", "na", "pé")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "İSTANBUL Ünï\u00a0code 井 \U0001f600\x00",
    "a\r\nb\n\nb\n",
]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]
    columns = [list(column) for column in zip(*rows)] or [[] for _ in names]
    return spark.createDataFrame(pa.table(dict(zip(names, columns))), schema)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "labels", "benchmark", "pages"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()
