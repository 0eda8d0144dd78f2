"""Small synthetic corpora covering the edge cases that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "all count digest document edits fingerprint keep_id kept key label leaks n_hit n_tokens "
    "n_words owner piece_ids row score spans text_key tree variant"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "one",
    "Two words",
    "  spaced   out\r\n\r\nlines ",
    "ÉCOLE Straße İstanbul K no break 千と千尋 😀 ▁marked \x00 <s> <|endoftext|>",
    "école straße İstanbul K no break 千と千尋 😀 ▁marked \x00 <s> <|endoftext|>",
    "again " * 300,
]
_SYLLABLES = "ba ko ri te lu mán so vi de ür pa no".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word.title() + "." if rng.random() < 0.1 else word for word in words
    )


def make_edge_case_rows() -> list[Row]:
    """Build duplicate texts, ids and rows, plus shared passages, a very long text and null ids."""
    passage = generate_text(1, 60)
    long_text = generate_text(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(100 + n, 20 + 7 * n) for n in range(12)],
        *[
            f"{generate_text(200 + n, 5 * n)} {passage}\n{generate_text(300 + n, 9)}"
            for n in range(4)
        ],
        *[generate_text(3, 400)] * 3,
        generate_text(3, 400).replace("ko", "KO"),
        generate_text(3, 400) + " appended",
        long_text,
        f"{long_text[90_000:]} {generate_text(4, 30)}",
        *EDGE_CASE_TEXTS[-3:],
    ]
    null_id_rows = [
        (None, passage),
        (None, None),
        (None, generate_text(5, 30)),
        (None, generate_text(5, 30)),
    ]
    duplicate_id_rows = [(900, generate_text(6, 50))] * 3 + [
        (901, generate_text(7, 40)),
        (901, generate_text(8, 40)),
    ]
    case_variants = [
        (902, generate_text(9, 40)),
        (902, generate_text(9, 40).replace("ba", "BA")),
    ]
    return [
        *enumerate(texts),
        *null_id_rows,
        *duplicate_id_rows,
        *case_variants,
        (-(2**63), generate_text(8, 20)),
    ]


def make_documents_table(rows: Iterable[Row]) -> pa.Table:
    """Build a `documents` table with null values and extra columns to test name collisions."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array(
            [("en", "fr", None)[n % 3] for n in range(len(rows))], pa.string()
        ),
        "source": pa.array([("a", None)[n % 2] for n in range(len(rows))], pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for _, text in rows], pa.int64()
        ),
    }
    return pa.table(
        columns
        | {
            name: pa.array(["x"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        }
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    return spark.createDataFrame(make_documents_table(rows))


def write_tables(data_dir: Path, rows: list[Row]) -> str:
    """Write `documents` plus edge-case `benchmark` and `labels` tables, all empty if `rows` is."""
    items = [
        (7, generate_text(1, 25)),
        (10, "two WORDS!"),
        (10, "one"),
        (None, generate_text(6, 12)),
    ]
    items = [*items, items[0], (3, None), (4, "?!")][: len(rows)]
    ids = [doc_id for doc_id, _ in rows]
    labels = pa.array([(1, 1, 0, None)[n % 4] for n in range(len(rows))], pa.int32())
    tables = {
        "documents": make_documents_table(rows),
        "benchmark": make_documents_table(items)
        .select(["doc_id", "text"])
        .rename_columns(["item_id", "text"]),
        "labels": pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "quality": labels, "toxic": labels}
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str) -> list[Row]:
    documents = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
