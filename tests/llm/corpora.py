"""Small synthetic test corpora and a reference word tokenizer."""

from __future__ import annotations

import re
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "kept",
    "shard",
    "epoch",
    "draw",
    "block",
    "others",
    "_range",
    "_salt",
    "a.b",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed, num_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéfghijklmnOP", k=rng.randint(2, 11)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, unusual and very long texts, and duplicate ids and rows."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n\x0b\x0c", None),
        (4, "one", "b"),
        (5, "ONE ", "b"),
        (6, "no break \U0001f600 é \x00 ΑΣ <|endoftext|> it's #1 & co.", "é"),
        (7, generate_text("long", 30_000), "a"),
        (8, "x" * 50_000, "b"),
        (9, generate_text("twice", 40), "b"),
        (9, generate_text("twice", 40), "b"),
        (9, generate_text("same id", 40), None),
        (None, generate_text("no id", 40), "a"),
        (None, generate_text("no id either", 40), "Z"),
        (None, None, None),
        (-3, generate_text("negative", 25) + "\n", "Z"),
        (2**62 + 1, generate_text("negative", 25) + "\n", "a"),
    ]


def documents(spark, rows, partitions: int = 3, clashing: bool = False):
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) tuples; `clashing` adds `CONFLICTING_COLUMNS`."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows],
        DOCUMENT_SCHEMA,
    )
    return arrow_to_df(spark, table, partitions, clashing)


def arrow_to_df(spark, table: pa.Table, partitions: int = 3, clashing: bool = False):
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, in the same order as `collect_sorted_tuples`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
