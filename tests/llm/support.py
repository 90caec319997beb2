"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Callable, Hashable, Iterable, Mapping
from itertools import combinations
from pathlib import Path
from string import ascii_lowercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
}

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "node",
    "bucket",
    "start",
    "words",
    "key",
    "score",
    "spans",
    "line",
    "found",
    "a.b",
)

EDGE_CASE_TEXTS = {
    -5: None,
    -4: "",
    -3: " \n\t\n",
    -2: "?!…",
    -1: "É\x00😀 漢字",
    2**40: "x" * 200_000,
}


def generate_words(seed: Hashable, num_words: int) -> list[str]:
    rng = random.Random(repr(seed))
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(num_words)
    ]


def generate_text(seed: Hashable, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def create_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Build a documents DataFrame with conflicting columns, a duplicate first row and a null row."""
    rows = [*texts.items(), *list(texts.items())[:1], (None, None)] if texts else []
    table = pa.table({"doc_id": [r[0] for r in rows], "text": [r[1] for r in rows]})
    extra_columns = [f"'other' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(table, "doc_id long, text string").selectExpr(
        "*", *extra_columns
    )


def index_by_doc_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by `doc_id`, asserting that rows sharing an ID are equal."""
    rows_by_id: dict[int, Row] = {}
    for row in df.collect():
        assert rows_by_id.setdefault(row["doc_id"], row) == row
    return rows_by_id


def write_corpus(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables as Parquet and return the directory. Omitted columns are null."""
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_column(data_dir: str, table_name: str, column: str) -> dict:
    """Read a column into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def run_corpus_sql(data_dir: str, statement: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.execute(statement).fetchall()


def find_connected_components(nodes: Iterable, has_edge: Callable) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    labels = {node: node for node in nodes}
    for left, right in combinations(list(labels), 2):
        if labels[left] != labels[right] and has_edge(left, right):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = {
                node: min_label if label == max_label else label
                for node, label in labels.items()
            }
    return labels
