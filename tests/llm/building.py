"""Builders for small test corpora. All texts, pages and chat turns are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "conversations": {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    },
}

# Operator output and intermediate column names, added to every test table to expose collisions.
CONFLICTING_COLUMNS = (
    "block component_id content copy_no count digest fingerprint held_out host language node part "
    "payload place position rank row score seed size start taken target weight width words"
).split()

SYLLABLES = {
    "en": "th an er ing wh ou sh ly".split(),
    "de": "sch ung keit ei ü ß zu pf".split(),
    "fr": "eau é que oi ç è eux ment".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "A",
    "É é\x0bX\x0cx",
    "a b   c",
    "🙂 \x00 ٣",
    "a a a a a",
]


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build the named table in Arrow, padding short rows with nulls."""
    columns = {
        column: pa.array([row[i] if i < len(row) else None for row in rows], dtype)
        for i, (column, dtype) in enumerate(SCHEMAS[name].items())
    }
    return pa.table(
        columns
        | dict.fromkeys(CONFLICTING_COLUMNS, pa.array(["x"] * len(rows), pa.string()))
    )


def table(
    spark: SparkSession, name: str, rows: list[tuple], partitions: int = 2
) -> DataFrame:
    """Create a DataFrame from rows of the named table."""
    return spark.createDataFrame(make_arrow_table(name, rows)).coalesce(partitions)


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write every table to ``folder`` as Parquet. Unspecified tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(tables_dir: str, name: str) -> list[tuple]:
    """Read a Parquet table as a list of tuples."""
    arrow_table = pq.read_table(
        Path(tables_dir, f"{name}.parquet"), columns=list(SCHEMAS[name])
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def run_duckdb_query(sql: str, name: str, rows: list[tuple]) -> list[tuple]:
    """Run a SQL query against a single table in DuckDB and return the result rows."""
    with duckdb.connect() as connection:
        connection.register(
            name, make_arrow_table(name, rows).select(list(SCHEMAS[name]))
        )
        return connection.sql(sql).fetchall()


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate random words in a synthetic language."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def find_connected_components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
