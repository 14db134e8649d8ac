"""Small synthetic corpora for the tests."""

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "count",
    "size",
    "digest",
    "key",
    "row",
    "start",
    "copies",
    "label",
    "col",
    "a.b",
)

SYLLABLES = {
    "en": ("th", "ing", "er", "wh", "ly", "and", "ed", "sh"),
    "de": ("sch", "ung", "keit", "ü", "pf", "ein", "ge", "tz"),
    "fr": ("eau", "é", "que", "oi", "aux", "ç", "ment", "è"),
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate random pseudo-words from the syllables of the given language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def table(rows: Sequence[str | None | dict]) -> pa.Table:
    """Build an Arrow table with all conflicting columns; ``doc_id`` defaults to the row index."""
    rows = [row if isinstance(row, dict) else {"text": row} for row in rows]
    arrow_table = pa.Table.from_pylist(
        [{"doc_id": i} | row for i, row in enumerate(rows)], DOCUMENT_SCHEMA
    )
    for name in CONFLICTING_COLUMN_NAMES:
        arrow_table = arrow_table.append_column(
            name, pa.array(["extra"] * len(rows), pa.string())
        )
    return arrow_table


def documents(
    spark: SparkSession, rows: Sequence[str | None | dict], parts: int = 3
) -> DataFrame:
    """Create a DataFrame from ``table(rows)`` with ``parts`` partitions."""
    return spark.createDataFrame(table(rows)).repartition(parts)


def write_documents(path, rows: Sequence[str | None | dict]) -> str:
    """Write ``table(rows)`` to ``<path>/documents.parquet`` and return the data directory."""
    pq.write_table(table(rows), f"{path}/documents.parquet")
    return str(path)


def collect_by_doc_id(result_df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that IDs are unique."""
    rows = result_df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def read_texts(data_dir: str) -> dict[int, str]:
    """Read all document texts keyed by ``doc_id``, replacing nulls with empty strings."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}
