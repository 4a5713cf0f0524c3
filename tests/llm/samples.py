"""Small test corpora. All prose, low-quality text and benchmark items are synthetic."""

import random
from collections.abc import Iterable, Mapping
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé wa xi yo zü".split()
_WORDS = [
    "".join(parts) for size in (2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_FUNCTION_WORDS = "the of and to in is that for".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "digest row rank count kept keep_id group_size score block node spans ids chosen_id weight in_target".split()


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        rng.choice(_FUNCTION_WORDS if rng.random() < 0.3 else _WORDS)
        for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = rng.choice(_WORDS)
    return " ".join(words)


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign IDs to texts, then append null and blank texts, a duplicate row, an ID with two texts and a null ID."""
    rows = list(enumerate(texts))
    blank_rows = [(-1, None), (-2, ""), (-3, " \n")]
    return [
        *rows,
        *blank_rows,
        rows[0],
        (-4, "lesser text"),
        (-4, "the greater"),
        (None, "no id"),
    ]


def by_id(rows: Iterable[tuple[int | None, str | None]]) -> dict[int, str]:
    """Map each non-null ID, in sorted order, to its lexicographically greatest text. Null text counts as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], columns: Mapping[str, str]
) -> DataFrame:
    schema = pa.schema(columns)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with extra columns that collide with the operators' internal names."""
    return make_dataframe(
        spark, rows, {"doc_id": "int64", "text": "string"}
    ).withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("x")))
