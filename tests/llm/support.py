"""Test helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for output and intermediate columns.
COLLIDING_COLUMN_NAMES = (
    *(
        "key",
        "part",
        "data",
        "start",
        "end",
        "word",
        "words",
        "count",
        "label",
        "score",
        "_",
    ),
    *(
        "n_words",
        "licenses",
        "repeats",
        "kept",
        "personal_data",
        "quality_score",
        "lang_pred",
    ),
    *(
        "token_ids",
        "decoded",
        "component_id",
        "item_id",
        "rank",
        "distance",
        "id",
        "vector",
    ),
)


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a corpus DataFrame from (doc_id, text) rows."""
    rows = list(rows)
    ids, texts = (
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(("int64", "string"))
    )
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with those used by the operators."""
    names = [name for name in COLLIDING_COLUMN_NAMES if name not in df.columns]
    return df.withColumns(dict.fromkeys(names, F.lit("mine")))


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of ``n_words`` random words."""
    randrange = random.Random(seed).randrange
    return " ".join(f"w{randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(table[name].to_pylist() for name in columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, matching ``collect_sorted_tuples``."""
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])
