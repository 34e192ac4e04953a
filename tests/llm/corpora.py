"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

SYLLABLES = "ka lo mi nu pe ra si to vu ze bö çi".split()

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """
    row size shard slot slice weight text_hash score predicted start end bytes rank node bucket root
    length piece ids offset rate copy draw run secrets rules words file hits id one vector label
""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words of one to four syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that test name collisions."""
    return add_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def create_embeddings_df(
    spark: SparkSession, rows: list[tuple], element_type: str = "double"
) -> DataFrame:
    """Create a (vec_id, embedding) DataFrame with extra columns that test name collisions."""
    return add_conflicting_columns(
        table(spark, rows, f"vec_id long, embedding array<{element_type}>")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in `CONFLICTING_COLUMNS`, plus one with a dotted name."""
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )
