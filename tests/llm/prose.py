"""Text generators and helpers for the corpus tests. All text is synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

TEXT_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "north": "th er ing st and wh ly ed ou sh".split(),
    "south": "ción ña rr ado ll ue os ez mi ja".split(),
    "east": "ово при ски ени ать ность за ра ту ли".split(),
}

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "id label digest size count key hash slot copies group place rows _marker".split()
)


def words(seed: object, n_words: int, language: str = "north") -> list[str]:
    choices = random.Random(f"{language} {seed}").choices
    return [
        "".join(choices(SYLLABLES[language], k=choices([1, 2, 3])[0]))
        for _ in range(n_words)
    ]


def generate_prose(seed: object, n_words: int = 80, language: str = "north") -> str:
    return " ".join(words(seed, n_words, language))


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, plus one with a dot in its name."""
    return docs.withColumns(
        {name: lit("extra") for name in [*INTERNAL_COLUMN_NAMES, "a.b"]}
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
