"""Small synthetic corpora for tests."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

_SYLLABLES = "ba ke mi no su ta re li po du ña çé".split()

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    *"chunk chunks count digest document found item kept label length matches n_words offset part".split(),
    *"rank recipe score sequence_id size spans start text_sha256 toxic verdict whole _salt".split(),
)


def prose(n_words: int, seed: object) -> str:
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(n_words)
    )


def make_near_duplicate(text: str, n_edits: int, seed: object) -> str:
    """Return a copy of `text` with `n_edits` randomly chosen words replaced."""
    rng, words = Random(str(seed)), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


LONG_TEXT = prose(170_000, "long")

EDGE_CASE_ROWS = [
    (9_001, None),
    (9_002, ""),
    (9_003, " \t\r\n\v\f "),
    (9_004, "one"),
    (
        9_005,
        "nul\0byte no\N{NO-BREAK SPACE}break ÉCOLE 😀 e\N{COMBINING ACUTE ACCENT} 中文",
    ),
    (9_006, LONG_TEXT),
    (9_007, "x" * 70_000),
    (9_008, "a row that is there twice, word for word"),
    (9_008, "a row that is there twice, word for word"),
    (9_009, "the first text of an id"),
    (9_009, "the second text that it has"),
    (None, "a row without an id"),
    (None, None),
    (-(2**63), "the least id"),
    (2**63 - 1, "the greatest id"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, with extra columns to test for name collisions."""
    docs = create_df(spark, "doc_id bigint, text string", rows)
    return docs.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    )


def with_conflicting_columns(rows: Iterable[tuple]) -> list[tuple]:
    """Extend each row with the extra column values that `documents` adds."""
    return [(*row, *(f"own {name}" for name in CONFLICTING_COLUMNS)) for row in rows]
