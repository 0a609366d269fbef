"""Fixtures for the corpus operator tests. All texts are synthetic."""

import random
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names used by the operators, added to every input to expose name collisions.
CONFLICTING_COLUMNS = """
    block bucket component count deleted draw epoch floor guess held_out host kept key matches node
    original outline page path payload pos proposals rank repeats row score serial shard size sketch
    spans stratum target tokenizer toxic vector verdict weight word
    best bin collapsed content depth digest document found offset place runs slot top uri
""".split()

_SYLLABLES = "ba do fi gu ka le mi no pu ra se ti vo za".split()


@pytest.fixture
def cluttered(frame) -> Callable[[str, list], DataFrame]:
    """Like ``frame``, but add extra columns whose names collide with the operators' columns."""

    def create_df(schema: str, rows: list) -> DataFrame:
        df = frame(schema, rows)
        return df.withColumns(
            {
                name: F.lit("extra")
                for name in CONFLICTING_COLUMNS
                if name not in df.columns
            }
        )

    return create_df


@pytest.fixture
def documents(cluttered) -> Callable[[list], DataFrame]:
    """Return a documents factory taking tuples of (doc_id, text[, lang, source, n_chars])."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return lambda rows: cluttered(schema, list(rows))


@pytest.fixture
def prose() -> Callable[[int], str]:
    """Return a function that generates a new text of ``n_words`` random words on each call."""
    rng = random.Random(7)
    return lambda n_words: " ".join(
        "".join(rng.choices(_SYLLABLES, k=3)) for _ in range(n_words)
    )
