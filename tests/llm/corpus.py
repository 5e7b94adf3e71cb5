"""Small synthetic corpora for the tests."""

from __future__ import annotations

import os
import random
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.llm.files import new_file

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row chunk n_tokens tokens cell chance topic probability weight score fingerprint component_id "
    "seed start end ranges words ids shard count listed_id draw _draw toxic sentences a.b"
).split()

_SYLLABLES = "ba be ko ku la li ma mo ne nu pa pe ra ri sa so ta tu ve wi".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate ``num_words`` synthetic words. Texts with different seeds share no long n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def create_df(spark: SparkSession, rows: list[tuple], schema: pa.Schema) -> DataFrame:
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def make_edge_case_rows() -> list[tuple]:
    """Return documents that cover edge cases.

    Includes nulls in every column; empty, blank and very long texts; and duplicate rows and IDs.
    """
    return [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \t\r\n ", "en", None),
        (None, generate_text(70, 1), "en", "b"),
        (None, None, None, None),
        (4, generate_text(80, 2), "de", "b"),
        (4, generate_text(80, 2), "de", "b"),
        (5, generate_text(80, 2), "de", "a"),
        (6, generate_text(30, 3), "de", "a"),
        (6, generate_text(30, 4), "de", "a"),
        (-7, generate_text(30_000, 5), "en", "a"),
        (
            2**63 - 1,
            "Ünï ΣΟΦΟΣ İ 漢字かな 🙂\x00 e\u0301\u00a0<|endoftext|> it's",
            "fr",
            "c",
        ),
    ]


@contextmanager
def new_file_of_a_lost_executor(*arguments: str) -> Iterator[tuple]:
    """Test double for ``new_file`` that fails a task's first attempt after its file is written."""
    with new_file(*arguments) as opened_file:
        yield opened_file
    if TaskContext.get().attemptNumber() == 0:
        raise OSError("made-up loss of an executor")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply ``num_edits`` random word substitutions, deletions or insertions to the text."""
    rng, words = random.Random(seed), text.split()
    for position in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        new_word = f"x{rng.randrange(10**6)}"
        words[position : position + 1] = rng.choice(
            [[new_word], [], [new_word, words[position]]]
        )
    return " ".join(words)
