"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CLASHING_NAMES = (
    """row key repeat text_hash digest content count counts kept score slot position
    stream size block weight selected node component group start length ids shard chunk payload
    matches n_words toxic origin limit _draw _lane""".split()
)

_FUNCTION_WORDS = "the of and to in is that for".split()
_SYLLABLES = "ka lo mi nu pe ra si to vu we".split()


def generate_prose(seed: int, num_words: int = 80) -> str:
    """Generate text with common function words, a long tail of others, and a few line breaks."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(
            _SYLLABLES[int(digit)] for digit in str(int(10 ** rng.uniform(1, 3.3)))
        )

    return "".join(
        generate_word() + rng.choice(" " * 19 + "\n") for _ in range(num_words)
    ).strip()


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None, lower: bool = True) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters by default."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def documents(spark: SparkSession, rows: Iterable[tuple], tasks: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows with optional ``lang`` and ``source``."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return make_df(spark, DOCUMENTS_SCHEMA, padded_rows).repartition(tasks)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return docs.select(
        "*", *(lit(name).alias(name) for name in [*CLASHING_NAMES, "a.b"])
    )


def write_corpus(folder: Path, docs: DataFrame, labels: Iterable[tuple] = ()) -> str:
    """Write the ``documents`` and ``labels`` input tables for the corpus queries."""
    docs.write.parquet(f"{folder}/documents.parquet")
    labels_df = make_df(
        docs.sparkSession, "doc_id long, quality int, toxic int", labels
    )
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


# Nulls in every column, empty and very long texts, ties, duplicate rows and duplicate ids.
EDGE_CASE_ROWS = [
    *(
        (doc_id, generate_prose(doc_id), "en", f"site{doc_id % 3}")
        for doc_id in range(10, 40)
    ),
    (1, None, "en", "site0"),
    (2, "", None, None),
    (3, " \t\r\n\v\f ", "en", "site1"),
    (4, "one", "xx", "site2"),
    (5, "Two  words", "en", None),
    (6, "two words\n", "en", "site0"),
    (7, generate_prose(7, 30_000), "en", "site1"),
    (8, "x" * 20_000, "en", "site2"),
    (9, "Ünïcödé İ K 한국어 😀 a b  c \x00 \x1c d\u0085e <|endoftext|>", "de", "site0"),
    (40, generate_prose(10), "en", "site0"),
    (41, generate_prose(10).replace(" ", " \t"), None, "site1"),
    (42, generate_prose(42, 200), "en", "site1"),
    (42, generate_prose(42, 200), "en", "site1"),
    (42, generate_prose(43), "en", "site2"),
    (44, replace_words(generate_prose(42, 200), 1, 44), "en", "site2"),
    (
        45,
        "CC BY, cc-by; All  rights\nreserved: the GNU General Public License",
        "en",
        "site0",
    ),
    (None, generate_prose(11), "en", "site0"),
    (None, generate_prose(50), "en", None),
    (None, None, None, None),
    (-(2**63), generate_prose(51), "en", "site1"),
    (2**63 - 1, generate_prose(51), "en", "site2"),
]
