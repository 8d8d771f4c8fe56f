"""Small synthetic corpora for tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.sources.workspace import create_local_dataframe

Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "document",
    "runs",
    "size",
    "block",
    "term",
    "score",
    "n_words",
    "fingerprint",
    "a.b",
)


def generate_text(rng: random.Random, n_words: int, vocabulary_size: int = 400) -> str:
    """Generate text from synthetic words with a long-tailed frequency distribution."""
    syllables = ["ka", "lo", "mi", "ré", "su", "ta", "ßo", "ne", "Vi", "do"]
    word_ids = (int(vocabulary_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def edge_case_documents() -> list[Document]:
    """Return documents with null, empty and long texts, unusual characters, duplicate rows and IDs, and a null ID."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 70) + "\n" + generate_text(rng, 30)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f \n"),
        (9004, "One"),
        (9005, "nul\0inside no break İstanbul ÉÈ 😀😀   x\x1cy é ﻿￿"),
        (9006, "\n".join(generate_text(rng, 100, 5000) for _ in range(1800))),
        (9007, "x" * 5000),
        (9008, duplicate_text),
        (9008, duplicate_text),
        (9009, generate_text(rng, 60)),
        (9009, generate_text(rng, 61)),
        (None, generate_text(rng, 62)),
        (-(2**63), generate_text(rng, 5)),
        (2**63 - 1, generate_text(rng, 6)),
    ]


def create_documents_df(
    spark: SparkSession, documents: Iterable[Document], n_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned documents DataFrame with extra columns that collide with internal column names."""
    df = create_local_dataframe(
        spark, documents, "doc_id long, text string"
    ).repartition(n_partitions)
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual, expected = Counter(map(repr, actual)), Counter(map(repr, expected))
    assert (
        [row[:300] for row in actual - expected][:3]
        == [row[:300] for row in expected - actual][:3]
        == []
    )
