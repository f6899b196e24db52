"""Small synthetic corpora and brute-force reference implementations of shared operator logic."""

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from types import ModuleType

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.tables import create_df

SYLLABLES = "an ber ch do é fu gi ñ ol ß ter u 語".split()

# Inputs that commonly expose text-processing bugs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "\n\n",
    "one",
    "Ünï 😀 \xa0x\u2028y\x00z\x1c",
    "a b\r\nA  B\r\n",
    "x" * 3000,
]

# The operators' intermediate and output column names, plus one name that needs quoting.
COLLIDING_COLUMN_NAMES = """
    doc doc_order text_hash new_text bucket tile fingerprint component component_id place line lines length
    repeats remaining n_lines_removed spans removed_spans items N_WORDS n_hit contaminated score predicted quality
    words label kept token_ids n_tokens count a.b
""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic words deterministically from ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows).repartition(3)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect values ordered by ``doc_id``: scalars for a single column, tuples for multiple columns."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


def brute_force_components(
    items: Sequence[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> list[int]:
    """Label each item with the smallest index in its connected component by checking all pairs."""
    labels = list(range(len(items)))
    for a, b in combinations(range(len(items)), 2):
        if labels[a] != labels[b] and has_edge(items[a], items[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def capture_return_values(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType, name: str
) -> list:
    """Patch the function ``name`` in ``module`` and return a list that records its return values."""
    original, results = getattr(module, name), []

    def spy(*args: object) -> object:
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(module, name, spy)
    return results
