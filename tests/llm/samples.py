"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import create_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka ki ku ma mi mu ta ti na no".split(),
    "bb": "sch ber ung eit für grö zer lich wol pf".split(),
    "cc": "eau oux qué ère çon ieu ais vré oi ég".split(),
}
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = """count value row score kept component_id bucket span spans listing n_tokens n_shingles rate copies held_out
    lang_pred fingerprint findings start length offset sequence_id domain word tokens label_ predicted""".split()


@cache
def prose(seed: int, words: int, language: str = "aa") -> str:
    """Generate text in a synthetic language, with one to three syllables per word."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(words)
    )


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words with newly generated ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    document_rows = [
        (row[0], row[1], row[2] if len(row) > 2 else "aa", "web", len(row[1] or ""))
        for row in rows
    ]
    return create_dataframe(spark, document_rows, DOCUMENTS_SCHEMA).coalesce(
        n_partitions
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, ties, and duplicate rows and IDs."""
    duplicate_text = prose(1, 60)
    return [
        (1, None, "aa", "web", None),
        (2, "", None, None, 0),
        (3, " \t\r\n\x0b\x0c", "bb", "web", 6),
        (4, "12 + 34 = 46", "aa", None, 12),
        (5, duplicate_text, "aa", "web", len(duplicate_text)),
        (5, duplicate_text, "aa", "web", len(duplicate_text)),
        (6, duplicate_text, None, "web", None),
        (7, prose(2, 40, "bb"), "bb", "web", 1),
        (7, None, "bb", "web", 1),
        (None, prose(3, 40, "cc"), "cc", "web", 1),
        (None, None, None, None, None),
        (-(2**62), "Ünï cødé \U0001f600 \x00 ZERO\x00", "cc", "web", 1),
        (2**62, prose(4, 500_000), "aa", "books", 1),
        (8, "y" * 30_000, "aa", "web", 30_000),
    ]


def edge_case_texts() -> dict[int, str]:
    """Map each non-null ID in the edge-case rows to its first non-empty text, or an empty string."""
    texts = {}
    for doc_id, text, *_ in edge_case_rows():
        if doc_id is not None:
            texts[doc_id] = texts.get(doc_id) or text or ""
    return texts


def create_edge_case_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of the edge-case rows, with extra columns to test name collisions."""
    df = create_dataframe(spark, edge_case_rows(), DOCUMENTS_SCHEMA).coalesce(2)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
