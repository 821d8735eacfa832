"""Detect credentials in text and filter out false positives with a random forest.

Regex rules extract candidate secrets. The forest, trained on labelled findings, scores each candidate
by its length, character transitions, dictionary word coverage, document path and surrounding words.
Scanning, classification and redaction run in a single pass without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, xxhash64

from patchscout.llm.cluster import (
    collect_as_arrow,
    hash_sample,
    intermediate_tables,
    materialize,
    broadcast_model,
)
from patchscout.llm.corpus import sanitize_text
from patchscout.llm.forest import Forest, grow_forest
from patchscout.llm.tasks import Columns, with_kernel_columns, count_values, map_chunks

# Candidate patterns, most specific first. Each has one capture group (the value) and works in both RE2 and Python.
RULES = {
    "private_key": r"-----BEGIN[A-Z ]{0,20} PRIVATE KEY[A-Z ]{0,8}-----\s{0,8}((?:[^-]|-[^-])*[^\s-])",
    "provider_token": r"\b((?:AKIA|ASIA)[0-9A-Z]{16,}"
    r"|(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk[-_]|AIza)[\w-]{16,}"
    r"|eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,})",
    "url_password": r"://[^\s:/@]{1,64}:([^\s/@]{3,256})@",
    "assignment": r"""(?i)(?:(?:key|token|secret|passw(?:or)?d|pwd|credential)\w{0,16}["']? {0,3}[:=]>? {0,3}["']?"""
    r"""|bearer )([^\s"',;]{6,})""",
    "opaque_string": r"([A-Za-z0-9+/_-]{20,}={0,2})",
}

# Keywords in the surrounding text or file path that help classify a candidate.
SECRET_KEYWORDS = re.compile(
    r"key|token|secret|passw|pwd|credential|bearer|auth|login|private"
)
DIGEST_KEYWORDS = re.compile(
    r"commit|sha\d|md5|hash|checksum|digest|uuid|etag|revision|integrity|\bid\b|_id\b|public"
)
EXAMPLE_KEYWORDS = re.compile(
    r"example|sample|dummy|placeholder|fake|\btest|your|replace|changeme|xxx|todo"
)
KEYWORD_PATTERNS = (SECRET_KEYWORDS, DIGEST_KEYWORDS, EXAMPLE_KEYWORDS)
CONFIG_PATHS = re.compile(
    r"\.env|config|settings|secret|credential|deploy|\.pem|\.ya?ml|\.ini"
)
EXAMPLE_PATHS = re.compile(r"test|fixture|example|sample|docs?/|readme|\.lock|\.sum")
PLACEHOLDER_WORDS = """access change config default dummy enter environ example false getenv here hidden insert none
    null password placeholder redacted replace required sample secret settings string test token true value
    your""".split()

REDACTION = "[SECRET]"
CONTEXT_CHARS = 48
FINDINGS_SCHEMA = "doc_id long, rule string, start long, stop long, value string, before string, after string, path string"
SCAN_RESULT_SCHEMA = """redacted string, n_candidates long, n_secrets long,
    findings array<struct<rule: string, start: long, stop: long, score: double, is_secret: boolean>>"""


class Candidate(NamedTuple):
    """A string matched by a rule, with its code point offsets and surrounding context."""

    rule: str
    start: int
    stop: int
    value: str
    before: str
    after: str
    path: str


@dataclass(frozen=True)
class SecretFilter:
    """A random forest classifier and the dictionary used to compute its features."""

    forest: Forest
    dictionary: ahocorasick.Automaton


def common_words(docs: DataFrame, max_words: int = 200_000) -> list[str]:
    """Return lowercased words of 4 to 24 letters with a relative frequency of at least ``1 / max_words``.

    This threshold limits the result to at most ``max_words`` words.
    """

    def extract_words(chunk: pa.RecordBatch) -> pa.Array:
        words = pc.ascii_split_whitespace(pc.utf8_lower(chunk["text"])).flatten()
        return words.filter(pc.utf8_is_alpha(words))

    counts = count_values(
        docs.select(sanitize_text().alias("text")), extract_words, "string"
    )
    with intermediate_tables(docs.sparkSession, keep_last=False):
        counts = materialize(
            counts.where(F.length("value").between(4, 24)), "dictionary"
        )
        total = counts.agg(F.sum("count")).first()[0] or 0
        return sorted(
            collect_as_arrow(counts.where(col("count") >= total / max_words))[
                "value"
            ].to_pylist()
        )


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate secret for manual labelling. Add ``is_secret`` to use them as training data."""

    def scan(chunk: pa.RecordBatch) -> Iterator[Columns]:
        matches = [
            (row, hit)
            for row, _, hits in _iter_candidates(chunk["text"], chunk["path"])
            for hit in hits
        ]
        fields = {
            name: [getattr(hit, name) for _, hit in matches]
            for name in Candidate._fields
        }
        yield fields | {
            "doc_id": chunk["doc_id"].take(
                pa.array([row for row, _ in matches], pa.int64())
            )
        }

    df = docs.select(
        col("doc_id").cast("long"), sanitize_text(), sanitize_text(path_col)
    ).toDF("doc_id", "text", "path")
    return map_chunks(df, scan, FINDINGS_SCHEMA)


def train_secret_filter(
    findings: DataFrame, words: Sequence[str], max_findings: int = 50_000
) -> SecretFilter:
    """Train the forest on up to ``max_findings`` rows from :func:`find_candidates` labelled with ``is_secret``.

    Rows are sampled by hash. Null string fields are treated as empty. ``words`` supplies the dictionary.
    """
    dictionary = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for word in (*PLACEHOLDER_WORDS, *words):
        dictionary.add_word(word)
    dictionary.make_automaton()
    dictionary_bc = broadcast_model(findings.sparkSession, dictionary)
    fields = ("rule", "value", "before", "after", "path")

    def featurize(chunk: pa.RecordBatch) -> Iterator[Columns]:
        candidates = (
            Candidate(start=0, stop=0, **row)
            for row in chunk.select(fields).to_pylist()
        )
        features = _extract_features(candidates, dictionary_bc.value).tolist()
        yield {
            "draw": chunk["draw"],
            "is_secret": chunk["is_secret"],
            "features": features,
        }

    labelled = findings.select(
        *(sanitize_text(name).alias(name) for name in fields),
        col("is_secret").cast("boolean"),
    )
    with intermediate_tables(findings.sparkSession, keep_last=False):
        labelled = materialize(labelled.where("is_secret IS NOT NULL"), "findings")
        hashed = labelled.withColumn("draw", xxhash64(*labelled.columns))
        featurized = map_chunks(
            hashed, featurize, "draw long, is_secret boolean, features array<double>"
        )
        sample = collect_as_arrow(
            hash_sample(materialize(featurized, "features"), max_findings, "draw")
        )
    if not len(sample):
        raise ValueError("there is no labelled finding to learn from")
    features = np.array(sample["features"].to_pylist())
    labels = sample["is_secret"].to_numpy().astype(float)
    return SecretFilter(
        grow_forest(findings.sparkSession, features, labels), dictionary
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each secret in ``text`` with ``[SECRET]``, and add ``redacted``, two count columns and ``findings``.

    Each finding contains its ``rule``, ``start`` and ``stop`` code point offsets into the input text, the
    forest's ``score`` and whether it meets the threshold. The matched value is not included. When
    candidates overlap, the more specific rule takes precedence. Null and empty texts are unchanged, long
    texts are not truncated, and a null path is treated as empty. Rows are scored independently, including
    duplicates. Other columns are preserved unless their names collide with the new columns.
    """
    model_bc = broadcast_model(docs.sparkSession, model)

    def scan(texts: pa.Array, paths: pa.Array) -> Columns:
        matches = list(_iter_candidates(texts, paths))
        features = _extract_features(
            (hit for *_, hits in matches for hit in hits), model_bc.value.dictionary
        )
        scores = iter(
            model_bc.value.forest.probabilities(features).tolist() if matches else []
        )
        findings = [[] for _ in range(len(texts))]
        redacted = [None] * len(texts)
        for row, text, candidates in matches:
            findings[row] = [
                (*hit[:3], score, score >= threshold)
                for hit, score in zip(candidates, scores)
            ]
            bounds = [
                0,
                *(
                    pos
                    for _, *span, _, is_secret in findings[row]
                    if is_secret
                    for pos in span
                ),
                len(text),
            ]
            if len(bounds) > 2:
                redacted[row] = REDACTION.join(
                    text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
                )
        return {
            "redacted": redacted,
            "n_candidates": list(map(len, findings)),
            "n_secrets": [sum(finding[-1] for finding in row) for row in findings],
            "findings": findings,
        }

    # Only modified texts are sent back from the Python workers.
    scanned = with_kernel_columns(
        docs, scan, SCAN_RESULT_SCHEMA, sanitize_text(), sanitize_text(path_col)
    )
    return scanned.withColumns(
        {"text": coalesce("redacted", "text"), "redacted": isnotnull("redacted")}
    )


def _iter_candidates(
    texts: pa.Array, paths: pa.Array
) -> Iterator[tuple[int, str, list[Candidate]]]:
    """Yield (row index, text, candidates) for rows with candidates. RE2 prefilters the texts that Python scans."""
    rule_mask = np.column_stack(
        [pc.match_substring_regex(texts, pattern) for pattern in RULES.values()]
    )
    for row in np.flatnonzero(rule_mask.any(axis=1)).tolist():
        text = texts[row].as_py()
        path = paths[row].as_py()
        candidates = []
        covered = bytearray(len(text))
        for rule in (rule for rule, matched in zip(RULES, rule_mask[row]) if matched):
            for match in re.finditer(RULES[rule], text, re.ASCII):
                (start, stop), value = match.span(1), match[1]
                if covered.find(1, start, stop) < 0 and not (
                    rule == "opaque_string" and _is_one_word(value)
                ):
                    covered[start:stop] = b"\x01" * len(value)
                    before = text[max(start - CONTEXT_CHARS, 0) : start]
                    after = text[stop : stop + CONTEXT_CHARS]
                    candidates.append(
                        Candidate(rule, start, stop, value, before, after, path)
                    )
        if candidates:
            yield row, text, sorted(candidates, key=lambda candidate: candidate.start)


def _is_one_word(value: str) -> bool:
    return value.isalpha() and (value[1:].islower() or value.isupper())


def _extract_features(
    candidates: Iterable[Candidate], dictionary: ahocorasick.Automaton
) -> np.ndarray:
    return np.array(
        [
            [*_value_features(c.value, dictionary), *_context_features(c)]
            for c in candidates
        ],
        float,
    )


def _value_features(value: str, dictionary: ahocorasick.Automaton) -> list[float]:
    length = max(len(value), 1)
    lowered = value.lower()
    classes = [
        (
            "0"
            if char.isdigit()
            else "A" if char.isupper() else "a" if char.isalpha() else "-"
        )
        for char in value
    ]
    transitions = Counter(map("".join, pairwise(classes)))
    deltas = Counter(ord(second) - ord(first) for first, second in pairwise(lowered))
    return [
        len(value),
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        *(classes.count(char_class) / length for char_class in "0Aa-"),
        *(
            (transitions[pair] + transitions[pair[::-1]]) / length
            for pair in ("0A", "0a", "Aa", "a-", "0-")
        ),
        deltas[0] / length,
        deltas[1] / length,
        sum(word_length for _, word_length in dictionary.iter_long(lowered)) / length,
        bool(re.fullmatch(r"[0-9a-f-]+", lowered)),
        bool(re.search(r"^[$<{%]|[(\[]", value)),
        bool(EXAMPLE_KEYWORDS.search(lowered)),
    ]


def _context_features(candidate: Candidate) -> list[bool]:
    before = candidate.before.lower()
    after = candidate.after.lower()
    path = candidate.path.lower()
    preceding_words = " ".join(before.split()[-3:])
    return [
        *(candidate.rule == rule for rule in RULES),
        *(
            bool(pattern.search(text))
            for pattern, text in product(
                KEYWORD_PATTERNS, (preceding_words, before, after)
            )
        ),
        before.endswith(("'", '"')),
        *(bool(pattern.search(path)) for pattern in (CONFIG_PATHS, EXAMPLE_PATHS)),
    ]
