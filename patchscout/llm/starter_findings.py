"""Synthetic training data to bootstrap a secret filter until a team has its own labelled findings.

Positives are random strings in public credential formats. Hard negatives are common scanner false
positives: digests, identifiers, placeholders and variable references. None is a real secret.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patchscout.llm.cluster import materialize, broadcast_model
from patchscout.llm.secrets import (
    SecretFilter,
    common_words,
    find_candidates,
    train_secret_filter,
)
from patchscout.llm.tasks import Columns, map_chunks

HEX = "0123456789abcdef"
ALPHANUMERIC = string.ascii_letters + string.digits
BASE32 = string.ascii_uppercase + "234567"
BASE64 = ALPHANUMERIC + "+/"

# Vocabulary, templates and paths for the generated lines.
PLAIN_WORDS = "about account before client server shall value winter garden number report window yellow market".split()
SECRET_NAMES = "password passwd pwd token secret api_key apiKey access_token client_secret secret_key".split()
DIGEST_NAMES = (
    "commit sha1 sha256 md5 hash checksum digest etag revision request_id uuid".split()
)
HARMLESS_NAMES = "public_key key_id token_hash password_hash secret_id".split()
ASSIGNMENTS = ("{}={}", "{} = {}", '{} = "{}"', "{}='{}'", "{}: {}", '"{}": "{}",')
PLACEHOLDERS = "your_{}_here <{}> ${{{}}} {{{{{}}}}} example-{} os.environ[{}] settings.{} get_{}() changeme".split()
NEUTRAL_PATHS = ("", "web", "forum/post", "src/main.py", "app/client.js")
SECRET_PATHS = (".env", "config/production.yaml", "deploy/settings.ini")
HARMLESS_PATHS = (
    "docs/setup.md",
    "tests/fixtures/login.json",
    "README.md",
    "package.lock",
)


def generate_synthetic_findings(
    spark: SparkSession, words: Sequence[str], n_lines: int = 8000
) -> DataFrame:
    """Generate ``n_lines`` lines with ``words`` as context and return their candidates, labelled with ``is_secret``."""
    vocab_bc = broadcast_model(spark, [*PLAIN_WORDS, *words])

    def generate(chunk: pa.RecordBatch) -> Iterator[Columns]:
        lines = [
            _generate_line(random.Random(seed), vocab_bc.value, seed % 2 == 0)
            for seed in chunk["id"].to_pylist()
        ]
        yield {
            "doc_id": chunk["id"],
            "text": [text for text, _ in lines],
            "path": [path for _, path in lines],
        }

    lines = materialize(
        map_chunks(
            spark.range(n_lines), generate, "doc_id long, text string, path string"
        ),
        "lines",
    )
    return find_candidates(lines, "path").withColumn(
        "is_secret", col("doc_id") % 2 == 0
    )


def train_starter_filter(docs: DataFrame) -> SecretFilter:
    """Train a filter on synthetic findings, using a dictionary built from the corpus."""
    words = common_words(docs)
    return train_secret_filter(
        generate_synthetic_findings(docs.sparkSession, words), words
    )


def _generate_line(
    rng: random.Random, words: Sequence[str], is_secret: bool
) -> tuple[str, str]:
    snippet = (
        _generate_secret(rng, words)
        if is_secret
        else _generate_hard_negative(rng, words)
    )
    if rng.random() < 0.2:
        snippet += rng.choice(".!?#*)") * rng.randint(1, 3)
    before, after = (" ".join(rng.choices(words, k=rng.randrange(8))) for _ in range(2))
    likely, unlikely = (
        (SECRET_PATHS, HARMLESS_PATHS) if is_secret else (HARMLESS_PATHS, SECRET_PATHS)
    )
    return f"{before} {snippet} {after}", rng.choice(
        rng.choices([NEUTRAL_PATHS, likely, unlikely], [6, 3, 1])[0]
    )


def _noise(
    rng: random.Random, alphabet: str, min_length: int, max_length: int | None = None
) -> str:
    return "".join(
        rng.choices(alphabet, k=rng.randint(min_length, max_length or min_length))
    )


def _generate_assignment(rng: random.Random, names: Sequence[str], value: str) -> str:
    line = rng.choice(ASSIGNMENTS).format(rng.choice(names), value)
    return line.upper() if rng.random() < 0.15 else line


def _generate_secret(rng: random.Random, words: Sequence[str]) -> str:
    token = _noise(
        rng, rng.choice([HEX, ALPHANUMERIC, BASE64]), 10, rng.choice([24, 64])
    )
    password = (
        rng.choice(words).capitalize()
        + _noise(rng, string.digits, 1, 4)
        + _noise(rng, "!@#%&*", 0, 2)
    )
    prefix = rng.choice(
        ["ghp_", "github_pat_", "glpat-", "xoxb-", "sk-", "sk_live_", "AIza"]
    )
    pem_body = "\n".join(_noise(rng, BASE64, 64) for _ in range(rng.randint(1, 12)))
    return rng.choice(
        [
            *[_generate_assignment(rng, SECRET_NAMES, token)] * 3,
            _generate_assignment(rng, SECRET_NAMES, password),
            rng.choice(["AKIA", "ASIA"])
            + _noise(rng, rng.choice([BASE32, f"{BASE32}0189"]), 16),
            prefix + _noise(rng, rng.choice([HEX, ALPHANUMERIC]), 20, 48),
            "eyJ"
            + ".".join(_noise(rng, ALPHANUMERIC + "-_", 16, 60) for _ in range(3)),
            f"Authorization: Bearer {token}",
            f"postgres://{rng.choice(PLAIN_WORDS)}:{rng.choice([password, token]).replace('/', '')}@db",
            f"-----BEGIN RSA PRIVATE KEY-----\n{pem_body}\n-----END RSA PRIVATE KEY-----",
            f"the {rng.choice(SECRET_NAMES)} is {_noise(rng, rng.choice([HEX, ALPHANUMERIC, BASE64]), 20, 48)}",
        ]
    )


def _generate_hard_negative(rng: random.Random, words: Sequence[str]) -> str:
    digest = _noise(rng, HEX, rng.choice([32, 40, 64]))
    identifier = "-".join(_noise(rng, HEX, size) for size in (8, 4, 4, 4, 12))
    parts = rng.choices(rng.choice([words, PLAIN_WORDS]), k=rng.randint(3, 6))
    compound = rng.choice(
        [
            "_".join(parts),
            "-".join(parts),
            "/".join(parts),
            "".join(map(str.capitalize, parts)),
        ]
    )
    placeholder = rng.choice(PLACEHOLDERS).format(rng.choice(SECRET_NAMES))
    filler = rng.choice(
        [rng.choice("xX*0") * 40, string.digits * 4, string.ascii_lowercase * 2]
    )[: rng.randint(16, 40)]
    return rng.choice(
        [
            rng.choice([digest, identifier, _noise(rng, string.digits, 20, 32)]),
            f"{rng.choice(DIGEST_NAMES)}{rng.choice([' ', ': ', '='])}{rng.choice([digest, identifier])}",
            _generate_assignment(rng, HARMLESS_NAMES, rng.choice([digest, identifier])),
            compound + _noise(rng, string.digits, 0, 3),
            *[_generate_assignment(rng, SECRET_NAMES, placeholder)] * 2,
            _generate_assignment(rng, SECRET_NAMES, filler),
            _generate_assignment(
                rng,
                ["key", *SECRET_NAMES],
                rng.choice([parts[0], parts[0].capitalize(), compound]),
            ),
            rng.choice(
                [
                    f"AKIA{_noise(rng, BASE32, 9)}EXAMPLE",
                    f"AKIA{'X' * 16}",
                    f"ghp_{filler}",
                    f"sk-{compound}",
                ]
            ),
            rng.choice(
                [
                    f"bearer {parts[0]}",
                    f"postgres://user:{rng.choice(['password', placeholder])}@db",
                ]
            ),
            f"data:image/png;base64,{_noise(rng, BASE64, 60, 400)}",
        ]
    )
