"""Encode text as token ids using a ``tokenizers`` vocabulary file and a word-level cache."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from patchscout.llm.arrays import HashIndex, RaggedArray, factorize, lengths_to_offsets
from patchscout.llm.words import find_runs, hash_spans, non_whitespace_mask

TOKEN_TYPE = "<u4"
CACHED_WORDS = 1_000_000
STRINGS_PER_CALL = 256
SEPARATOR = "\x7f"
SPACING_PROBE = " It's one\ttest,  of\r\nwhite \x0b\x0c space: 12 34 . . naïve ́x\n"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts exactly as the tokenizer does without special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. In that case
    only uncached words are tokenized, which is several times faster. The cache stops growing once it
    reaches ``cached_words`` entries.
    """

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._capacity = cached_words
        self._tokenizer = None
        self._hashes = np.empty(0, np.uint64)
        self._ids = RaggedArray.of_rows([], TOKEN_TYPE)
        self._cache = HashIndex(self._hashes)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        if not np.array_equal(
            self._encode([SPACING_PROBE]).values,
            self._encode(SPACING_PROBE.split()).values,
        ):
            return self._encode(texts.to_pylist())
        data = RaggedArray.of_bytes(texts)
        starts, lengths = find_runs(data, non_whitespace_mask(data.values))
        hashes = hash_spans(data.values, starts.values, lengths)
        rows = self._cache.find(hashes).astype(np.intp)
        cache_misses = np.flatnonzero(rows < 0)
        new_hashes, codes = factorize(hashes[cache_misses])
        unique_indices = np.empty(len(new_hashes), np.intp)
        raw = data.values.tobytes()
        unique_indices[codes], rows[cache_misses] = cache_misses, len(self._ids) + codes
        spans = zip(
            starts.values[unique_indices].tolist(), lengths[unique_indices].tolist()
        )
        words = (raw[start : start + length].decode() for start, length in spans)
        parts = [self._ids, *map(self._encode_words, batched(words, STRINGS_PER_CALL))]
        token_counts = np.concatenate([part.lengths for part in parts])
        lookup_table = RaggedArray(
            np.concatenate([part.values for part in parts]),
            lengths_to_offsets(token_counts),
        )
        if len(self._ids) < self._capacity:
            self._hashes, self._ids = np.append(self._hashes, new_hashes), lookup_table
            self._cache = HashIndex(self._hashes)
        ids = lookup_table.take(rows)
        return RaggedArray(ids.values, ids.offsets[starts.offsets])

    def _encode_words(self, words: Sequence[str]) -> RaggedArray:
        """Encode the words as one separator-delimited string, or individually if the separator id is ambiguous."""
        separator, ids = self._encode(
            [SEPARATOR, "".join(f"{word} {SEPARATOR} " for word in words)]
        )
        if len(separator) != 1 or np.count_nonzero(ids == separator) != len(words):
            return self._encode(words)
        return RaggedArray(
            ids, np.append(0, np.flatnonzero(ids == separator) + 1)
        ).where(ids != separator)

    def _encode(self, strings: Sequence[str]) -> RaggedArray:
        if self._tokenizer is None:
            # Disable tokenizer parallelism by default, since Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        parts, lengths = [], []
        for batch in batched(strings, STRINGS_PER_CALL):
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            parts.append(np.fromiter(chain.from_iterable(ids), TOKEN_TYPE))
            lengths.extend(map(len, ids))
        return RaggedArray(
            RaggedArray.of_rows(parts, TOKEN_TYPE).values, lengths_to_offsets(lengths)
        )
