"""Test harmonic bin packing: lossless round trips, size class constraints and low padding overhead."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from patchscout.llm import queries
from patchscout.llm.corpus import load
from patchscout.llm.packing import assemble_sequences, first_segment_lengths, pack
from patchscout.llm.tokenization import TextEncoder, tokenizer_file
from tests.llm.samples import (
    create_documents_df,
    create_edge_case_df,
    edge_case_rows,
    prose,
)


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file(queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def sequences_of(segments, capacity):
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        assert 0 < segment.length <= capacity - segment.offset
        sequences[segment.sequence_id].append(segment)
    return sequences


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name):
    rng = random.Random(0)
    fragments = [
        *" \t\n\x0b\x0c\r\x1c\x7f\x85  'sStT.,1éİΣς́‍\U0001f600中",
        "<|endoftext|>",
        "ll",
        "word",
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = TextEncoder(tokenizer_file(name), cached_words=300)
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


@pytest.mark.parametrize("slack", [0, 8, 4096])
def test_first_segments_fill_slots_within_slack(slack):
    for length, segment_length in list(enumerate(first_segment_lengths(4096, slack)))[
        1:
    ]:
        assert (
            0 < segment_length <= length
            and 4096 // (4096 // segment_length) - segment_length <= slack
        )
        assert segment_length == length or 4096 // (4096 // length) - length > slack


def test_packing_respects_size_classes_and_round_trips(spark, vocabulary, ids_of):
    texts = {
        doc_id: prose(doc_id, random.Random(doc_id).randrange(300))
        for doc_id in range(400)
    }
    packed_df = pack(
        create_documents_df(spark, texts.items()),
        vocabulary,
        end_id=2,
        capacity=256,
        slack=2,
    )
    segments = packed_df.collect()
    restored = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert segment.start == len(restored[segment.doc_id])
        restored[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    assert restored == {doc_id: ids_of(text) for doc_id, text in texts.items()}
    sequences = sequences_of(segments, 256)
    harmonic_sequences = [
        sequence for sequence in sequences.values() if sequence[0].size_class
    ]
    assert len(harmonic_sequences) > 0.9 * len(sequences)
    assert all(
        256 // segment.length == segment.size_class == len(sequence)
        for sequence in harmonic_sequences
        for segment in sequence
    )
    assert sum(segment.length for segment in segments) > 0.98 * 256 * len(sequences)
    assembled = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        sequence_id: b"".join(segment.ids for segment in sequence)
        for sequence_id, sequence in sequences.items()
    }


def test_packs_all_edge_case_rows(spark, vocabulary, ids_of):
    segments = pack(create_edge_case_df(spark), vocabulary, end_id=2).collect()
    sequences_of(segments, 4096)
    actual = Counter(
        (segment.doc_id, *indexed_token)
        for segment in segments
        for indexed_token in enumerate(
            np.frombuffer(segment.ids, "<u4").tolist(), segment.start
        )
    )
    assert actual == Counter(
        (row[0], *indexed_token)
        for row in edge_case_rows()
        for indexed_token in enumerate(ids_of(row[1]))
    )
    assert pack(create_documents_df(spark, []), vocabulary, end_id=2).collect() == []


def test_query_has_correct_checksums_and_low_padding(spark, medium, ids_of):
    token_ids = {
        row.doc_id: np.array(ids_of(row.text), "<u4")
        for row in load(spark, medium.folder, "documents").collect()
    }
    segments = queries.packed_pieces(spark, medium.folder).collect()
    for segment in segments:
        assert segment.doc_tokens == len(token_ids[segment.doc_id])
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.doc_id][segment.start : segment.start + segment.length]
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert (
        sum(segment.length for segment in segments)
        == total_tokens
        > 0.99 * 4096 * len(sequences_of(segments, 4096))
    )
