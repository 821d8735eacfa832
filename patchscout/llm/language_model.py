"""Score whole documents with a GRU language model trained on the corpus.

The network predicts *symbols*: an end-of-text marker, one symbol per frequent word, and 256 suffix
groups for all other words. Within a group, a word's probability comes from its corpus count with
add-one smoothing, and one pseudocount is reserved for unseen words. Word probabilities therefore sum
to one, and the vocabulary can grow with the corpus while the network size stays bounded.

Training runs for one epoch, with the texts hash-partitioned into a few rounds, called *sweeps*. In
each sweep, every task trains a replica of the network on its rows and Spark averages the parameters
(McDonald, Hall and Mann, "Distributed Training Strategies for the Structured Perceptron", 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    log10,
    pmod,
    when,
    xxhash64,
)

from patchscout.llm.arrays import HashIndex, RaggedArray
from patchscout.llm.cluster import (
    collect_as_arrow,
    intermediate_tables,
    materialize,
    broadcast_model,
)
from patchscout.llm.corpus import select_unique_documents
from patchscout.llm.gru import Network
from patchscout.llm.tasks import (
    Columns,
    iter_chunks,
    count_values,
    map_chunks,
    map_partitions,
)
from patchscout.llm.words import find_words, hash_spans

NUM_SUFFIX_GROUPS = 256
SYMBOL_BYTES_PER_CHUNK = 8 << 20
DOC_TOTALS_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, log_shares double"
)


@dataclass(frozen=True)
class ModelSettings:
    """Network size and training hyperparameters.

    Counts are broadcast for words that make up at least ``1 / broadcast_words`` of the training
    tokens, so at most ``broadcast_words`` are broadcast. All other counts are looked up with a join.
    """

    units: int = 16
    frequent_words: int = 2048
    classes: int = 24
    window: int = 16
    sweeps: int = 4
    learning_rate: float = 0.02
    broadcast_words: int = 1 << 22

    def __post_init__(self):
        if not 0 <= self.frequent_words < (1 << 16) - NUM_SUFFIX_GROUPS:
            raise ValueError("symbols must fit 16 bits")


@dataclass(frozen=True)
class Vocabulary:
    """The mapping from common words to symbols, plus token statistics for the full training set."""

    common: HashIndex
    word_symbols: np.ndarray
    log_counts: np.ndarray
    ending_symbols: np.ndarray
    symbol_counts: np.ndarray
    end: int
    texts: int
    tokens: int
    distinct: int


def hash_tokens(texts: pa.Array) -> RaggedArray:
    """Hash each text's words. The low byte of a hash is the suffix group, derived from the word's last two bytes."""
    data, starts, lengths = find_words(texts)
    last_indices = starts.values + lengths - 1
    suffix_groups = (
        data[last_indices] * np.uint8(59)
        + data[np.maximum(last_indices - 1, starts.values)]
    )
    return starts.holding(hash_spans(data, starts.values, lengths) << 8 | suffix_groups)


def score_documents(
    docs: DataFrame, training: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the documents where ``training`` is true, then score all documents.

    Tokens are words split on ASCII whitespace, with A-Z lowercased, plus one end token. Returns per
    document: ``held_out``; ``n_tokens``; ``n_known``, the tokens seen in training; ``train_tokens``;
    ``base_score``, the log10 unigram probability with add-one smoothing; and the model's ``score``.

    A null or empty text consists of the end token only. Long texts are scored in full without
    resetting the hidden state. Identical texts get equal scores, up to float32 rounding error. Rows
    with a null id are dropped, rows are deduplicated by id, other columns are ignored, and empty
    input returns no rows. Without training data, all symbols are equally likely.
    """
    with intermediate_tables(docs.sparkSession):
        texts = select_unique_documents(
            docs, coalesce(training, lit(False)).alias("training")
        )
        return materialize(_train_and_score(texts, settings), "scores")


def _train_and_score(texts: DataFrame, settings: ModelSettings) -> DataFrame:
    training_texts = texts.where("training").select("text")
    word_counts = count_values(
        training_texts, lambda chunk: hash_tokens(chunk["text"]).values, "long"
    ).toDF("word", "count")
    word_counts = materialize(word_counts, "word-counts")
    vocabulary = _build_vocabulary(word_counts, training_texts.count(), settings)
    sweep = when(
        col("training"), pmod(xxhash64("doc_id"), lit(settings.sweeps))
    ).otherwise(-1)
    encoded = materialize(
        _encode_texts(texts.withColumn("sweep", sweep), vocabulary),
        "symbols",
        ["sweep"],
    )

    network = Network.untrained(
        vocabulary.symbol_counts, vocabulary.end, settings.units, settings.classes
    )
    learning_rates = np.linspace(
        settings.learning_rate, 0, settings.sweeps + 1
    ).tolist()
    for index in range(settings.sweeps):
        network = _train_sweep(
            network,
            encoded.where(col("sweep") == index),
            settings.window,
            *learning_rates[index : index + 2],
        )

    uncommon_words = encoded.select("doc_id", explode("uncommon").alias("word")).join(
        word_counts, "word"
    )
    uncommon_totals = uncommon_words.groupBy("doc_id").agg(
        count("*"), F.sum(log10(col("count") + 1))
    )
    uncommon_totals = uncommon_totals.toDF("doc_id", "more_known", "more_counts")
    scored = (
        _score_encoded_texts(encoded, network)
        .join(uncommon_totals, "doc_id", "left")
        .fillna({"more_known": 0, "more_counts": 0.0})
    )
    log_total = math.log10(vocabulary.tokens + vocabulary.distinct + 1)
    return scored.select(
        "doc_id",
        (col("sweep") < 0).alias("held_out"),
        "n_tokens",
        (col("n_known") + col("more_known")).alias("n_known"),
        lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (col("log_counts") + col("more_counts") - col("n_tokens") * log_total).alias(
            "base_score"
        ),
        (col("log_symbols") + col("log_shares") + col("more_counts")).alias("score"),
    )


def _build_vocabulary(
    word_counts: DataFrame, num_texts: int, settings: ModelSettings
) -> Vocabulary:
    """Build the vocabulary, assigning symbol ids in descending order of add-one smoothed count."""
    suffix_stats = collect_as_arrow(
        word_counts.groupBy(pmod("word", lit(NUM_SUFFIX_GROUPS))).agg(
            F.sum("count"), count("*")
        )
    )
    suffix_groups, token_counts, distinct_counts = (
        column.to_numpy() for column in suffix_stats.columns
    )
    num_tokens = int(token_counts.sum()) + num_texts
    common_words = collect_as_arrow(
        word_counts.where(col("count") >= num_tokens / settings.broadcast_words)
    )
    common_words = common_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    words = common_words["word"].to_numpy()
    smoothed_counts = common_words["count"].to_numpy() + 1
    num_frequent = min(settings.frequent_words, len(words))
    suffix_counts = 1 + np.bincount(
        suffix_groups, token_counts + distinct_counts, NUM_SUFFIX_GROUPS
    )
    np.subtract.at(
        suffix_counts,
        words[:num_frequent] % NUM_SUFFIX_GROUPS,
        smoothed_counts[:num_frequent],
    )
    unsorted_counts = np.concatenate(
        [suffix_counts, smoothed_counts[:num_frequent], [num_texts + 1]]
    )
    order = np.argsort(-unsorted_counts, kind="stable")
    symbols = np.argsort(order).astype(np.uint16)
    return Vocabulary(
        common=HashIndex(words.view(np.uint64)),
        word_symbols=np.append(
            symbols[NUM_SUFFIX_GROUPS:-1],
            symbols[words[num_frequent:] % NUM_SUFFIX_GROUPS],
        ),
        log_counts=np.log10(smoothed_counts),
        ending_symbols=symbols[:NUM_SUFFIX_GROUPS],
        symbol_counts=unsorted_counts[order],
        end=int(symbols[-1]),
        texts=num_texts,
        tokens=num_tokens,
        distinct=int(distinct_counts.sum()) + (num_texts > 0),
    )


def _encode_texts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each text as symbols, with its ``uncommon`` words and totals from the broadcast vocabulary.

    ``log_counts`` sums the log10 smoothed counts, and ``log_shares`` sums each token's log10
    probability given its symbol. Both omit the counts of uncommon words, which are joined in later.
    """
    broadcast_vocabulary = broadcast_model(texts.sparkSession, vocabulary)

    def encode_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        vocab = broadcast_vocabulary.value
        words = hash_tokens(chunk["text"])
        vocab_indices = vocab.common.find(words.values)
        matched_indices = words.holding(vocab_indices).where(vocab_indices >= 0)
        symbols = vocab.ending_symbols[words.values.astype(np.uint8)]
        symbols[vocab_indices >= 0] = vocab.word_symbols[matched_indices.values]
        log_counts = matched_indices.holding(
            vocab.log_counts[matched_indices.values]
        ).sums()
        yield {
            "doc_id": chunk["doc_id"],
            "sweep": chunk["sweep"],
            "n_tokens": words.lengths + 1,
            "n_known": matched_indices.lengths + (vocab.texts > 0),
            "log_counts": log_counts + math.log10(vocab.texts + 1),
            "log_shares": log_counts
            - words.holding(np.log10(vocab.symbol_counts)[symbols]).sums(),
            "symbols": words.holding(symbols).ending_with(vocab.end).to_bytes(),
            "uncommon": words.where(vocab_indices < 0).to_lists(),
        }

    return map_chunks(
        texts,
        encode_chunk,
        f"{DOC_TOTALS_SCHEMA}, symbols binary, uncommon array<long>, sweep long",
    )


def _train_sweep(
    network: Network, encoded: DataFrame, window: int, start_lr: float, end_lr: float
) -> Network:
    """Train one replica per partition and average their parameters, weighted by token count."""
    broadcast_network = broadcast_model(encoded.sparkSession, network)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        replica, num_tokens = broadcast_network.value, 0
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_chunks(batch, SYMBOL_BYTES_PER_CHUNK)
        ):
            stream = RaggedArray.of_bytes(chunk["symbols"], np.uint16).values
            replica = replica.trained(stream, window, start_lr, end_lr)
            num_tokens = num_tokens + len(stream)
        if num_tokens:
            num_parameters = len(replica.parameters)
            yield {
                "place": np.arange(num_parameters),
                "value": replica.parameters,
                "tokens": np.full(num_parameters, num_tokens),
            }

    replica_params = map_partitions(
        encoded.select("symbols"),
        train_partition,
        "place long, value float, tokens long",
    )
    mean_params = collect_as_arrow(
        replica_params.groupBy("place").agg(
            expr("float(sum(double(value) * tokens) / sum(tokens)) AS value")
        )
    )
    return (
        replace(network, parameters=mean_params.sort_by("place")["value"].to_numpy())
        if len(mean_params)
        else network
    )


def _score_encoded_texts(encoded: DataFrame, network: Network) -> DataFrame:
    """Return each encoded text's totals with the log10 probability of its symbols under the network."""
    broadcast_network = broadcast_model(encoded.sparkSession, network)

    def score_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        log_probs = broadcast_network.value.log_likelihoods(
            RaggedArray.of_bytes(chunk["symbols"], np.uint16)
        )
        yield dict(zip(chunk.schema.names, chunk.columns)) | {
            "log_symbols": log_probs / math.log(10)
        }

    schema = f"{DOC_TOTALS_SCHEMA}, sweep long, log_symbols double"
    return map_chunks(
        encoded.drop("uncommon"), score_chunk, schema, SYMBOL_BYTES_PER_CHUNK
    )
