"""Resample a corpus to target domain weights using probabilistic domain labels.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior over the
domains. Sampling document ``i`` at rate ``r[i]`` then yields ``sum(r[i] * tokens[i] * posterior[i, d])``
expected tokens of domain ``d``. Projected gradient descent fits the rates to the target totals by
least squares, with one aggregation over the documents per iteration. It starts from uniform rates and
adjusts them only as much as the targets require.

Everything here runs in the JVM. No step partitions documents by domain or source, so skew in either adds no cost.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    least,
    lit,
    ln,
    map_from_arrays,
    pmod,
    split,
    sqrt,
    when,
    xxhash64,
)

from patchscout.llm.cluster import materialize, broadcast_if_small
from patchscout.llm.corpus import select_unique_documents, deduplicate_by_id

MAX_DOMAINS = 64
UNLABELLED = "unlabelled"
POOLED_SHARE = 0.1
ITERATIONS_PER_TABLE = 12


class DomainClassifier(NamedTuple):
    """Naive Bayes model: domains, log priors and log likelihoods (``weight_<index>``) per word hash ``bucket``."""

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame
    buckets: int


class DomainMemberships(NamedTuple):
    """Per-document ``doc_id``, ``n_tokens`` and ``posteriors``, plus the expected token total for each domain."""

    rows: DataFrame
    tokens: dict[str, float]


def train_domain_classifier(
    labelled_docs: DataFrame, num_buckets: int = 1 << 16
) -> DomainClassifier:
    """Train naive Bayes on the hashed word counts of each ``text`` with a ``domain`` (e.g. source, language or topic).

    Rows are not deduplicated. If no row has a domain, the model has the single domain ``unlabelled``.
    """
    train_df = labelled_docs.select(col("domain").cast("string"), "text").where(
        "domain IS NOT NULL"
    )
    doc_counts = dict(
        train_df.groupBy("domain").count().limit(MAX_DOMAINS + 1).collect()
    ) or {UNLABELLED: 1}
    if len(doc_counts) > MAX_DOMAINS:
        raise ValueError(f"there are more than {MAX_DOMAINS} domains")
    domains = sorted(doc_counts)
    indexed_df = train_df.select(
        array_position(lit(domains), col("domain")).alias("number"), "text"
    )
    words = indexed_df.select("number", explode(_words()).alias("word"))
    count_aggs = [
        count_if(col("number") == index + 1).alias(f"count_{index}")
        for index in range(len(domains))
    ]
    counts = materialize(
        words.groupBy(_bucket(num_buckets).alias("bucket")).agg(*count_aggs),
        "domain-counts",
    )
    count_cols = [col(name) for name in counts.columns[1:]]
    totals = [total or 1 for total in counts.agg(*map(F.sum, count_cols)).first()]
    pooled_prob = reduce(add, count_cols) / sum(totals)
    weights = [
        ln((1 - POOLED_SHARE) * count / total + POOLED_SHARE * pooled_prob).alias(
            f"weight_{index}"
        )
        for index, (count, total) in enumerate(zip(count_cols, totals))
    ]
    log_priors = [
        math.log(doc_counts[domain] / sum(doc_counts.values())) for domain in domains
    ]
    return DomainClassifier(
        domains, log_priors, counts.select("bucket", *weights), num_buckets
    )


def predict_domains(docs: DataFrame, classifier: DomainClassifier) -> DomainMemberships:
    """Compute domain posteriors from each document's full text, tokenized on whitespace.

    Words are not independent, so the log likelihood is divided by the square root of the token count.
    A null or empty text has no tokens, and its posteriors equal the priors. Rows with a null id are
    dropped, rows are deduplicated by id, and other columns are ignored.
    """
    indices = range(len(classifier.domains))
    words = select_unique_documents(docs).select(
        "doc_id", explode_outer(_words()).alias("word")
    )
    bucketed = words.select(
        "doc_id",
        when(col("word").isNotNull(), _bucket(classifier.buckets)).alias("bucket"),
    )
    weight_sums = [
        coalesce(F.sum(f"weight_{index}"), lit(0.0)).alias(f"weight_{index}")
        for index in indices
    ]
    word_weights = bucketed.join(broadcast(classifier.weights), "bucket", "left")
    log_likelihoods = word_weights.groupBy("doc_id").agg(
        F.count("bucket").alias("n_tokens"), *weight_sums
    )
    damping = sqrt(greatest("n_tokens", lit(1)))
    logits = array(
        *(
            col(f"weight_{index}") / damping + classifier.log_priors[index]
            for index in indices
        )
    )
    posteriors = (
        log_likelihoods.withColumn("logits", logits)
        .withColumn(
            "odds", expr("transform(logits, logit -> exp(logit - array_max(logits)))")
        )
        .withColumn("total", expr("aggregate(odds, 0D, (total, one) -> total + one)"))
        .selectExpr(
            "doc_id", "n_tokens", "transform(odds, one -> one / total) AS posteriors"
        )
    )
    posteriors = materialize(posteriors, "posteriors")
    return DomainMemberships(
        posteriors,
        dict(
            zip(
                classifier.domains,
                posteriors.agg(*_expected_tokens(lit(1.0), indices)).first(),
            )
        ),
    )


def tempered_weights(
    token_counts: Mapping[str, float], exponent: float = 0.7
) -> dict[str, float]:
    """Compute target weights that upweight small domains by raising token counts to a power below one."""
    return {domain: total**exponent for domain, total in token_counts.items()}


def target_tokens(
    token_counts: Mapping[str, float], weights: Mapping[str, float], max_rate: float
) -> dict[str, float]:
    """Scale weights to token targets that sum to the corpus size, or less if a domain would exceed ``max_rate``."""
    if (
        min(weights.values(), default=0) < 0
        or not weights.keys() <= token_counts.keys()
    ):
        raise ValueError(
            f"weights must not be negative and must name domains among {sorted(token_counts)}"
        )
    active_weights = {
        domain: weight
        for domain, weight in weights.items()
        if weight > 0 and token_counts[domain] > 0
    }
    scale_limits = [
        max_rate * token_counts[domain] / weight
        for domain, weight in active_weights.items()
    ]
    scale = (
        min(*scale_limits, sum(token_counts.values()) / sum(active_weights.values()))
        if active_weights
        else 0.0
    )
    return {domain: scale * active_weights.get(domain, 0.0) for domain in token_counts}


def fit_rates(
    memberships: DomainMemberships,
    targets: Mapping[str, float],
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_iterations: int = 36,
    seed: int = 0,
) -> DataFrame:
    """Fit per-document sampling rates to the target token counts.

    Returns ``n_tokens``, ``posteriors`` by domain, a ``rate`` from 0 to ``max_rate`` and ``copies``
    for each document.

    The rates minimise the squared residuals against ``targets``, each divided by its domain's original
    token count. Fitting stops when every residual is within ``tolerance`` times the total target
    tokens; infeasible targets are approximated as closely as ``max_iterations`` allows. ``copies`` is
    the rate stochastically rounded using a hash of the id and seed, so it is unbiased and deterministic
    across task retries. Identical texts get the same rate, and a text without tokens gets 0.
    """
    corpus_totals = [max(total, 1e-9) for total in memberships.tokens.values()]
    target_totals = [targets.get(domain, 0.0) for domain in memberships.tokens]
    initial_rate = lit(min(sum(target_totals) / sum(corpus_totals), max_rate))
    rates = memberships.rows.withColumns(
        {"rate": initial_rate, "previous": initial_rate}
    )
    rates = _optimise_rates(
        rates,
        corpus_totals,
        target_totals,
        max_rate,
        tolerance * sum(target_totals),
        max_iterations,
    )
    uniform_draw = pmod(xxhash64("doc_id", lit(seed)), lit(1 << 32)) / (1 << 32)
    return rates.withColumn("rate", expr("if(n_tokens > 0, rate, 0)")).select(
        "doc_id",
        "n_tokens",
        map_from_arrays(lit(list(memberships.tokens)), "posteriors").alias(
            "posteriors"
        ),
        "rate",
        floor(col("rate") + uniform_draw).alias("copies"),
    )


def resample(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat each document ``copies`` times, as computed by :func:`fit_rates`, preserving all columns."""
    sampled_ids = rates.where("copies > 0").select(
        explode(array_repeat("doc_id", col("copies").cast("int")))
    )
    return deduplicate_by_id(docs).join(
        broadcast_if_small(materialize(sampled_ids.toDF("doc_id"), "draws")), "doc_id"
    )


def _words() -> Column:
    return array_remove(split(col("text").cast("string"), r"\s"), "")


def _bucket(num_buckets: int) -> Column:
    return pmod(F.hash("word"), lit(num_buckets))


def _expected_tokens(rate: Column, indices: Sequence[int]) -> list[Column]:
    return [
        coalesce(F.sum(rate * col("n_tokens") * col("posteriors")[index]), lit(0.0))
        for index in indices
    ]


def _optimise_rates(
    rates: DataFrame,
    corpus_totals: list[float],
    target_totals: list[float],
    max_rate: float,
    abs_tol: float,
    max_iterations: int,
) -> DataFrame:
    """Run projected gradient descent on the ``rate`` column, weighting distances between rates by token count.

    Posteriors sum to one, so a step size of 1 never increases the loss. Larger steps use the
    Barzilai-Borwein method, backtracking to a smaller step if the loss increases.
    """
    indices = range(len(corpus_totals))
    squared_change_agg = F.sum(
        col("n_tokens") * F.pow(col("rate") - col("previous"), 2)
    )

    def compute_metrics(df: DataFrame) -> list[float]:
        return list(
            df.agg(squared_change_agg, *_expected_tokens(col("rate"), indices)).first()
        )

    def squared_distance(left: Sequence[float], right: Sequence[float]) -> float:
        return sum(
            (x - y) ** 2 / size for x, y, size in zip(left, right, corpus_totals)
        )

    (_, *totals), step = compute_metrics(rates), 1.0
    for iteration in range(1, max_iterations + 1):
        residuals = [total - target for total, target in zip(totals, target_totals)]
        if max(map(abs, residuals)) <= abs_tol:
            break
        if iteration % ITERATIONS_PER_TABLE == 0:
            rates = materialize(rates, "rates")
        gradient = reduce(
            add,
            (
                col("posteriors")[index] * (residuals[index] / corpus_totals[index])
                for index in indices
            ),
        )
        projected = least(
            greatest(col("rate") - step * gradient, lit(0.0)), lit(float(max_rate))
        )
        trial_rates = rates.withColumns({"previous": col("rate"), "rate": projected})
        squared_change, *trial_totals = compute_metrics(trial_rates)
        if squared_distance(trial_totals, target_totals) < squared_distance(
            totals, target_totals
        ):
            rates, totals, step = (
                trial_rates,
                trial_totals,
                max(squared_change / squared_distance(trial_totals, totals), 1.0),
            )
        elif step > 1:
            step = max(step / 4, 1.0)
        else:
            break
    return rates
