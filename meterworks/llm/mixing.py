"""Resample a corpus to target mixture weights using soft domain assignments.

A classifier gives each document a posterior over the domains. Sampling rates are then fitted so that
the expected token count of every domain and source meets its target. No Python runs on executors.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.llm.hot_keys import join_skewed_groups
from meterworks.llm.training import MAX_CLASSES, balanced_sample
from meterworks.operators.frames import (
    BROADCAST_ROWS,
    broadcast_if_small,
    alias_columns,
    union_by_name,
    sum_or_zero,
)
from meterworks.session import materialize

log = logging.getLogger(__name__)

_BUCKETS = 1 << 16
_UNKNOWN_DOMAIN = "unknown"
# Gradient descent step size. The curvature in any direction is between 0 and 2, and is 1 for a single target.
_STEP = 2 / 3
# Every step since the last checkpoint adds a join to the query plan.
_STEPS_PER_CHECKPOINT = 5
_GROUPS_PER_TASK = 1_000

# Weights by domain or source. For sources, the None key covers null and all unlisted sources.
Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class DomainModel:
    """Multinomial naive Bayes model. ``table`` maps each word ``bucket`` to per-domain log likelihoods (``evidence``)."""

    domains: list[str]
    table: DataFrame


def _explode_word_buckets(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per word with its hash ``bucket``. Texts without words are kept with a null ``bucket``."""
    words = docs.select(
        *passthrough_cols, F.explode_outer(F.split("text", r"\s")).alias("word")
    )
    return words.select(
        *passthrough_cols,
        *alias_columns(bucket=f"if(word != '', xxhash64(word) & {_BUCKETS - 1}, NULL)"),
    )


def _double_array_sql(values: list[float]) -> str:
    return f"array({', '.join(f'{value!r}D' for value in values)})"


def fit_domains(
    labelled_df: DataFrame,
    max_rows: int = 4_000,
    max_bytes: int = 8 << 20,
    max_domains: int = MAX_CLASSES,
) -> DomainModel:
    """Fit a domain classifier on a DataFrame with ``text`` and ``domain`` columns.

    Training uses a sample of whole texts, balanced by domain and bounded by ``max_rows``, ``max_bytes`` and
    ``max_domains``. Rows without a domain are skipped. With no training data, the only domain is ``unknown``.
    """
    sample = balanced_sample(
        labelled_df.select("text", F.col("domain").alias("label")),
        max_rows,
        max_bytes,
        max_domains,
    )
    counts = materialize(
        _explode_word_buckets(sample, "label")
        .dropna()
        .groupBy("label", "bucket")
        .count()
    )
    totals = dict(sorted(counts.groupBy("label").sum("count").collect())) or {
        _UNKNOWN_DOMAIN: 1
    }
    # Use the same smoothing term for every domain so that rare words are not biased towards small domains.
    smoothing = 1 / sum(totals.values())
    log_likelihoods = (
        F.log(
            F.sum(F.when(F.col("label") == domain, F.col("count")).otherwise(0)) / total
            + smoothing
        )
        for domain, total in totals.items()
    )
    return DomainModel(
        list(totals),
        counts.groupBy("bucket").agg(F.array(*log_likelihoods).alias("evidence")),
    )


def predict_domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return the ``source``, word count (``n_tokens``) and domain ``posterior`` for each ``doc_id``.

    Words are not independent, so log likelihoods are divided by the square root of the text length. A text
    with no known words gets a uniform posterior. Rows that share an id, including null, are merged into
    one document with their minimum source.
    """
    domain_indices = range(len(model.domains))
    words = _explode_word_buckets(docs, "doc_id").join(
        F.broadcast(model.table), "bucket", "left"
    )
    logits_sql = ", ".join(
        f"nvl(sum(evidence[{i}]), 0) / sqrt(count(bucket) + 1)" for i in domain_indices
    )
    scored = words.groupBy("doc_id").agg(
        *alias_columns(n_tokens="count(bucket)", logits=f"array({logits_sql})")
    )
    sources = docs.groupBy(F.col("doc_id").alias("owner")).agg(
        F.min("source").alias("source")
    )
    posterior = "transform(logits, own -> 1 / aggregate(logits, 0D, (total, other) -> total + exp(other - own)))"
    joined = scored.join(sources, F.expr("doc_id <=> owner"))
    return materialize(
        joined.select(
            "doc_id", "source", "n_tokens", *alias_columns(posterior=posterior)
        )
    )


def _normalise_weights(weights: Weights) -> dict[str | None, float]:
    if any(not 0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")
    total = sum(weights.values())
    return {name: weight / total if total else 0.0 for name, weight in weights.items()}


def _sum_domain_tokens(posteriors: DataFrame, n_domains: int) -> list[float]:
    sum_exprs = (f"nvl(sum(n_tokens * posterior[{i}]), 0)" for i in range(n_domains))
    return list(posteriors.selectExpr(*sum_exprs).first())


def compute_tempered_weights(
    posteriors: DataFrame, domains: list[str], exponent: float = 0.7
) -> tuple[Weights, DataFrame]:
    """Weight domains and sources by token count raised to ``exponent``, which upweights the small ones.

    Source weights are returned as a DataFrame of every ``source``, including null, and its relative ``weight``.
    """
    by_domain = {
        name: tokens**exponent
        for name, tokens in zip(domains, _sum_domain_tokens(posteriors, len(domains)))
    }
    return _normalise_weights(by_domain), posteriors.groupBy("source").agg(
        F.pow(F.sum("n_tokens"), exponent).alias("weight")
    )


def _source_join_key(source: Column) -> Column:
    """Build a non-null join key that keeps the null source distinct from every named source."""
    return F.coalesce(F.concat(F.lit(":"), source), F.lit("")).alias("group")


def _compute_source_targets(
    posteriors: DataFrame, weights: Weights | DataFrame, token_budget: float
) -> tuple[DataFrame, DataFrame]:
    """Return the posteriors with a ``group`` key, and each group's ``n_docs``, token count (``supply``) and ``target``."""
    source = F.col("source")
    if isinstance(weights, Mapping):
        source = F.when(
            source.isin([name for name in weights if name is not None]), source
        )
        columns = [
            pa.array(list(weights), pa.string()),
            pa.array(list(_normalise_weights(weights).values()), pa.float64()),
        ]
        weights = posteriors.sparkSession.createDataFrame(
            pa.table(columns, ["source", "weight"])
        )
    keyed_df = posteriors.withColumn("group", _source_join_key(source))
    combined = union_by_name(
        keyed_df.select("group", "n_tokens"),
        weights.select(_source_join_key(F.col("source")), "weight"),
    )
    agg_exprs = alias_columns(
        n_docs="count(n_tokens)",
        supply=sum_or_zero("n_tokens"),
        weight=sum_or_zero("weight").cast("double"),
    )
    groups = materialize(combined.groupBy("group").agg(*agg_exprs))
    min_weight, total_weight = groups.selectExpr(
        "nvl(min(weight), 0)", "nvl(sum(weight), 0)"
    ).first()
    if min_weight < 0 or not math.isfinite(total_weight):
        raise ValueError("Weights must be finite and not negative.")
    share = F.col("weight") / (total_weight or 1.0)
    return keyed_df, groups.select(
        "group", "n_docs", "supply", *alias_columns(target=share * token_budget)
    )


def _measure_target_error(
    rates_df: DataFrame, groups: DataFrame, n_domains: int
) -> DataFrame:
    """Return each group's expected tokens (``by_domain``), relative error (``miss``) and previous error (``earlier``)."""
    sums_sql = ", ".join(
        f"nvl(sum(rate * n_tokens * posterior[{i}]), 0)" for i in range(n_domains)
    )
    passthrough_cols = alias_columns(
        n_docs="max(n_docs)",
        supply="max(supply)",
        target="max(target)",
        earlier="max(miss)",
    )
    error_sql = (
        "(nvl(sum(rate * n_tokens), 0) - max(target)) / greatest(max(supply), 1)"
    )
    combined = union_by_name(
        rates_df.select("group", "rate", "n_tokens", "posterior"), groups
    )
    return combined.groupBy("group").agg(
        *passthrough_cols,
        *alias_columns(by_domain=f"array({sums_sql})", miss=error_sql),
    )


def fit_rates(
    posteriors: DataFrame,
    domains: list[str],
    domain_weights: Weights,
    source_weights: Weights | DataFrame,
    budget: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> DataFrame:
    """Add each document's sampling ``rate`` (expected copies) to the output of :func:`predict_domain_posteriors`.

    Each target is a normalised weight times ``budget`` times the total token count. Projected gradient
    descent minimises the squared errors, each divided by the token count of its domain or source. Each
    step runs one aggregation over the documents, then updates every rate and clips it to between
    0 and ``max_rate``. Iteration stops when no relative error changes by more than ``tolerance``, so
    infeasible targets are approached as closely as the bounds allow, and a warning is logged.

    ``source_weights`` may be a DataFrame of any size with ``source`` and ``weight`` columns. In that case
    every source has its own target, which is 0 for sources missing from the DataFrame.
    """
    domain_indices = range(len(domains))
    domain_tokens = _sum_domain_tokens(posteriors, len(domains))
    token_budget = budget * sum(domain_tokens)
    shares = _normalise_weights(domain_weights)
    targets = [token_budget * shares.get(name, 0.0) for name in domains]
    keyed_df, groups = _compute_source_targets(posteriors, source_weights, token_budget)
    n_groups = groups.count()
    can_broadcast = n_groups <= BROADCAST_ROWS
    n_tasks = n_groups // _GROUPS_PER_TASK + 1

    def compute_relative_errors(totals: list[float]) -> list[float]:
        return [
            (total - target) / max(tokens, 1.0)
            for total, target, tokens in zip(totals, targets, domain_tokens)
        ]

    initial_rate = float(min(budget, max_rate))
    rates_df, errors = keyed_df.withColumn(
        "rate", F.lit(initial_rate)
    ), compute_relative_errors([initial_rate * tokens for tokens in domain_tokens])
    initial_error = F.expr(
        f"({initial_rate!r}D * supply - target) / greatest(supply, 1)"
    )
    groups = groups.withColumn("miss", initial_error).coalesce(n_tasks)
    summary_exprs = [
        "nvl(max(abs(miss - earlier)), 0)",
        *(f"nvl(sum(by_domain[{i}]), 0)" for i in domain_indices),
    ]
    for step in range(1, max_steps + 1):
        source_errors = groups.select("group", "n_docs", "miss")
        if can_broadcast:
            joined = rates_df.join(F.broadcast(source_errors), "group")
        else:
            # The skew join is a union of two joins, so repartition to stop the partition count growing each step.
            joined = join_skewed_groups(
                rates_df, source_errors, ["group"], "n_docs"
            ).repartition("doc_id")
        domain_error_sql = " + ".join(
            f"posterior[{i}] * {errors[i]!r}D" for i in domain_indices
        )
        updated_rate = F.col("rate") - _STEP * F.expr(f"{domain_error_sql} + miss")
        clipped_rate = F.least(
            F.greatest(updated_rate, F.lit(0.0)), F.lit(float(max_rate))
        )
        rates_df = joined.withColumn("rate", clipped_rate).drop("n_docs", "miss")
        if not can_broadcast or step % _STEPS_PER_CHECKPOINT == 0:
            rates_df = materialize(rates_df)
        groups = materialize(
            _measure_target_error(rates_df, groups, len(domains)).coalesce(n_tasks)
        )
        max_source_change, *totals = groups.selectExpr(*summary_exprs).first()
        previous_errors, errors = errors, compute_relative_errors(totals)
        if (
            max(
                max_source_change,
                *(
                    abs(current - previous)
                    for current, previous in zip(errors, previous_errors)
                ),
            )
            <= tolerance
        ):
            break
    (max_source_error,) = groups.selectExpr("nvl(max(abs(miss)), 0)").first()
    if (max_error := max(max_source_error, *map(abs, errors))) > 10 * tolerance:
        log.warning(
            "A mixing target is missed by %.3g times the tokens that its domain or source has.",
            max_error,
        )
    return rates_df.drop("group")


def with_sampled_copies(rates_df: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``copies`` by stochastically rounding ``rate``. The random draw depends only on ``doc_id`` and ``seed``."""
    uniform_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 24) / 2.0**40
    return rates_df.withColumn("copies", F.floor(F.col("rate") + uniform_draw))


def resample(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, according to the ``copies`` for its ``doc_id`` in ``plan``."""
    copy_counts = plan.filter("copies > 0").select(
        F.col("doc_id").alias("owner"), "copies"
    )
    joined = docs.select(F.struct("*").alias("row")).join(
        broadcast_if_small(copy_counts), F.expr("row.doc_id <=> owner")
    )
    return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def plan_tempered_mix(
    docs: DataFrame,
    labelled_df: DataFrame,
    exponent: float = 0.7,
    budget: float = 1.0,
    max_rate: float = 4.0,
) -> DataFrame:
    """Return each document's ``source``, ``n_tokens``, ``posterior``, ``rate``, ``copies`` and most likely ``domain``.

    The domain model is fitted on ``labelled_df``, and targets come from :func:`compute_tempered_weights`.
    Null and empty texts have no tokens and get the rate of an average text from their source. Null
    sources are treated as one source. Empty input gives empty output, and no extra columns of ``docs`` are read.
    """
    model = fit_domains(labelled_df)
    posteriors = predict_domain_posteriors(docs, model)
    rates_df = fit_rates(
        posteriors,
        model.domains,
        *compute_tempered_weights(posteriors, model.domains, exponent),
        budget,
        max_rate,
    )
    predicted_domain = F.element_at(
        F.lit(model.domains),
        F.expr("int(array_position(posterior, array_max(posterior)))"),
    )
    return with_sampled_copies(rates_df).withColumn("domain", predicted_domain)
