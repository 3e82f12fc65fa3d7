"""Resample a corpus to match target weights, using soft domain assignments.

A document contributes tokens to each domain in proportion to its posterior, so domains cannot be scaled independently.
Instead, each document gets a *sampling rate* (its expected number of copies), and the rates are fitted by least squares
so that expected token counts match the targets. Sources, which are hard assignments, can also have targets.
Per-source statistics stay in a DataFrame, so the number of sources is not limited.

Null and empty texts have no tokens and are excluded. Texts are not truncated and duplicate rows each count in full.
Empty input produces an empty mixture. Input columns are overwritten only if they share a name with an output column.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_position,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    first,
    floor,
    from_json,
    greatest,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from aerolake.functions.columns import ColumnOrName, column, evaluate_once
from aerolake.llm.columns import unique_column_name, with_struct_fields
from aerolake.llm.domains import DomainClassifier
from aerolake.llm.words import let
from aerolake.operators.joins import broadcast_if_small, is_broadcastable, union_batches
from aerolake.session import cached, materialize_iteration

log = logging.getLogger(__name__)

# Repeating data for up to about four epochs is nearly as effective as using new data (Muennighoff et al., 2023).
MAX_RATE = 4.0


class TokenAllocation(NamedTuple):
    """Token counts for a domain or source: ``available`` in the corpus, ``target``, and ``expected`` after sampling."""

    kind: str
    name: str | None
    available: float
    target: float
    expected: float


@dataclass(frozen=True)
class SamplingRates:
    """Per-document sampling rates, stored as gradient steps from the initial rate ``start``.

    A document's gradient is the dot product of its posterior and a global vector, plus a per-source *shift*. Any rate
    can be recomputed by replaying the steps, so there is no per-document state to store or lose on executor failure.
    """

    start: float
    limit: float
    steps: tuple[list[float], ...] = ()

    def of(self, posterior: Column, shifts: Column) -> Column:
        """Compute a document's sampling rate, clipping it to ``[0, limit]`` after each step."""

        def apply_update(rate: Column, update: Column) -> Column:
            return least(greatest(rate + update, lit(0.0)), lit(self.limit))

        steps = _typed_literal(self.steps, "array<array<double>>")
        updates = zip_with(
            steps,
            shifts,
            lambda step, shift: _dot(posterior, step) + coalesce(shift, lit(0.0)),
        )
        return aggregate(updates, lit(float(self.start)), apply_update)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates and the resulting token allocations.

    If sources have targets, ``sources`` holds each ``source`` with its :class:`TokenAllocation` counts and ``shifts``.
    ``other_shifts`` comes from the null-source row and applies to all unlisted sources.
    """

    classifier: DomainClassifier
    rates: SamplingRates
    domain_shares: tuple[TokenAllocation, ...]
    text: str
    source: str
    sources: DataFrame | None = None
    other_shifts: tuple[float, ...] = ()

    @property
    def shares(self) -> tuple[TokenAllocation, ...]:
        """All domain and source allocations. Collects ``sources`` to the driver; query it directly if it is large."""
        if self.sources is None:
            return self.domain_shares
        stats = self.sources.select(
            "source", "available", "target", "expected"
        ).orderBy(asc_nulls_last("source"))
        return (
            *self.domain_shares,
            *(TokenAllocation("source", *row) for row in stats.collect()),
        )

    def with_rates(
        self, docs: DataFrame, key: str = "doc_id", seed: int = 0
    ) -> DataFrame:
        """Add ``n_tokens``, the most likely ``domain`` and its ``posterior``, the sampling ``rate`` and ``copies``.

        Tokens are words, and a document with none has rate 0. ``copies`` is the rate rounded up or down using a hash of
        key, text and seed, so reruns and duplicate rows get the same value. Ties between domains are broken by name.
        """
        prediction_col = unique_column_name(docs, "classified")
        shifts_col = unique_column_name(docs, "fitted")
        sampling = self._drawn(col(prediction_col), col(shifts_col), key, seed)
        return with_struct_fields(
            self._prepared(docs, prediction_col, shifts_col), sampling
        ).drop(prediction_col, shifts_col)

    def sample(self, docs: DataFrame, key: str = "doc_id", seed: int = 0) -> DataFrame:
        """Resample the corpus, emitting each row ``copies`` times as computed by :meth:`with_rates`.

        No shuffle is needed unless the sources table is too large to broadcast.
        """
        prediction_col, shifts_col, copy_col = (
            unique_column_name(docs, name) for name in ("classified", "fitted", "copy")
        )
        copies = array_repeat(
            lit(0),
            self._drawn(col(prediction_col), col(shifts_col), key, seed)["copies"],
        )
        prepared = self._prepared(docs, prediction_col, shifts_col)
        return prepared.withColumn(copy_col, explode(copies)).drop(
            prediction_col, shifts_col, copy_col
        )

    def _prepared(
        self, docs: DataFrame, prediction_col: str, shifts_col: str
    ) -> DataFrame:
        """Add the classifier output as ``prediction_col`` and the per-source shifts as ``shifts_col``."""
        shifts = _typed_literal(self.other_shifts)
        if self.sources is not None:
            shift_lookup = broadcast_if_small(
                self.sources.select(struct("source", "shifts").alias(shifts_col))
            )
            docs = docs.join(
                shift_lookup,
                col(self.source).cast("string") == col(shifts_col)["source"],
                "left",
            )
            shifts = coalesce(col(shifts_col)["shifts"], shifts)
        return docs.withColumns(
            {prediction_col: self.classifier.classify(self.text), shifts_col: shifts}
        )

    def _drawn(self, prediction: Column, shifts: Column, key: str, seed: int) -> Column:
        n_tokens = prediction["n_words"]
        posterior = prediction["posterior"]
        rate = when(
            n_tokens > 0, let(posterior, lambda probs: self.rates.of(probs, shifts))
        ).otherwise(0.0)
        uniform = shiftrightunsigned(xxhash64(lit(seed), key, self.text), 11) / 2**53
        top_domain_pos = array_position(posterior, array_max(posterior)).cast("int")
        fields = [
            n_tokens.alias("n_tokens"),
            element_at(lit(list(self.classifier.domains)), top_domain_pos).alias(
                "domain"
            ),
            array_max(posterior).alias("posterior"),
        ]
        return let(
            rate,
            lambda r: struct(
                *fields, r.alias("rate"), floor(r + uniform).cast("int").alias("copies")
            ),
        )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    domain_weights: Mapping[str, float],
    source_weights: Mapping[str | None, float] | DataFrame | None = None,
    total_tokens: float | None = None,
    max_rate: float = MAX_RATE,
    tolerance: float = 1e-3,
    max_steps: int = 50,
    text: str = "text",
    source: str = "source",
) -> Mixture:
    """Fit sampling rates in ``[0, max_rate]`` on all of ``docs`` to yield ``total_tokens`` (default: the corpus size).

    Weights are relative, and unlisted domains get weight 0. ``source_weights`` may be a DataFrame with ``source`` and
    ``weight`` columns. Unlisted sources, including null, share the weight of the ``None`` key. The weight of a domain
    or source with no tokens is redistributed, and if no weight remains, the current proportions are kept. Fitting stops
    when each domain's absolute error and the summed absolute error of all sources are within ``tolerance``, as a
    fraction of the token budget. If the targets are infeasible, log a warning and return the closest mixture.
    """
    weights = (
        None
        if source_weights is None
        else _build_weight_table(docs.sparkSession, source_weights)
    )
    if min(domain_weights.values(), default=0) < 0 or not (
        weights is None or weights.filter("weight < 0").isEmpty()
    ):
        raise ValueError("Weights must not be negative")

    n_domains = len(classifier.domains)
    with cached(
        _aggregate_profiles(docs, classifier.classify(text), source, weights)
    ) as profiles:
        available = np.array(
            profiles.select(
                _weighted_vector_sum("tokens", "posterior", n_domains)
            ).first()[0]
        )
        corpus_tokens = available.sum()
        token_budget = float(corpus_tokens if total_tokens is None else total_tokens)
        targets = token_budget * _proportions(
            classifier.domains, domain_weights, available
        )
        initial_rates = SamplingRates(
            min(token_budget / corpus_tokens, max_rate) if corpus_tokens else 0.0,
            float(max_rate),
        )
        sources = (
            None
            if weights is None
            else _source_targets(
                profiles, weights, token_budget, initial_rates, n_domains
            )
        )
        fit = _run_gradient_descent(
            profiles,
            sources,
            targets,
            initial_rates,
            tolerance * token_budget,
            max_steps,
        )

    if fit.miss > tolerance * token_budget:
        log.warning(
            "The mix misses a target by %.0f of %.0f tokens", fit.miss, token_budget
        )
    domain_stats = zip(
        classifier.domains, available.tolist(), targets.tolist(), fit.expected.tolist()
    )
    mixture = Mixture(
        classifier,
        fit.rates,
        tuple(TokenAllocation("domain", *row) for row in domain_stats),
        text,
        source,
    )
    if fit.sources is None:
        return mixture
    sources = fit.sources.select("source", "available", "target", "expected", "shifts")
    return replace(
        mixture,
        sources=sources,
        other_shifts=tuple(sources.filter("source IS NULL").first()["shifts"]),
    )


class _FitState(NamedTuple):
    """Optimizer state for ``rates``: ``expected`` tokens per domain, statistics for ``sources``, and max error ``miss``.

    ``owed`` is the change in tokens per domain if every source were scaled to its target. ``moved`` is the total
    absolute change in per-source token counts during the last step.
    """

    rates: SamplingRates
    expected: np.ndarray
    miss: float
    sources: DataFrame | None = None
    owed: np.ndarray | float = 0.0
    moved: float = 0.0


def _build_weight_table(
    spark: SparkSession, weights: Mapping[str | None, float] | DataFrame
) -> DataFrame:
    """Return the total ``weight`` per ``source``, always including a row for the null source."""
    if not isinstance(weights, DataFrame):
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights = spark.createDataFrame(rows, "source string, weight double")
    typed_weights = weights.selectExpr(
        "string(source) AS source", "double(weight) AS weight"
    )
    default_row = spark.sql("SELECT string(NULL) AS source, 0D AS weight")
    return materialize_iteration(
        typed_weights.union(default_row)
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )


def _aggregate_profiles(
    docs: DataFrame, prediction: Column, source: str, weights: DataFrame | None
) -> DataFrame:
    """Sum ``tokens`` by ``source`` and ``posterior``. Sources not listed in ``weights`` are set to null."""
    source_expr = lit(None) if weights is None else col(source)
    classified = docs.select(
        source_expr.cast("string").alias("source"), prediction.alias("classified")
    )
    profiles = classified.groupBy(
        "source", col("classified.posterior").alias("posterior")
    )
    profiles = profiles.agg(F.sum("classified.n_words").alias("tokens"))
    if weights is None:
        return materialize_iteration(profiles)
    listed_sources = broadcast_if_small(weights.select(col("source").alias("named")))
    joined = profiles.join(listed_sources, col("source") == col("named"), "left")
    return materialize_iteration(
        joined.selectExpr("named AS source", "posterior", "tokens")
    )


def _source_targets(
    profiles: DataFrame,
    weights: DataFrame,
    token_budget: float,
    rates: SamplingRates,
    n_domains: int,
) -> DataFrame:
    """Build the initial per-source state, including ``target``, ``mean`` posterior and expected tokens ``by_domain``."""
    aggs = [
        expr("double(coalesce(sum(tokens), 0)) AS available"),
        expr("coalesce(max(weight), 0D) AS weight"),
    ]
    grouped = union_batches(profiles, weights).groupBy("source")
    sources = materialize_iteration(
        grouped.agg(
            *aggs,
            _weighted_vector_sum("tokens", "posterior", n_domains).alias("by_domain"),
        )
    )
    available = col("available")
    effective_weight = expr("if(available > 0, weight, 0D)")
    total_weight, corpus_tokens = sources.agg(
        F.sum(effective_weight), F.sum(available)
    ).first()
    targets = sources.select(
        "source",
        "available",
        (
            token_budget
            * (
                effective_weight / total_weight
                if total_weight
                else available / (corpus_tokens or 1)
            )
        ).alias("target"),
        transform(
            "by_domain", lambda tokens: tokens / greatest(available, lit(1.0))
        ).alias("mean"),
        _typed_literal([]).alias("shifts"),
        (available * float(rates.start)).alias("expected"),
        transform("by_domain", lambda tokens: tokens * float(rates.start)).alias(
            "by_domain"
        ),
    )
    return targets.withColumn("before", col("expected"))


def _run_gradient_descent(
    profiles: DataFrame,
    sources: DataFrame | None,
    targets: np.ndarray,
    rates: SamplingRates,
    abs_tolerance: float,
    max_steps: int,
) -> _FitState:
    """Run projected gradient descent. Each step scans the profiles once and collects only per-domain sums.

    Residuals are preconditioned by the inverse second-moment matrix of the memberships. This makes the optimal step
    size 1, and without the rate bounds the first step would be exact.
    """
    n_domains = len(targets)
    source_residual = col("target") - col("expected")
    solve = _build_step_solver(profiles, sources, n_domains)
    max_size_shifts = array_repeat(lit(0.0), max_steps).alias("shifts")
    can_broadcast = sources is not None and is_broadcastable(
        sources.select("source", max_size_shifts)
    )

    def evaluate_fit(rates: SamplingRates, sources: DataFrame | None) -> _FitState:
        if sources is None:
            scaled = _with_expected_tokens(
                profiles.withColumn("shifts", _typed_literal([])), rates
            )
            expected = np.array(
                scaled.select(
                    _weighted_vector_sum("tokens", "posterior", n_domains)
                ).first()[0]
            )
            return _FitState(rates, expected, np.abs(targets - expected).max())
        per_domain = _weighted_vector_sum(
            lit(1.0), "by_domain", n_domains
        ), _weighted_vector_sum(source_residual, "mean", n_domains)
        overall = F.sum(F.abs(source_residual)), expr("sum(abs(expected - before))")
        expected, source_adjustment, error, source_change = sources.agg(
            *per_domain, *overall
        ).first()
        error = max(error, np.abs(targets - expected).max())
        return _FitState(
            rates,
            np.array(expected),
            error,
            sources,
            np.array(source_adjustment),
            source_change,
        )

    def update_sources(
        sources: DataFrame, rates: SamplingRates, correction: np.ndarray
    ) -> DataFrame:
        shift = source_residual / greatest("available", lit(1.0)) + _dot(
            col("mean"), _typed_literal(correction.tolist())
        )
        shifts = array_append("shifts", F.round(shift, 8)).alias("shifts")
        sources = sources.select(
            "source",
            "available",
            "target",
            "mean",
            shifts,
            col("expected").alias("before"),
        )
        shift_lookup = (
            sources.select("source", "shifts")
            .toDF("named", "shifts")
            .hint("broadcast" if can_broadcast else "merge")
        )
        scaled = _with_expected_tokens(
            profiles.join(shift_lookup, col("source").eqNullSafe(col("named"))), rates
        )
        passthrough = [
            first(name, ignorenulls=True).alias(name) for name in sources.columns[1:]
        ]
        sums = [
            expr("coalesce(sum(tokens), 0D) AS expected"),
            _weighted_vector_sum("tokens", "posterior", n_domains).alias("by_domain"),
        ]
        return materialize_iteration(
            union_batches(scaled, sources).groupBy("source").agg(*passthrough, *sums)
        )

    fit = evaluate_fit(rates, sources)
    while len(rates.steps) < max_steps and fit.miss > abs_tolerance:
        step, correction = solve(targets - fit.expected - fit.owed)
        # Round so that floating-point summation order across tasks does not affect the result.
        rates = replace(rates, steps=(*rates.steps, step.round(8).tolist()))
        prev_fit = fit
        fit = evaluate_fit(
            rates,
            None if sources is None else update_sources(fit.sources, rates, correction),
        )
        if (
            max(np.abs(fit.expected - prev_fit.expected).max(), fit.moved)
            < abs_tolerance / 100
        ):
            break
    return fit


def _build_step_solver(
    profiles: DataFrame, sources: DataFrame | None, n_domains: int
) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Return a solver that maps domain residuals, net of source scaling, to a step and a source shift correction.

    Each document has one source, so the source block of the moment matrix is diagonal and can be eliminated (Schur
    complement). This leaves the within-source scatter matrix of the posteriors, with one row per domain.
    """
    moments = _weighted_second_moments(profiles, "tokens", "posterior", n_domains)
    source_moments = (
        np.zeros((n_domains, n_domains))
        if sources is None
        else _weighted_second_moments(sources, "available", "mean", n_domains)
    )
    diagonal = np.where(moments.diagonal() > 0, moments.diagonal(), 1.0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        (moments - source_moments) / np.sqrt(np.outer(diagonal, diagonal))
    )
    eigenvectors = eigenvectors / np.sqrt(diagonal)[:, None]
    has_variance = eigenvalues > 1e-4
    free_basis = eigenvectors[:, has_variance]
    null_basis = eigenvectors[:, ~has_variance]
    penalty = np.diag(diagonal) + source_moments

    def solve(residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # When the source determines the domain, their targets can conflict. Split the residual between them.
        conflict = null_basis @ np.linalg.solve(
            null_basis.T @ penalty @ null_basis, null_basis.T @ residuals
        )
        step = free_basis @ (
            free_basis.T @ (residuals - penalty @ conflict) / eigenvalues[has_variance]
        )
        return step, conflict - step

    return solve


def _weighted_second_moments(
    df: DataFrame, weight: str, vector: str, size: int
) -> np.ndarray:
    """Compute the weighted sum of each vector's outer product with itself."""
    entries = df.select(weight, vector, posexplode(vector).alias("row", "a")).filter(
        "a > 0"
    )
    products = entries.select(
        weight, "row", "a", posexplode(vector).alias("column", "b")
    ).filter("b > 0")
    moments = np.zeros((size, size))
    for i, j, value in (
        products.groupBy("row", "column").agg(expr(f"sum({weight} * a * b)")).collect()
    ):
        moments[i, j] = value
    return moments


def _with_expected_tokens(profiles: DataFrame, rates: SamplingRates) -> DataFrame:
    """Scale each profile's ``tokens`` by the sampling rate for its ``posterior`` and ``shifts``."""
    tokens = col("tokens") * rates.of(col("posterior"), col("shifts"))
    return profiles.select("source", "posterior", evaluate_once(tokens).alias("tokens"))


def _weighted_vector_sum(weight: ColumnOrName, vector: str, size: int) -> Column:
    """Return an aggregate expression for the element-wise weighted sum of an array column."""
    return array(
        *(
            coalesce(F.sum(column(weight) * col(vector)[i]), lit(0.0))
            for i in range(size)
        )
    )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _typed_literal(values: Sequence, data_type: str = "array<double>") -> Column:
    return from_json(lit(json.dumps(values)), data_type)


def _proportions(
    names: Sequence[str | None], weights: Mapping, available: np.ndarray
) -> np.ndarray:
    effective_weights = np.array([weights.get(name, 0.0) for name in names]) * (
        available > 0
    )
    effective_weights = effective_weights if effective_weights.any() else available
    return effective_weights / (effective_weights.sum() or 1)
