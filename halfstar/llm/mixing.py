"""Resample a corpus to target domain weights using soft (probabilistic) domain assignments.

All per-document work uses built-in DataFrame and SQL functions. Tokens are whitespace-separated words.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.sql_text import sql_array, sql_double
from halfstar.llm.rows import materialize_and_cleanup, temp_column_name
from halfstar.operators.joins import lookup
from halfstar.sources.tables import small_table

log = logging.getLogger(__name__)

N_BUCKETS = 1 << 16
# Broadcast the weights table up to this many rows (about 100 MB in memory). Larger tables use a shuffle join.
MAX_BROADCAST_WEIGHTS = 1 << 21
# Weight of the uniform distribution mixed into each domain's word distribution.
SMOOTHING = 0.05

# Applies only to infeasible targets, where the optimiser could otherwise iterate indefinitely.
MAX_ITERATIONS = 60
# Fitting stops when every domain's error, or its change per step, is within this fraction of its own tokens.
TOLERANCE = 1e-4
# Posteriors below this threshold are lost to floating-point rounding next to the others.
NEGLIGIBLE = 1e-15


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes classifier over hashed words, for any number of domains.

    ``weights`` is sparse, with one row per hash ``bucket`` and ``domain`` index seen in training. ``n`` is the
    occurrence count and ``gain`` is the log-probability increase over a bucket unseen in that domain. ``is_first``
    flags exactly one row per bucket.
    """

    domains: Sequence[str]
    log_priors: Sequence[float]
    weights: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> DomainClassifier:
        """Train on ``text`` with its domain in ``label``. Rows with no label or no words add no word counts."""
        words = examples.filter("label IS NOT NULL").select(
            F.col("label").cast("string"), _words()
        )
        counts = words.groupBy("label", _word_bucket()).agg(
            F.count("*").alias("n"), F.expr("count_if(at = 0) AS n_docs")
        )
        counts = materialize_and_cleanup(counts, "domain-words")
        stats = counts.groupBy("label").agg(
            F.expr("sum(nvl2(bucket, n, 0)) AS n"), F.sum("n_docs").alias("n_docs")
        )
        stats = stats.filter("n > 0").orderBy("label").collect()

        domain_rows = [(row.label, index, row.n) for index, row in enumerate(stats)]
        domains = small_table(
            examples.sparkSession,
            domain_rows,
            "label string, domain int, n_words bigint",
        )
        weights = lookup(counts.dropna(), domains, "label", "inner").select(
            *("bucket", "domain", "n"),
            F.log1p(
                (1 - SMOOTHING) / SMOOTHING * N_BUCKETS * F.col("n") / F.col("n_words")
            ).alias("gain"),
            (
                F.col("domain") == F.min("domain").over(Window.partitionBy("bucket"))
            ).alias("is_first"),
        )
        log_priors = [math.log(row.n_docs) for row in stats]
        return cls(
            [row.label for row in stats],
            log_priors,
            materialize_and_cleanup(weights, "domain-weights"),
        )

    def memberships(self, docs: DataFrame) -> DataFrame:
        """Return the row count ``n``, per-row ``n_tokens`` and domain ``posteriors`` for each :func:`document_key`.

        Words aren't independent, so the log-likelihood is tempered by the square root of the word count.
        """
        words = docs.select(document_key().alias("key"), "text").select("key", _words())
        words = words.select(
            "key", (F.col("at") == 0).alias("starts_row"), _word_bucket()
        )
        if self.weights.count() <= MAX_BROADCAST_WEIGHTS:
            weighted_words = words.join(F.broadcast(self.weights), "bucket", "left")
        else:
            bucket_counts = self.weights.groupBy("bucket").agg(F.sum("n").alias("n"))
            weighted_words = lookup(words, self.weights, "bucket", counts=bucket_counts)
        domain_totals = weighted_words.groupBy("key", "domain").agg(
            F.expr("count_if(starts_row AND is_first IS NOT FALSE) AS n_rows"),
            F.expr("count_if(bucket IS NOT NULL AND is_first IS NOT FALSE) AS n_words"),
            F.sum("gain").alias("gain"),
        )
        doc_totals = domain_totals.groupBy("key").agg(
            F.sum("n_rows").alias("n"),
            F.expr("sum(n_words) DIV sum(n_rows) AS n_tokens"),
            F.expr(
                "map_from_entries(collect_list((domain, gain)) FILTER (WHERE domain IS NOT NULL)) AS evidence"
            ),
        )
        logit_sql = "(prior, domain) -> prior + coalesce(evidence[domain], 0) / n / sqrt(greatest(n_tokens, 1))"
        # Softmax. Using aggregate's finish function computes the max and the sum once instead of once per domain.
        odds_sql = "aggregate(logs, double('-inf'), (a, b) -> greatest(a, b), peak -> transform(logs, x -> exp(x - peak)))"
        normalize_sql = "aggregate(odds, 0D, (a, b) -> a + b, total -> transform(odds, x -> x / total))"
        logits = doc_totals.withColumn(
            "logs",
            F.expr(f"transform({_double_array_sql(self.log_priors)}, {logit_sql})"),
        )
        posteriors = logits.withColumn("odds", F.expr(odds_sql)).withColumn(
            "posteriors", F.expr(normalize_sql)
        )
        return materialize_and_cleanup(
            posteriors.select("key", "n", "n_tokens", "posteriors"), "memberships"
        )


@dataclass(frozen=True)
class Mixture:
    """The sampling ``rate`` for each row of :meth:`DomainClassifier.memberships`, and token counts per domain."""

    rates: DataFrame
    natural: Mapping[str, float]
    wanted: Mapping[str, float]
    expected: Mapping[str, float]

    @property
    def shortfall(self) -> dict[str, float]:
        """The number of tokens by which each domain falls short of its target, or 0 if within tolerance."""
        deficits = {
            domain: target - self.expected[domain]
            for domain, target in self.wanted.items()
        }
        return {
            domain: gap if gap > TOLERANCE * self.wanted[domain] else 0.0
            for domain, gap in deficits.items()
        }

    def assign(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add or replace the columns ``n_tokens``, ``posteriors`` (keyed by domain), ``rate`` and ``n_copies``.

        ``n_copies`` is the stochastically rounded rate, so its expected value equals the rate. The random value is
        a hash of the id and text, so it is deterministic across runs and identical for duplicate rows.
        """
        key_col = temp_column_name("key")
        struct_col = temp_column_name("found")
        uniform = F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 11) / 2.0**53
        domain_names = F.array(*map(F.lit, self.natural)).cast("array<string>")
        columns = {
            "n_tokens": F.col("n_tokens"),
            "posteriors": F.map_from_arrays(domain_names, "posteriors"),
            "rate": F.col("rate"),
            "n_copies": F.floor(F.col("rate") + uniform).cast("int"),
        }
        lookup_df = self.rates.withColumns(columns).select(
            F.col("key").alias(key_col), "n", F.struct(*columns).alias(struct_col)
        )
        joined = lookup(
            docs.withColumn(key_col, document_key()),
            lookup_df.drop("n"),
            key_col,
            counts=lookup_df,
        )
        return joined.withColumns(
            {name: F.col(struct_col)[name] for name in columns}
        ).drop(key_col, struct_col)

    def resample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Repeat each row ``n_copies`` times (see :meth:`assign`), leaving its columns unchanged."""
        row_col = temp_column_name("row")
        assigned = self.assign(
            docs.select("doc_id", "text", F.struct("*").alias(row_col)), seed
        )
        return assigned.select(F.inline(F.array_repeat(row_col, F.col("n_copies"))))


def document_key() -> Column:
    """Return a hash key shared by all duplicate rows of a document. A null id or text is treated as a regular value."""
    return F.xxhash64("doc_id", "text")


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float] | None = None,
    temperature: float = 2.0,
    total_tokens: float | None = None,
    max_rate: float | None = None,
) -> Mixture:
    """Fit a non-negative sampling rate per document so that each domain's expected token count meets its target.

    Minimises the squared residuals by accelerated projected gradient descent, starting from uniform rates. Each step
    is one aggregation over the memberships and stores only one number per domain. A document's rate is recomputed by
    replaying the steps, so no data is rewritten between iterations.

    The residuals are first preconditioned with the inverse of the domain overlap matrix, so that rare, uncertain
    domains converge as fast as the others. If the targets turn out to be infeasible, the fit restarts and finds the
    closest feasible mix, dividing each squared residual by the domain's natural token count. Any deficit is logged
    and reported as ``shortfall``.

    A null or empty text has zero tokens and its posterior equals the prior. Long texts are not truncated, and
    duplicate rows are each counted. If there are no known domains or no tokens, every rate is 1. Empty input yields
    no rates.

    :param weights: relative target weight per domain; omitted domains get 0. Defaults to the natural proportions
        raised to the power of ``1 / temperature``, which upsamples small domains.
    :param total_tokens: total token count of the mix. Defaults to that of the corpus.
    :param max_rate: optional upper bound on the rates. It can make a small domain's target infeasible.
    """
    domains = classifier.domains
    if weights is not None and (
        set(weights) - set(domains)
        or not any(weights.values())
        or min(weights.values()) < 0
    ):
        raise ValueError(
            f"weights must be of the domains {domains}, none negative and not all zero"
        )
    members = classifier.memberships(docs)

    overlap = _domain_overlap_matrix(members, len(domains))
    natural = overlap.sum(axis=0)
    if not any(natural):
        zeros = dict.fromkeys(domains, 0.0)
        return Mixture(members.withColumn("rate", F.lit(1.0)), zeros, zeros, zeros)

    total = sum(natural) if total_tokens is None else total_tokens
    weights = weights or {
        domain: tokens ** (1 / temperature) for domain, tokens in zip(domains, natural)
    }
    targets = np.array(
        [total * weights.get(domain, 0) / sum(weights.values()) for domain in domains]
    )
    initial_rate = min(
        float(total / sum(natural)), math.inf if max_rate is None else max_rate
    )
    clipped_natural = np.maximum(natural, 1.0)
    abs_tol = TOLERANCE * np.where(targets > 0, targets, clipped_natural)

    def optimize(
        preconditioner: np.ndarray, require_feasible: bool
    ) -> tuple[list[list[float]], np.ndarray] | None:
        steps: list[list[float]] = []
        expected = previous = initial_rate * natural
        n_stalled = 0
        # Require two stalled steps in a row: a single one may just be the turning point of an oscillation.
        while n_stalled < 2 and any(abs(expected - targets) > abs_tol):
            # Totals are linear in the rates, so they can be extrapolated without another pass over the documents.
            momentum = len(steps) / (len(steps) + 3) if len(steps) > 1 else 0.0
            residuals = (
                preconditioner @ (expected + momentum * (expected - previous) - targets)
            ).tolist()
            steps.append([*residuals, momentum])
            totals, lower_bound = _compute_tokens_and_lower_bound(
                members,
                _sampling_rate_sql(initial_rate, steps, max_rate),
                residuals,
                total,
                max_rate,
            )
            if (
                require_feasible
                and lower_bound > targets @ residuals + abs_tol @ np.abs(residuals) / 10
            ):
                return None
            previous, expected = expected, totals
            log.info(
                "after %d steps a domain is off by %.0f tokens",
                len(steps),
                max(abs(expected - targets)),
            )
            # While the targets may be feasible, measure progress relative to the residual to avoid stopping early.
            scale = abs(expected - targets) if require_feasible else expected / 10
            n_stalled = (
                n_stalled + 1
                if all(
                    abs(expected - previous) <= TOLERANCE * np.maximum(scale, abs_tol)
                )
                else 0
            )
            if not require_feasible and len(steps) == MAX_ITERATIONS:
                break
        return steps, expected

    # Every document has a non-zero posterior for every domain, so a zero target is always infeasible.
    solution = (
        optimize(np.linalg.pinv(overlap, rtol=1e-12), require_feasible=True)
        if all(targets > 0)
        else None
    )
    steps, expected = solution or optimize(
        np.diag(1 / clipped_natural), require_feasible=False
    )
    rates = members.withColumn(
        "rate", F.expr(_sampling_rate_sql(initial_rate, steps, max_rate))
    )
    mixture = Mixture(
        rates,
        *(
            dict(zip(domains, tokens.tolist()))
            for tokens in (natural, targets, expected)
        ),
    )
    for domain, tokens in mixture.shortfall.items():
        if tokens:
            log.warning(
                "domain %s is %.0f tokens short of its target of %.0f",
                domain,
                tokens,
                mixture.wanted[domain],
            )
    return mixture


def _domain_overlap_matrix(members: DataFrame, n_domains: int) -> np.ndarray:
    """Sum tokens weighted by both posteriors for each domain pair. Each row sums to that domain's natural tokens."""
    overlap = np.zeros((n_domains, n_domains))
    if n_domains:
        exploded = members.selectExpr(
            "*", "posexplode(posteriors) AS (domain, share)"
        ).filter(F.col("share") > NEGLIGIBLE)
        pairs = exploded.selectExpr(
            "*", "posexplode(posteriors) AS (other, other_share)"
        ).groupBy("domain", "other")
        cells = pairs.agg(
            F.expr("sum(n * n_tokens * share * other_share) AS tokens")
        ).toArrow()
        overlap[cells["domain"].to_numpy(), cells["other"].to_numpy()] = cells[
            "tokens"
        ].to_numpy()
    return overlap


def _compute_tokens_and_lower_bound(
    members: DataFrame,
    rate: str,
    residuals: Sequence[float],
    total: float,
    max_rate: float | None,
) -> tuple[np.ndarray, float]:
    """Return each domain's token count at ``rate``, and a lower bound on their sum weighted by ``residuals``.

    The bound holds for any mix of ``total`` tokens, so targets whose weighted sum is below it are infeasible.
    """
    gradients = members.filter("n_tokens > 0").selectExpr(
        "n * n_tokens AS tokens",
        f"{rate} AS rate",
        f"{_gradient_sql(_double_array_sql(residuals))} AS gradient",
        "posteriors",
    )
    # A document's posteriors sum to 1, so summing the last aggregate across domains gives the overall total.
    agg_exprs = (
        "sum(tokens * share * rate)",
        "min(gradient)",
        "sum(tokens * share * least(gradient, 0D))",
    )
    by_domain = gradients.selectExpr(
        "*", "posexplode(posteriors) AS (domain, share)"
    ).groupBy("domain")
    _, totals, min_gradients, negative_sums = np.array(
        sorted(by_domain.agg(*map(F.expr, agg_exprs)).collect())
    ).T
    return totals, max(
        total * min_gradients.min(),
        -math.inf if max_rate is None else max_rate * negative_sums.sum(),
    )


def _gradient_sql(residuals_sql: str) -> str:
    return f"aggregate(zip_with(posteriors, {residuals_sql}, (share, gap) -> share * gap), 0D, (a, b) -> a + b)"


def _sampling_rate_sql(
    start: float, steps: Sequence[Sequence[float]], max_rate: float | None
) -> str:
    """Build the SQL for a document's rate. Each step holds the preconditioned residual per domain, then the momentum.

    The per-token gradient is the posterior-weighted mean of the residuals, so a step size of 1 is always stable.
    """
    if not steps:
        return sql_double(start)
    updated = f"rates[0] + step.momentum * (rates[0] - rates[1]) - {_gradient_sql('step.excess')}"
    projected = f"greatest({updated}, 0D)"
    if max_rate is not None:
        projected = f"least({projected}, {sql_double(max_rate)})"
    step_lambda = f"(rates, step) -> array({projected}, rates[0])"
    step_structs = (
        f"struct({_double_array_sql(step[:-1])} AS excess, {sql_double(step[-1])} AS momentum)"
        for step in steps
    )
    return f"aggregate({sql_array(step_structs)}, {_double_array_sql([start, start])}, {step_lambda})[0]"


def _double_array_sql(values: Iterable[float]) -> str:
    return f"CAST({sql_array(map(sql_double, values))} AS array<double>)"


def _words() -> Column:
    """Explode ``text`` into each ``word`` and its position ``at``. Position 0 always exists; its word may be empty."""
    return F.posexplode(F.split(F.coalesce("text", F.lit("")), r"\s+")).alias(
        "at", "word"
    )


def _word_bucket() -> Column:
    return F.when(
        F.col("word") != "", F.xxhash64("word").bitwiseAND(N_BUCKETS - 1)
    ).alias("bucket")
