"""The beta-geometric/beta-Bernoulli (BG/BB) model of repeat deposits and unobserved dropout.

After their first month, a customer may drop out permanently at the start of any month, and
otherwise deposits that month with some probability. Both probabilities are beta-distributed across
customers. See Fader, Hardie and Shang, "Customer-Base Analysis in a Discrete-Time Noncontractual
Setting" (2010).

The likelihood depends only on a customer's recency/frequency pattern: the months ``observed`` after
the first, how many of them had deposits (``repeats``) and the latest such month (``last_repeat``).
The model is fitted in Spark on customer counts per pattern.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PATTERN_COLUMNS = ("observed", "repeats", "last_repeat")

# The variance of a normal prior on each log parameter, which keeps the fit defined on sparse data.
_PRIOR_VARIANCE = 9.0
# Fitting stops when a step's predicted log likelihood gain per customer falls below this value.
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 60


@dataclass(frozen=True)
class BetaProbability:
    """A probability distributed as Beta(a, b) across customers, for up to ``trials`` months."""

    a: float
    b: float
    trials: int

    def log_probability(self, successes: Column, failures: Column) -> Column:
        """Return the log probability of a specific sequence of successes and failures."""
        sum_a, sum_b, sum_ab = self._partial_sums(np.log, successes, failures)
        return sum_a + sum_b - sum_ab

    def gradient(self, successes: Column, failures: Column) -> list[Column]:
        """Return the gradient of ``log_probability`` with respect to log(a) and log(b)."""
        sum_a, sum_b, sum_ab = self._partial_sums(np.reciprocal, successes, failures)
        return [self.a * (sum_a - sum_ab), self.b * (sum_b - sum_ab)]

    def _partial_sums(
        self, term_func, successes: Column, failures: Column
    ) -> list[Column]:
        """Sum ``term_func`` over the factors of the rising factorials of a, b and a + b.

        Ratios of beta functions at integer offsets reduce to rising factorials, so the sums can be
        precomputed as lookup tables.
        """
        factor_ranges = (
            (self.a, successes),
            (self.b, failures),
            (self.a + self.b, successes + failures),
        )
        return [
            _lookup_by_index(
                [0.0, *np.cumsum(term_func(start + np.arange(self.trials)))], length
            )
            for start, length in factor_ranges
        ]


def _lookup_by_index(values: list[float], index: Column) -> Column:
    return F.get(F.from_json(F.lit(json.dumps(values)), "array<double>"), index)


@dataclass(frozen=True)
class DropoutModel:
    """The distributions of monthly deposit and dropout probabilities across customers."""

    deposit: BetaProbability
    leave: BetaProbability

    @classmethod
    def from_logs(cls, log_params: np.ndarray, max_months: int) -> "DropoutModel":
        a, b, c, d = map(float, np.exp(log_params))
        return cls(BetaProbability(a, b, max_months), BetaProbability(c, d, max_months))

    def posterior(self, patterns: DataFrame) -> DataFrame:
        """Add each pattern's ``likelihood``, ``gradient`` and ``still_saving`` probability.

        These marginalise over the unobserved number of months the customer remained active.
        """
        active_months = F.col("stayed")
        repeats = F.col("repeats")
        dropped_out = (active_months < F.col("observed")).cast("int")
        deposit_counts = (repeats, active_months - repeats)
        dropout_counts = (dropped_out, active_months)
        weight = F.exp(
            self.deposit.log_probability(*deposit_counts)
            + self.leave.log_probability(*dropout_counts)
        )
        gradient = [
            *self.deposit.gradient(*deposit_counts),
            *self.leave.gradient(*dropout_counts),
        ]

        def posterior_mean(value: Column) -> Column:
            return F.sum(F.col("weight") * value) / F.sum("weight")

        return (
            patterns.withColumn(
                "stayed", F.explode(F.sequence("last_repeat", "observed"))
            )
            .withColumn("weight", weight)
            .groupBy(*patterns.columns)
            .agg(
                F.sum("weight").alias("likelihood"),
                F.array(*map(posterior_mean, gradient)).alias("gradient"),
                posterior_mean(1 - dropped_out).alias("still_saving"),
            )
        )

    def future_deposit_months(self, horizon: int, discount: float) -> Column:
        """Return the discounted expected number of months with deposits for a ``posterior`` row."""
        future_months = np.arange(self.leave.trials + 1)[:, None] + np.arange(horizon)
        discounted_retention = (
            discount
            * (self.leave.b + future_months)
            / (self.leave.a + self.leave.b + future_months)
        )
        remaining_months = _lookup_by_index(
            np.cumprod(discounted_retention, axis=1).sum(axis=1).tolist(),
            F.col("observed"),
        )
        a, b = self.deposit.a, self.deposit.b
        deposit_probability = (a + F.col("repeats")) / (a + b + F.col("observed"))
        return F.col("still_saving") * deposit_probability * remaining_months


def fit_dropout_model(patterns: DataFrame, max_months: int) -> DropoutModel:
    """Maximise the log posterior for patterns of up to ``max_months``, weighted by ``customers``.

    Each iteration is one Spark aggregation. Steps follow the Berndt-Hall-Hall-Hausman (BHHH)
    method, which estimates curvature from the gradients, and are halved until the fit improves.
    """
    log_params = np.log([1.0, 1.0, 1.0, 20.0])
    step = np.zeros(4)
    best_log_posterior = -np.inf
    for _ in range(_MAX_ITERATIONS):
        num_customers, log_posterior, gradient, curvature = _evaluate_log_posterior(
            patterns, log_params + step, max_months
        )
        if not log_posterior > best_log_posterior:
            step /= 2
            continue
        log_params = log_params + step
        best_log_posterior = log_posterior
        step = np.linalg.solve(curvature, gradient)
        if gradient @ step < _TOLERANCE * max(num_customers, 1000):
            break
        step /= max(1.0, np.abs(step).max())
    return DropoutModel.from_logs(log_params, max_months)


def _evaluate_log_posterior(
    patterns: DataFrame, log_params: np.ndarray, max_months: int
) -> tuple[float, float, np.ndarray, np.ndarray]:
    """Return the customer count and the log posterior, gradient and curvature at ``log_params``."""
    num_params = len(log_params)
    partials = [F.col("gradient")[i] for i in range(num_params)]
    terms = [
        F.lit(1),
        F.log("likelihood"),
        *partials,
        *(x * y for x in partials for y in partials),
    ]
    posterior = DropoutModel.from_logs(log_params, max_months).posterior(patterns)
    totals = posterior.agg(
        *(F.sum(F.col("customers") * term) for term in terms)
    ).first()
    num_customers, log_likelihood, *derivatives = (total or 0.0 for total in totals)
    return (
        num_customers,
        log_likelihood - log_params @ log_params / (2 * _PRIOR_VARIANCE),
        np.array(derivatives[:num_params]) - log_params / _PRIOR_VARIANCE,
        np.reshape(derivatives[num_params:], (num_params, num_params))
        + np.eye(num_params) / _PRIOR_VARIANCE,
    )
