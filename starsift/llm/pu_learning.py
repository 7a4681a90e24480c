"""Positive-unlabelled (PU) logistic regression with the non-negative risk estimator (Kiryo et al., 2017).

If a fraction ``prior`` of all rows is positive, the negative-class loss can be estimated without negative labels:
it is the loss of labelling every row negative, minus ``prior`` times that loss on the trusted positives. A model
can drive this unbiased estimate below zero by overfitting the trusted rows, so it is clamped at zero:

    risk = prior * mean[trusted] loss(+) + max(0, mean[all] loss(-) - prior * mean[trusted] loss(-))

For a linear model with logistic loss this is convex, and Newton's method minimises it in about ten
passes. Each pass scans all rows, and tasks return only fixed-size partial sums.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr

from starsift.llm.vector_sums import sum_over_batches

# The prior is estimated from a histogram of scores from 0 to 2, where 1 is the base rate of being trusted.
_N_BINS = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``prior`` is the fraction of positives among all rows, and is estimated if None. Overestimating it causes false
    positives, while underestimating it only scales down the scores of positives, so an estimate is reduced by
    the fraction ``prior_margin`` and by its sampling error. ``ridge`` is the L2 penalty relative to one trusted
    row. Training stops when a step's predicted improvement is below ``min_gain``, or after ``max_passes``.
    """

    prior: float | None = None
    prior_margin: float = 0.02
    ridge: float = 0.05
    min_gain: float = 1e-4
    max_passes: int = 40

    def __post_init__(self) -> None:
        if (
            not (self.prior is None or 0 < self.prior < 1)
            or not 0 <= self.prior_margin < 1
            or self.ridge <= 0
        ):
            raise ValueError(
                "prior and prior_margin must lie between 0 and 1, and ridge above 0"
            )


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression ``weights`` and ``bias``, and the class ``prior`` used to fit them."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def probability(self, features_col: str) -> Column:
        """Return the positive-class probability for the array column ``features_col``."""
        terms = (
            f"{weight!r}D * {features_col}[{i}]"
            for i, weight in enumerate(self.weights)
            if weight
        )
        return 1 / (1 + exp(-expr(" + ".join([f"{self.bias!r}D", *terms]))))


def fit_positive_unlabelled(
    examples: DataFrame, n_features: int, config: TrainingConfig = TrainingConfig()
) -> LinearModel:
    """Fit a model to a materialized table of ``(features, is_trusted)``. The unlabelled set is all rows, trusted or not.

    Trusted rows must be a representative sample of the positives. If there are none, the model scores every row 0.5.
    """
    examples = examples.selectExpr(
        "features", "is_trusted", "pmod(xxhash64(features), 2) AS half"
    )
    n_params = n_features + 1
    moments = sum_over_batches(
        examples, _compute_moments, (2, n_params + 1, n_params + 1)
    )
    n_rows = moments[:, -2, -2].sum()
    n_trusted = moments[:, -1, -1].sum()
    if not n_trusted:
        return LinearModel((0.0,) * n_features, 0.0, 0.5)

    shrinkage = (1 - config.prior_margin) / (1 + n_trusted**-0.5)
    prior = config.prior or shrinkage * _estimate_prior(examples, moments)

    def compute_risk(weights: np.ndarray) -> _Risk:
        batch_fn = partial(
            _compute_risk_terms,
            weights=weights,
            per_row=1 / n_rows,
            per_trusted=prior / n_trusted,
        )
        positive, negative = sum_over_batches(
            examples, batch_fn, (2, n_params + 2, n_params)
        )
        penalty = np.vstack(
            [np.full(n_params, weights @ weights / 2), weights, np.eye(n_params)]
        )
        return _Risk(
            _QuadraticApproximation.of(positive + config.ridge / n_trusted * penalty),
            _QuadraticApproximation.of(negative),
        )

    weights = np.zeros(n_params)
    risk = compute_risk(weights)
    step = risk.best_step()
    for _ in range(config.max_passes):
        if risk.after(0 * step) - risk.after(step) < config.min_gain:
            break
        trial_risk = compute_risk(weights + step)
        if trial_risk.after(0 * step) < risk.after(0 * step):
            weights, risk, step = weights + step, trial_risk, trial_risk.best_step()
        else:
            step = step / 4
    return LinearModel(tuple(weights[:-1].tolist()), float(weights[-1]), float(prior))


class _QuadraticApproximation(NamedTuple):
    """Second-order Taylor approximation of a function around a weight vector."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray) -> _QuadraticApproximation:
        return cls(terms[0, 0], terms[1], terms[2:])

    def after(self, step: np.ndarray) -> float:
        return self.value + step @ (self.gradient + self.hessian @ step / 2)


class _Risk(NamedTuple):
    """The positive-class loss, including the L2 penalty, and the unbiased estimate of the negative-class loss."""

    positive: _QuadraticApproximation
    negative: _QuadraticApproximation

    def after(self, step: np.ndarray) -> float:
        return self.positive.after(step) + max(self.negative.after(step), 0)

    def best_step(self) -> np.ndarray:
        """Return the Newton step, bisecting the weight of the negative-class loss so that it does not fall below zero."""
        low, high = 0.0, 1.0
        for _ in range(30):
            neg_weight = (low + high) / 2
            _, gradient, hessian = (
                pos + neg_weight * neg for pos, neg in zip(self.positive, self.negative)
            )
            step = -np.linalg.solve(hessian, gradient)
            low, high = (
                (neg_weight, high)
                if self.negative.after(step) > 0
                else (low, neg_weight)
            )
        return step


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features with an intercept column appended, the trusted flags, and each row's fold (0 or 1)."""
    features = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
    is_trusted = batch["is_trusted"].to_numpy(zero_copy_only=False)
    return (
        np.column_stack([features, np.ones(len(batch))]),
        is_trusted,
        batch["half"].to_numpy(),
    )


def _compute_moments(batch: pa.RecordBatch) -> np.ndarray:
    """Return each fold's Gram matrix of the features, the intercept and the trusted flag."""
    features, is_trusted, folds = _columns(batch)
    matrix = np.column_stack([features, is_trusted])
    return np.array(
        [matrix[folds == fold].T @ matrix[folds == fold] for fold in (0, 1)]
    )


def _compute_risk_terms(
    batch: pa.RecordBatch, weights: np.ndarray, per_row: float, per_trusted: float
) -> np.ndarray:
    """Return a batch's contribution to both losses, each stacked as a value row, a gradient row and the Hessian."""
    features, is_trusted, _ = _columns(batch)
    logits = features @ weights
    probs = np.exp(-np.logaddexp(0, -logits))

    def stack_terms(
        sample_weights: np.ndarray, loss: np.ndarray, loss_grad: np.ndarray
    ) -> np.ndarray:
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        return np.vstack(
            [
                np.full(len(weights), sample_weights @ loss),
                (sample_weights * loss_grad) @ features,
                hessian,
            ]
        )

    positive = stack_terms(
        per_trusted * is_trusted, np.logaddexp(0, -logits), probs - 1
    )
    return np.array(
        [
            positive,
            stack_terms(
                per_row - per_trusted * is_trusted, np.logaddexp(0, logits), probs
            ),
        ]
    )


def _estimate_prior(examples: DataFrame, moments: np.ndarray) -> float:
    """Estimate the class prior with best bin estimation (Garg et al., 2021).

    A least-squares model fitted on each fold scores how likely the other fold's rows are to be trusted. Rows above
    a high enough threshold are all positive, so their trusted rate equals that of all positives. The threshold
    maximises a lower confidence bound on that rate, so that noise in a few rows cannot determine the estimate.
    """
    base_rate = moments[:, -1, -1].sum() / moments[:, -2, -2].sum()
    ridge = np.diag([1.0] * (moments.shape[1] - 2) + [1e-6])
    coefs = (
        np.array(
            [np.linalg.solve(gram[:-1, :-1] + ridge, gram[:-1, -1]) for gram in moments]
        )
        / base_rate
    )

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        features, is_trusted, folds = _columns(batch)
        bins = (
            ((features * coefs[1 - folds]).sum(axis=1) * _N_BINS / 2)
            .clip(0, _N_BINS - 1)
            .astype(np.int64)
        )
        return np.array(
            [
                np.bincount(bins, sample_weights, _N_BINS)
                for sample_weights in (None, is_trusted)
            ]
        )

    n_above, n_trusted_above = sum_over_batches(
        examples, compute_histograms, (2, _N_BINS)
    )[:, ::-1].cumsum(axis=1)
    n_above = n_above.clip(1)
    rates = n_trusted_above / n_above
    return (
        base_rate
        / rates[
            np.argmax(
                rates - 3 * np.sqrt(rates * (1 - base_rate) / n_above) - 3 / n_above
            )
        ]
    )
