"""Matrix factorization of ratings with a global mean and user and business biases (Koren, Bell and Volinsky, 2009)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    zeroifnull,
)

from starsift.functions.scores import clamp_stars
from starsift.operators.numbering import PairEncoding
from starsift.operators.recommend.ratings import join_user_and_business_tables
from starsift.operators.repeated_join import RepeatedJoin
from starsift.operators.skew import partitions_for_rows
from starsift.workspace import get_cached_row_count, materialize, ensure_materialized

# Default prediction when there are no training ratings: the midpoint of the scale.
NEUTRAL_STARS = 3.0
# Approximate maximum number of ratings per task when solving for latent factors.
RATINGS_PER_TASK = 500_000


@dataclass(frozen=True)
class FactorModel:
    """The global mean, ``(user_id, user_bias, user_taste)`` and ``(business_id, business_bias, business_taste)``.

    The ``*_taste`` columns hold the latent factor vectors.
    """

    mean: float
    users: DataFrame
    businesses: DataFrame

    def save(self, path: str) -> None:
        """Write the model as three Parquet tables."""
        self.users.write.parquet(f"{path}/users")
        self.businesses.write.parquet(f"{path}/businesses")
        self.users.sparkSession.sql(
            "SELECT :mean AS mean", {"mean": self.mean}
        ).write.parquet(f"{path}/mean")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Read a saved model."""
        mean, users, businesses = (
            spark.read.parquet(f"{path}/{table}")
            for table in ("mean", "users", "businesses")
        )
        return cls(mean.first()["mean"], users, businesses)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted`` stars, clamped to 1-5. Unknown users and businesses have zero bias and zero factors."""
        dot_product = expr(
            "aggregate(zip_with(user_taste, business_taste, (u, b) -> u * b), 0D, (sum, x) -> sum + x)"
        )
        stars = (
            zeroifnull("user_bias")
            + zeroifnull("business_bias")
            + zeroifnull(dot_product)
            + self.mean
        )
        joined = join_user_and_business_tables(
            pairs, self.users, self.businesses, "left"
        )
        return joined.select(*pairs.columns, clamp_stars(stars).alias("predicted"))


def _fit_biases(residuals: DataFrame, side: str, damping: float) -> DataFrame:
    """Return each id's damped mean residual."""
    bias = F.sum("residual") / (count("*") + damping)
    return materialize(residuals.groupBy(f"{side}_id").agg(bias.alias(f"{side}_bias")))


def _ridge_regression_agg(factors_col: str, rank: int, regularization: float) -> Column:
    """Return an aggregate that fits a ridge regression of one id's residuals on the fixed factors in ``factors_col``.

    The normal equations are plain sums, so a hot key's ratings can be partially aggregated before the shuffle.
    """

    @arrow_udf("array<double>")
    def solve(sums: pa.Array, n_ratings: pa.Array) -> pa.Array:
        sums, (rows, columns) = sums.flatten().to_numpy().reshape(
            len(n_ratings), -1
        ), np.triu_indices(rank)
        gram = np.zeros((len(sums), rank, rank))
        gram[:, rows, columns] = gram[:, columns, rows] = sums[:, rank:]
        gram += regularization * n_ratings.to_numpy()[:, None, None] * np.eye(rank)
        factors = np.linalg.solve(gram, sums[:, :rank, None])
        return pa.ListArray.from_arrays(
            rank * np.arange(len(sums) + 1), factors.ravel()
        )

    rhs_exprs = [f"sum(residual * {factors_col}[{i}])" for i in range(rank)]
    gram_exprs = [
        f"sum({factors_col}[{i}] * {factors_col}[{j}])"
        for i in range(rank)
        for j in range(i, rank)
    ]
    return solve(expr(f"array({', '.join(rhs_exprs + gram_exprs)})"), count("*"))


def _solve_factors(rated: DataFrame, side: str, taste: Column) -> DataFrame:
    return rated.groupBy(f"{side}_id").agg(taste.alias(f"{side}_taste"))


def fit_factors(
    ratings: DataFrame,
    rank: int = 8,
    iterations: int = 8,
    regularization: float = 0.3,
    damping: float = 3.0,
    seed: int = 0,
) -> FactorModel:
    """Fit damped biases to ``(user_id, business_id, stars)``, then alternate least squares on what they leave."""
    if min(rank, iterations) < 1 or regularization <= 0:
        raise ValueError("rank, iterations and regularization must be positive")
    ratings = ensure_materialized(ratings)
    pair_encoding = PairEncoding(ratings)
    n_ratings = get_cached_row_count(ratings)
    ratings = materialize(pair_encoding.encode(ratings))
    encodings = {"user": pair_encoding.users, "business": pair_encoding.businesses}
    hot_keys = {side: encodings[side].hot_numbers for side in encodings}
    mean = ratings.agg(coalesce(avg("stars"), lit(NEUTRAL_STARS))).first()[0]
    residuals, biases = (
        ratings.select(
            "user_id", "business_id", (col("stars") - mean).alias("residual")
        ),
        {},
    )
    for side in ("business", "user"):
        biases[side] = _fit_biases(residuals, side, damping)
        with_bias = hot_keys[side].join(residuals, biases[side], f"{side}_id")
        residuals = with_bias.selectExpr(
            "user_id", "business_id", f"residual - {side}_bias AS residual"
        )
    residuals = materialize(residuals)
    residual_joins = {
        side: RepeatedJoin(residuals, f"{side}_id", hot_keys[side], n_ratings)
        for side in encodings
    }

    init_exprs = ", ".join(
        f"xxhash64(id, {seed}, {i}) / pow(2, 63) * sqrt(3 / {rank})"
        for i in range(rank)
    )
    factors = {
        "user": pair_encoding.users.table.selectExpr(
            "number AS user_id", f"array({init_exprs}) AS user_taste"
        )
    }
    n_tasks = partitions_for_rows(ratings, n_ratings, RATINGS_PER_TASK)
    for _ in range(iterations):
        for side, fixed_side in ("business", "user"), ("user", "business"):
            fit = partial(
                _solve_factors,
                side=side,
                taste=_ridge_regression_agg(
                    f"{fixed_side}_taste", rank, regularization
                ),
            )
            fitted = hot_keys[side].aggregate(
                residual_joins[fixed_side].to(factors[fixed_side]),
                f"{side}_id",
                n_tasks,
                fit,
            )
            # Materializing one side per iteration is enough to truncate the lineage.
            factors[side] = materialize(fitted) if side == "business" else fitted
    decoded = (
        encodings[side].decode(
            biases[side].join(factors[side], f"{side}_id"), f"{side}_id"
        )
        for side in encodings
    )
    return FactorModel(mean, *map(materialize, decoded))
