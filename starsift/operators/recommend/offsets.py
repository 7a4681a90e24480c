"""Bias-adjusted ratings: the global mean plus an offset (bias term) for each user and each business.

The offsets minimise the squared error of ``mean + user + business`` over all ratings, with L2 regularisation
weighted by ``shrinkage`` (Koren, 2008). Given the business offsets, the user offsets have a closed form.
Eliminating them leaves a linear system over the businesses, which is solved by the conjugate gradient method
with one pass per iteration (Chronopoulos and Gear, 1989).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from starsift.operators.recommend.ratings import PAIR_COLUMNS
from starsift.operators.repeated_join import RepeatedJoin
from starsift.operators.skew import HotKeys
from starsift.workspace import (
    get_cached_row_count,
    materialize,
    materialize_with_metrics,
    release,
)


def adjusted_stars(
    ratings: DataFrame, shrinkage: float = 5.0, max_error: float = 1e-6
) -> DataFrame:
    """Return ``(kind, id, n_ratings, avg_stars, adjusted_stars)`` for each user and each business in a rating matrix.

    Every result is within ``max_error`` stars of the exact solution. Each row of the system is diagonally dominant
    by a known ``margin``, so ``max(abs(residual) / margin)`` bounds the error and serves as the stopping criterion.
    """
    if shrinkage <= 0 or max_error <= 0:
        raise ValueError("shrinkage and max_error must be above 0")
    ratings, global_mean = materialize_with_metrics(
        ratings.select(*PAIR_COLUMNS, "stars"), "avg(stars)"
    )
    user_join, business_join = (
        RepeatedJoin(ratings, key, HotKeys(ratings, key), get_cached_row_count(ratings))
        for key in PAIR_COLUMNS
    )
    weight_expr = f"(count(*) + {shrinkage}D)"
    deviation_expr = f"stars - {float(global_mean)!r}D"
    summary_aggs = count("*").alias("n_ratings"), avg("stars").alias("avg_stars")

    users = ratings.groupBy("user_id").agg(
        expr(f"1 / {weight_expr} AS share"),
        expr(f"sum({deviation_expr}) / {weight_expr} own"),
    )
    initial_state = (
        user_join.to(users)
        .groupBy("business_id")
        .agg(
            *summary_aggs,
            expr(f"{weight_expr} - sum(share) AS diagonal"),
            expr(f"{shrinkage}D * (1 + sum(share)) AS margin"),
            expr(f"sum({deviation_expr} - own) AS residual"),
        )
    )
    businesses = _solve_offsets(
        materialize(initial_state), user_join, business_join, weight_expr, max_error
    )

    ratings_by_user = business_join.to(
        businesses.select("business_id", "offset")
    ).groupBy("user_id")
    users = ratings_by_user.agg(
        *summary_aggs, expr(f"sum({deviation_expr} - offset) / {weight_expr} AS offset")
    )
    output_exprs = (
        "n_ratings",
        "avg_stars",
        f"{float(global_mean)!r}D + offset AS adjusted_stars",
    )
    business_results = businesses.selectExpr("'business'", "business_id", *output_exprs)
    return users.selectExpr("'user' AS kind", "user_id AS id", *output_exprs).union(
        business_results
    )


def _solve_offsets(
    checkpoint: DataFrame,
    user_join: RepeatedJoin,
    business_join: RepeatedJoin,
    weight_expr: str,
    tolerance: float,
) -> DataFrame:
    """Solve for each business's ``offset`` using Jacobi-preconditioned conjugate gradients.

    ``trial`` is the preconditioned residual. For the system matrix ``A``, ``image`` is ``A @ direction`` and
    ``pushed`` is ``A @ trial``.
    """
    state = checkpoint.withColumns(
        dict.fromkeys(["offset", "direction", "image"], lit(0.0))
    )
    prev_gamma, alpha = None, 1.0
    while True:
        state = state.withColumn("trial", expr("residual / diagonal"))
        by_user = business_join.to(state.select("business_id", "trial")).groupBy(
            "user_id"
        )
        by_business = user_join.to(
            by_user.agg(expr(f"sum(trial) / {weight_expr} AS taken"))
        ).groupBy("business_id")
        joined = state.join(
            by_business.agg(
                expr(f"{weight_expr} AS weight"), F.sum("taken").alias("pull")
            ),
            "business_id",
        )
        observation = Observation()
        metric_exprs = (
            "sum(residual * trial) fit",
            "sum(pushed * trial) curvature",
            "max(abs(residual) / margin) error",
        )
        with_product = joined.selectExpr(
            *state.columns, "weight * trial - pull AS pushed"
        )
        prev_checkpoint = checkpoint
        checkpoint = materialize(
            with_product.observe(observation, *map(expr, metric_exprs))
        )
        release(prev_checkpoint)
        gamma, delta, error = (
            observation.get[name] for name in ("fit", "curvature", "error")
        )
        if error is None or not error > tolerance:
            return checkpoint
        beta = gamma / prev_gamma if prev_gamma else 0.0
        prev_gamma = gamma
        alpha = gamma / (delta - beta * gamma / alpha)
        direction = col("trial") + beta * col("direction")
        direction_product = col("pushed") + beta * col("image")
        updates = {
            "offset": col("offset") + alpha * direction,
            "residual": col("residual") - alpha * direction_product,
        }
        state = checkpoint.withColumns(
            {"direction": direction, "image": direction_product, **updates}
        ).drop("pushed")
