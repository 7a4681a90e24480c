"""Command-line interface: ``python -m starsift <job> ...``.

Each job function is a subcommand. Required parameters become positional arguments and the rest become options.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import (
    collaborative,
    communities,
    content,
    exports,
    ingest,
    itemsets,
    learning,
    reports,
    similarity,
)
from starsift.session import build_session
from starsift.streaming import feeds, reviews, scoring, visits
from starsift.streaming.runner import Pace
from starsift.workspace import scratch_scope

JOBS: Sequence[Callable[..., DataFrame]] = (
    reports.report_summary,
    reports.report_top_categories,
    reports.report_busy_businesses,
    exports.export_state_visits,
    exports.export_all_states,
    exports.export_user_averages,
    exports.export_rating_matrix,
    ingest.ingest_reviews,
    ingest.ingest_visits,
    ingest.upsert_reviews,
    ingest.upsert_businesses,
    itemsets.report_itemsets,
    itemsets.report_state_itemsets,
    itemsets.store_itemset_levels,
    itemsets.store_business_sequences,
    similarity.find_similar_businesses,
    content.train_content_model,
    content.predict_content_matches,
    content.find_similar_profiles,
    content.recommend_from_profiles,
    content.measure_profile_recall,
    collaborative.train_neighbourhood_model,
    collaborative.predict_stars,
    collaborative.store_item_model,
    collaborative.refresh_item_model,
    communities.store_user_graph,
    communities.report_label_communities,
    communities.report_modularity_communities,
    communities.report_betweenness,
    communities.report_cut_communities,
    communities.store_cutting_log,
    communities.store_user_circles,
    communities.store_user_influence,
    communities.suggest_user_links,
    communities.store_graph_blocks,
    communities.store_user_brokerage,
    communities.store_twin_classes,
    communities.store_community_evolution,
    learning.learn_factors,
    learning.learn_text_stars,
    learning.learn_covisits,
    learning.learn_adjusted_stars,
    learning.learn_categories,
    feeds.follow_review_feed,
    feeds.follow_feed_quality,
    reviews.follow_monthly_reviews,
    reviews.follow_busy_businesses,
    reviews.follow_category_ratings,
    reviews.follow_top_words,
    reviews.follow_latest_ratings,
    scoring.follow_requests,
    visits.follow_user_graph,
    visits.follow_set_support,
)


def _argparse_type_options(type_hint: Any) -> dict[str, Any]:
    if type_hint is bool:
        return {"action": "store_true"}
    if get_origin(type_hint) is Literal:
        return {"choices": get_args(type_hint)}
    return {"type": next(iter(get_args(type_hint)), type_hint)}


def _add_arguments(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if hints[name] is SparkSession:
            continue
        if hints[name] is Pace:
            subparser.add_argument(
                "--files-per-batch", type=int, help="default: all files that are there"
            )
            subparser.add_argument(
                "--interval",
                help="keep running with a batch every so often, such as '1 minute'",
            )
        elif parameter.default is parameter.empty:
            subparser.add_argument(name, **_argparse_type_options(hints[name]))
        else:
            flag = f"--{name.replace('_', '-')}"
            options = _argparse_type_options(hints[name])
            subparser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **options
            )
    subparser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print this many rows of the result",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job in ``JOBS``."""
    parser = argparse.ArgumentParser(
        prog="starsift", description="Mining of review data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and clean up its scratch tables afterwards."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    show_rows = arguments.pop("show")
    if "interval" in arguments:
        arguments["pace"] = Pace(
            arguments.pop("files_per_batch"), arguments.pop("interval")
        )
    spark = SparkSession.getActiveSession() or build_session(f"starsift {job.__name__}")
    with scratch_scope(spark):
        result = job(spark, **arguments)
        if show_rows:
            result.show(show_rows, truncate=80)
