"""Helpers for measuring shuffle volume, and synthetic tables for shuffle tests."""

from contextlib import contextmanager
from types import SimpleNamespace
from uuid import uuid4

from starsift.workspace import materialize


@contextmanager
def traffic(spark):
    """Yield the block's shuffle write ``rows`` and ``bytes`` and its ``broadcasts`` count, populated on exit."""
    sc = spark.sparkContext
    tag = uuid4().hex
    metrics = SimpleNamespace()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = sc._jsc.sc().statusStore()
    job_ids = list(sc._jsc.sc().statusTracker().getJobIdsForTag(tag))
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if sc.statusTracker().getStageInfo(stage_id)
    ]
    metrics.rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.broadcasts = sum(
        "broadcast exchange" in status_store.job(job_id).jobTags().toString()
        for job_id in job_ids
    )


def force_evaluation(df):
    """Evaluate every column of every row by writing to the noop sink."""
    df.write.format("noop").mode("append").save()


def generate_reviews(spark, n_users, n_businesses, per_user):
    """Generate reviews with long hashed IDs and unique user-business pairs. About 20% are dated 2023."""
    pairs_df = spark.range(n_users * per_user).selectExpr(
        f"sha2(string(id DIV {per_user}), 512) AS user_id",
        f"sha2(string(pmod(hash(id), {n_businesses})), 512) AS business_id",
    )
    review_exprs = (
        "double(1 + pmod(hash(user_id, business_id), 5)) AS stars",
        "string(2019 + pmod(hash(business_id, user_id), 5)) || '-01-01' AS date",
        "string(xxhash64(user_id, business_id)) AS review_id",
    )
    return materialize(
        pairs_df.distinct().repartition(4).selectExpr("*", *review_exprs)
    )
