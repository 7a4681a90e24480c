"""Read and write recommender models as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, raise_error

from starsift.sources.readers import read_records
from starsift.sources.writers import write_json_lines

CONTENT_MODEL_SCHEMA = "business string, user string, features array<bigint>"

# Id column names in the similarity file for each model type.
PAIR_FIELDS = {"item_based": ("b1", "b2"), "user_based": ("u1", "u2")}


def write_similarities(model: DataFrame, path: str, model_type: str) -> DataFrame:
    """Write ``(id1, id2, sim)`` as ``b1, b2, sim`` or ``u1, u2, sim`` and return the written rows."""
    return write_json_lines(
        model.select("id1", "id2", "sim").toDF(*PAIR_FIELDS[model_type], "sim"), path
    )


def read_similarities(spark: SparkSession, path: str, model_type: str) -> DataFrame:
    """Read a similarity model as ``(id1, id2, sim)`` with ``id1 < id2``.

    The file may list a pair in either or both orders; duplicates keep the highest similarity.
    The job fails if the file does not match ``model_type``.
    """
    id1_col, id2_col = PAIR_FIELDS[model_type]
    pairs = read_records(spark, path, f"{id1_col} string, {id2_col} string, sim double")
    model_type_error = raise_error(
        f"the model at {path} has a line without {id1_col} and {id2_col}"
    )
    return (
        pairs.groupBy(
            coalesce(least(id1_col, id2_col), model_type_error).alias("id1"),
            greatest(id1_col, id2_col).alias("id2"),
        )
        .agg(F.max("sim").alias("sim"))
        .where("NOT id1 <=> id2")
    )


def write_content_model(model: DataFrame, path: str) -> None:
    """Write ``(kind, id, features)`` as JSON Lines with ``features`` and either a ``business`` or ``user`` field."""
    model.selectExpr(
        "IF(kind = 'business', id, NULL) AS business",
        "IF(kind = 'user', id, NULL) AS `user`",
        "features",
    ).write.json(path, ignoreNullFields=True)


def read_content_model(spark: SparkSession, path: str) -> DataFrame:
    """Read a content model as ``(kind, id, features)``, where ``kind`` marks a business or user profile."""
    return read_records(spark, path, CONTENT_MODEL_SCHEMA).selectExpr(
        "IF(business IS NULL, 'user', 'business') AS kind",
        "coalesce(business, `user`) AS id",
        "features",
    )
