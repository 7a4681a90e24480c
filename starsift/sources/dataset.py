"""Access to a directory of input tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starsift.sources import readers
from starsift.workspace import new_scratch_path


@dataclass(frozen=True)
class Dataset:
    """Paths and readers for the tables in ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the Parquet path of ``table``."""
        return f"{self.folder}/{table}.parquet"

    def output(self, label: str) -> str:
        """Return a new scratch path for a job's output; the input directory is never written to."""
        return new_scratch_path(self.spark, label)

    @property
    def reviews(self) -> DataFrame:
        """The reviews table."""
        return readers.read_reviews(self.spark, self.path("reviews"))

    @property
    def businesses(self) -> DataFrame:
        """The business catalogue."""
        return readers.read_businesses(self.spark, self.path("businesses"))

    @property
    def stopwords(self) -> DataFrame:
        """The trimmed stopwords."""
        return readers.read_stopwords(self.spark, self.path("stopwords"))

    @property
    def visits(self) -> DataFrame:
        """The visits table of ``(user_id, business_id)`` rows."""
        return readers.read_visits(self.spark, self.path("visits"))

    @property
    def test_pairs(self) -> DataFrame:
        """The user-business pairs for the recommenders to score."""
        return readers.read_pairs(self.spark, self.path("test_pairs"))
