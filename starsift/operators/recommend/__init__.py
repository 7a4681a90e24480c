"""Content-based and collaborative filtering recommenders."""

from pyspark import cloudpickle
