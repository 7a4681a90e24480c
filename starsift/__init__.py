"""Review data mining on Spark: reports, frequent itemsets, similarity, recommenders and community detection."""

__version__ = "0.1.0"
