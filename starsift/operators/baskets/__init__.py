"""Frequent itemsets and association rules.

Baskets are a table of distinct ``(basket, item)`` rows. An itemset is a sorted array of items, and its
support is the number of baskets that contain it.
"""

from pyspark import cloudpickle

from starsift.operators.baskets import kernels

# Pickle the kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(kernels)
