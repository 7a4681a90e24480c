"""Undirected graphs as tables of distinct ``(src, dst)`` edges with ``src < dst``.

A partition of the vertices is a table of ``(id, community)``.
"""

from pyspark import cloudpickle

from starsift.operators.graph import cutting_kernels, kernels, refinement_kernels

# Pickle the kernels by value so that executors do not need this package installed.
for _module in (kernels, cutting_kernels, refinement_kernels):
    cloudpickle.register_pickle_by_value(_module)
