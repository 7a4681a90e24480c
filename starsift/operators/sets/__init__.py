"""Set overlap and similarity operators.

A collection of sets is represented as a table of distinct ``(id, member)`` rows. Sets are never collected
into a single row, so one set can hold an arbitrarily large share of the data.
"""
