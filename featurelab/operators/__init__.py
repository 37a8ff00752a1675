"""Table-agnostic DataFrame operators that take column names as arguments.

Operators that learn from data are immutable classes with ``fit`` and ``transform`` methods, so
state fitted on the training set can be applied to other data.
"""
