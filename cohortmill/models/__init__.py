"""Fitted models: weights, robust and regression norms, predictions, clusters and trends.

Spark either aggregates the results to sufficient statistics or runs the fit itself. Where a system
of equations is solved in memory, its size depends on the catalogue or the calendar and is checked.
"""
