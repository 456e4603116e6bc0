"""Low-cost approximate queries with known error, and confidence intervals for statistics."""
