"""Text corpus preprocessing for language model training.

The rest of the library does not depend on this package. Each operator selects only the columns
it needs, so extra input columns never cause name collisions.
"""
