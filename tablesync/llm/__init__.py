"""Text corpus preprocessing for language model training.

Operators take DataFrames with ``doc_id`` and ``text`` columns. Spark handles aggregations, joins
and shuffles, while NumPy and Arrow process size-bounded batches within each task. Nothing else in
the library depends on this subpackage.
"""
