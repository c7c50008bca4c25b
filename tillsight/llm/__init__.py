"""Prepare text corpora for language model training.

Nothing else in the library depends on this package. Its operators take DataFrames and select only
the columns they need, so extra input columns never collide with internal ones. ``jobs`` applies
the operators to the tables in a directory.
"""

from tillsight.runtime import register_module_by_value

register_module_by_value(__name__)
