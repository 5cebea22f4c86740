"""Generic relational operators built from DataFrame primitives."""

from leadloom.operators.components import connected_components
from leadloom.operators.dedup import keep_first
from leadloom.operators.joins import skew_join

__all__ = ["connected_components", "keep_first", "skew_join"]
