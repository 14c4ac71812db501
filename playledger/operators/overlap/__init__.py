"""Jaccard similarity between sets, without an all-pairs comparison.

Input sets are distinct, non-null ``owner``, ``item`` rows. Results contain two owners ``a`` and
``b``, their intersection size ``shared`` and their ``jaccard`` similarity. A set's items, or an
item's owners, are only collected in bounded chunks. Nothing is truncated, and results are exact.

An item's *frequency* (``spread``) is its number of owners. With each set sorted by ascending item
frequency, an item's *suffix length* (``reach``) is the number of items from it to the end. This is
an upper bound on the set's overlap with any set with which it shares no rarer item.
"""

from playledger.operators.overlap.nearest import nearest_sets
from playledger.operators.overlap.sets import count_shared
from playledger.operators.overlap.threshold import similar_pairs

__all__ = ["count_shared", "nearest_sets", "similar_pairs"]
