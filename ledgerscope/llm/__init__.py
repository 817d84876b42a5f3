"""Operators that prepare text corpora for training language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions; ``jobs`` applies them to the tables of a
data folder. Nothing outside this subpackage depends on it.
"""

from __future__ import annotations

from ledgerscope.functions.shipping import ship_by_value

ship_by_value(__name__)
