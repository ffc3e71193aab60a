"""Bring a loaded table up to date with rows that changed since."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.operators.conform import quote_identifier as q


def merge_changes(target: DataFrame, delta: DataFrame, key: list[str]) -> DataFrame:
    """``target`` with every row replaced whose key occurs in ``delta``, plus all rows of
    ``delta``. Repeats stay. A key with a NULL part matches nothing, so such rows stay on both
    sides. Only the keys of ``delta`` are shuffled against the target."""
    changed = delta.select(*[F.col(q(c)) for c in key]).dropna().distinct()
    kept = target.join(changed, key, "left_anti").select(*[F.col(q(c)) for c in target.columns])
    return kept.unionByName(delta)
