"""Equi-joins against a dimension table. Spark picks the join by the sides' bytes: it broadcasts a small
dimension and shuffles a large one."""

from __future__ import annotations

from pyspark.sql import DataFrame


def enrich(fact: DataFrame, dim: DataFrame, key: str, suffix: str = "_office") -> DataFrame:
    """Left join of ``fact`` to ``dim`` on ``key``; clashing dimension columns get ``suffix``."""
    renames = {c: c + suffix for c in dim.columns if c != key and c in fact.columns}
    return fact.join(dim.withColumnsRenamed(renames) if renames else dim, on=key, how="left")
