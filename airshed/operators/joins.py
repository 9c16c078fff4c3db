"""Attaching station attributes to facts.

Spark broadcasts the station side when its statistics show that it is small
enough, so facts stay where they are. Otherwise the join shuffles, and adaptive
execution splits the partition of a station that holds a large share of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def attach(facts: DataFrame, dim: DataFrame, key: str = "station_id", how: str = "inner") -> DataFrame:
    """Join a dimension to facts on ``key``."""
    return facts.join(dim, key, how)
