"""Run a streaming query until the files available at start are processed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


@contextmanager
def kept(batch: DataFrame) -> Iterator[DataFrame]:
    """A micro-batch held while several actions read it; a lost block is computed again."""
    batch = batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def run_until_drained(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> None:
    """Start with an available-now trigger and wait until it stops; re-raise its failure."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"streaming query did not drain within {timeout_s} s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
