"""Mine hard negatives: rows of other labels that score almost as high as an anchor's positives.

Rows are stored by label and length. A task reads them in buckets of one label
and similar lengths and keeps a sorted list of values for every coordinate in
use. Anchors come in blocks of bounded size and meet every bucket. A score that
a row has to reach limits its angle to the anchor, and with it the range in
which the row's value of any one coordinate can lie. Only rows within range on
each of the anchor's strongest coordinates are scored. The best rows so far
raise what those of the next bucket have to reach, so nothing is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.storage import stored

#: Coordinates of an anchor whose ranges a row has to meet.
FOCUS = 4
#: Rows beside the anchor on its strongest coordinate. They are scored first, to know what the others have to reach.
PROBE = 64
#: Rows in a bucket at most, and anchors that meet all buckets in one pass.
ROWS, ANCHORS = 4096, 1 << 15
#: Tasks of one pass at most.
TASKS = 20_000
_SLACK = 1e-9


class Query(NamedTuple):
    """An anchor with its scaled vector and the lowest and highest score looked for, per slot."""

    id: int
    label: int
    vector: np.ndarray
    ranges: list[tuple[int, float, float]]


class Bucket:
    """Rows of one label, with lists of their values divided by their lengths, sorted by coordinate."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        self.shortest, self.longest = self.lengths.min(), self.lengths.max()
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def sorted_list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        """The values of one coordinate in ascending order, and the rows that hold them."""
        if coordinate not in self.lists:
            values = self.vectors[:, coordinate] / np.where(self.lengths, self.lengths, 1)
            rows = np.argsort(values)
            self.lists[coordinate] = values[rows], rows
        return self.lists[coordinate]

    def candidates(self, unit: np.ndarray, length: float, least: float) -> np.ndarray:
        """All rows that can score ``least`` or more against an anchor, and few others."""
        reach = length * (self.longest if least > 0 else self.shortest)
        if least <= -reach:
            return np.arange(len(self.ids))
        if least > reach * (1 + _SLACK):
            return np.zeros(0, np.int64)
        spread = math.acos(min(1.0, least / reach))
        met = np.zeros(len(self.ids), np.int8)
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        for coordinate in focus.tolist():
            angle = math.acos(max(-1.0, min(1.0, unit[coordinate])))
            values, rows = self.sorted_list(coordinate)
            ends = math.cos(min(math.pi, angle + spread)) - _SLACK, math.cos(max(0.0, angle - spread)) + _SLACK
            low, high = np.searchsorted(values, ends)
            met[rows[low:high]] += 1
        return np.flatnonzero(met == len(focus))

    def scores(self, rows: np.ndarray, vector: np.ndarray, length: float) -> np.ndarray:
        """Exact inner products: in doubles while no step can pass 2^53, else in extended precision."""
        kind = np.float64 if self.longest * length < 2.0**53 else np.longdouble
        return (self.vectors[rows].astype(kind, copy=False) @ vector.astype(kind, copy=False)).astype(np.int64)

    def improve(self, query: Query, best: dict[int, tuple[np.ndarray, np.ndarray]], k: int) -> None:
        """Merge this bucket's rows into the ids and scores of the ``k`` best rows per slot; the anchor's own id is left out."""
        length = float(np.linalg.norm(query.vector))
        unit = query.vector / (length or 1)
        strongest = int(np.argmax(np.abs(unit)))
        values, rows = self.sorted_list(strongest)
        at = int(np.searchsorted(values, unit[strongest]))
        near = rows[max(0, at - PROBE // 2) : at + PROBE // 2]
        known = np.sort(self.scores(near[self.ids[near] != query.id], query.vector, length))
        least = {}
        for slot, low, high in query.ranges:
            inside = known[np.searchsorted(known, low) : np.searchsorted(known, high, side="right")]
            so_far = best[slot][1] if slot in best else known[:0]
            least[slot] = max(low, inside[-k] if len(inside) >= k else low, so_far[-1] if len(so_far) == k else low)
        rows = self.candidates(unit, length, min(least.values()))
        rows = rows[self.ids[rows] != query.id]
        ids, scores = self.ids[rows], self.scores(rows, query.vector, length)
        for slot, _, high in query.ranges:
            inside = np.flatnonzero((scores >= least[slot]) & (scores <= high))
            if len(inside):
                old = best.get(slot, (ids[:0], scores[:0]))
                merged = np.concatenate([old[0], ids[inside]]), np.concatenate([old[1], scores[inside]])
                order = np.lexsort((merged[0], -merged[1]))[:k]
                best[slot] = merged[0][order], merged[1][order]


def _scaled(vectors: pa.Array, scale: int, width: int) -> np.ndarray:
    """The vectors as rows, every component multiplied by ``scale`` and rounded down; short ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return out


def _search(rows: DataFrame, queries: list[Query], same_label: bool, k: int, scale: int, width: int) -> DataFrame:
    """Per query and slot the ``k`` best rows that each task reads, of the anchor's own label or of all others."""
    shared = rows.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, dict] = {}
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
            for low, high in ((a, min(end, a + ROWS)) for start, end in zip(edges[:-1], edges[1:], strict=True) for a in range(start, end, ROWS)):
                part = batch.slice(low, high - low)
                bucket = Bucket(part.column("id").to_numpy(zero_copy_only=False), _scaled(part.column("vector"), scale, width))
                for i, query in enumerate(shared.value):
                    if query.ranges and (query.label == labels[low]) == same_label:
                        bucket.improve(query, best.setdefault(i, {}), k)
        found = [(shared.value[i].id, slot, *pair) for i, slots in best.items() for slot, hits in slots.items() for pair in zip(*hits, strict=True)]
        columns = zip(*found, strict=True) if found else [[]] * 4
        kinds = pa.int64(), pa.int32(), pa.int64(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["anchor_id", "slot", "id", "score"])

    found = rows.mapInArrow(search, "anchor_id long, slot int, id long, score long")
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _by_length(rows: DataFrame) -> DataFrame:
    """The rows with a label and finite components, stored by label, length and id."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    tasks = min(TASKS, 1 + rows.count() // ROWS)
    order = ["label", "length", "id"]
    return stored(rows.dropna(subset=["id", "label", "vector"]).where(finite).withColumn("length", length).repartitionByRange(tasks, *order).sortWithinPartitions(*order))


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    scale: int = 256,
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels within a range below the positive's score.

    ``anchors`` tells which rows are anchors. An anchor's positives are its
    best ``positives`` other rows of the same label. Negatives score from
    ``low`` to ``high`` percent of the positive's score. A score is the inner
    product of both vectors, every component multiplied by ``scale`` and
    rounded down; higher scores come first, ties by the smaller id. Returns
    anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score; a positive without negatives has no row.

    Ids and labels are integers. Rows without id, label or vector, and those
    with a null or non-finite component, take no part. A short vector ends in
    zeros. Repeated rows count each as a candidate, but an id is one anchor,
    with its smallest label and vector, and never its own partner. Scores must
    fit 64 bits. Other columns are ignored.
    """
    wanted = [F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector")]
    rows = _by_length(rows.select(*wanted, F.coalesce(anchors, F.lit(False)).alias("anchor")))
    chosen = stored(rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    width, blocks = rows.agg(F.max(F.size("vector"))).first()[0] or 1, -(-chosen.count() // ANCHORS)
    found = None
    for block in range(max(1, blocks)):
        part = chosen.where(F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))) == block).toArrow()
        vectors = _scaled(part.column("vector").combine_chunks(), scale, width)
        queries = [Query(i, label, v, [(0, -math.inf, math.inf)]) for i, label, v in zip(part.column("id").to_pylist(), part.column("label").to_pylist(), vectors, strict=True)]
        partners = stored(_search(rows, queries, True, positives, scale, width))
        ranges: dict[int, list] = {}
        for r in partners.select("anchor_id", "rank", "score").toLocalIterator():
            if (least := -(-low * r.score // 100)) <= (most := high * r.score // 100):
                ranges.setdefault(r.anchor_id, []).append((r.rank, least, most))
        rivals = _search(rows, [q._replace(ranges=ranges.get(q.id, [])) for q in queries], False, negatives, scale, width)
        pairs = partners.select("anchor_id", F.col("id").alias("positive_id"), F.col("rank").alias("slot"), F.col("score").alias("positive_score"))
        result = rivals.join(pairs, ["anchor_id", "slot"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        found = stored(result) if found is None else found.union(stored(result))
    return found
