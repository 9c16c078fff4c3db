"""Draw documents that resemble a target collection, by hashed n-gram importance weights.

Every run of one to three words counts in one of 10,000 buckets. A bucket's
gain is the logarithm of how much more frequent it is in the target than among
the documents; a document's weight is the sum over its runs. Adding Gumbel
noise to the weights and taking the highest draws without replacement in
proportion to importance.

Texts are scanned once. What the scan finds, two bytes a run, is stored and
read again for the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.storage import stored
from airshed.llm.words import slices

BUCKETS = 10_000
#: Longest run of words that counts.
LONGEST = 3
#: Letters of any script and digits stay, with A-Z lower-cased; any other ASCII character separates words.
_KEPT = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: From the beginning of a word, the run of three words, of two and of one; at the end of a text fewer are left.
_RUNS = regex.compile(rb"(?<![^ ])((([^ ]++)(?: [^ ]++)?+)(?: [^ ]++)?+)(?![^ ])")


def run_buckets(text: bytes) -> tuple[int, np.ndarray]:
    """The number of words of a text and the bucket of each of its runs, repeats included."""
    line = b" ".join(text.translate(_KEPT).split())
    spans = map(regex.Match.groups, _RUNS.finditer(line, overlapped=True))
    found = np.fromiter(map(crc32, chain.from_iterable(spans)), np.uint32).reshape(-1, LONGEST)
    whole = [found[: max(0, len(found) - n), LONGEST - 1 - n] for n in range(LONGEST)]
    return len(found), (np.concatenate(whole) % BUCKETS).astype(np.uint16)


def _scan(texts: DataFrame) -> DataFrame:
    """Per row: id, number of words, and its runs' buckets as 16-bit integers."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            found = [run_buckets(t.as_buffer().to_pybytes()) for t in batch.column("text")]
            words, runs = pa.array([n for n, _ in found], pa.int64()), pa.array([b.tobytes() for _, b in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), words, runs], ["id", "words", "runs"])

    return texts.mapInArrow(scan, f"id {texts.schema['id'].dataType.simpleString()}, words long, runs binary")


def _counts(scanned: DataFrame) -> np.ndarray:
    """How many runs fall into each bucket, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for runs in batch.column("runs"):
                total += np.bincount(np.frombuffer(runs.as_buffer(), np.uint16), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    counts = np.zeros(BUCKETS)
    for row in scanned.select("runs").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket 1000 times the log ratio of its smoothed shares in the target and the source, rounded down."""
    ratio = ((target + 1) * (source.sum() + BUCKETS)) / ((source + 1) * (target.sum() + BUCKETS))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents, preferring those that read like the texts of ``target``.

    Returns one row per document: ``id_col``, n_features (runs of one to three
    words), weight, score (weight plus Gumbel noise, which depends on ``seed``
    and the id alone) and rank, from 1 for the highest score, null where not
    drawn. Only documents of ``min_words`` words or more are drawn; ties go to
    the smaller id. Null, empty and wordless texts have no runs, weight 0 and
    are never drawn. A null id counts as an empty one in the noise and loses
    ties. Repeated rows get ranks of their own. Other columns are ignored.
    """
    texts = [t.select(i.alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")) for t, i in ((docs, F.col(id_col)), (target, F.lit(0)))]
    scanned = stored(_scan(texts[0]))
    gains = bucket_gains(_counts(scanned), _counts(_scan(texts[1])))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [np.frombuffer(r.as_buffer(), np.uint16) for r in batch.column("runs")]
            sizes, weights = pa.array([len(r) for r in runs], pa.int64()), pa.array([int(gains[r].sum()) for r in runs], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("words"), sizes, weights], ["id", "words", "n_features", "weight"])

    weighed = scanned.mapInArrow(weigh, f"id {scanned.schema['id'].dataType.simpleString()}, words long, n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = weighed.select("id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("words") >= min_words).alias("long"))
    return _ranked(scored, percent).withColumnRenamed("id", id_col)


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Rank the drawn rows by their place in one order of all rows.

    A row's place is that within its sorted partition plus the sizes of the
    partitions before, so no task sees more than one partition's rows.
    """
    order = [F.desc("long"), F.desc("score"), F.asc_nulls_last("id")]
    rows = stored(scored.orderBy(*order).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33).alias("part")
    sizes = rows.groupBy(part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    drawn = rows.where("long").count() * percent // 100
    starts = sizes.select("part", (before - F.col("first") + 1).alias("shift"))
    place = F.col("at") + F.col("shift")
    rank = F.when(place <= drawn, place).alias("rank")
    return rows.withColumn("part", part).join(starts, "part").select("id", "n_features", "weight", "score", rank)
