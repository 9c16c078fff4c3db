"""Find benchmark items, exact or edited, in training documents.

Word trigrams of the items are the seeds. A document's words are hashed and
tested against a bitmap of the seeds; passages around hits are joined to the
items on their rarer seeds. A Smith-Waterman
alignment of the words then scores each pair of a passage and an item, so
copies with changed, added or missing words are found as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.storage import frees_steps, stored
from airshed.llm.words import grams, slices, words
from airshed.sources.workspace import checkpointed

SEED = 3
#: Bits of the bitmap, so 4 MB whatever the number of items. False hits only cost a row in the join.
BITS = 1 << 25


def _normal(column: str) -> str:
    """A text whose words differ neither by case nor by punctuation."""
    return f"regexp_replace(lower(coalesce({column}, '')), '[^\\\\p{{L}}\\\\p{{N}}]+', ' ')"


def _seeds(items: DataFrame) -> DataFrame:
    """Distinct (h, item) of the items' word trigrams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word = words(batch.column("body"))
            h, whole = grams(word, SEED)
            row = np.repeat(np.arange(batch.num_rows), np.diff(word.first))[whole]
            yield pa.RecordBatch.from_arrays([pa.array(h[whole].view(np.int64)), batch.column("item").take(pa.array(row))], ["h", "item"])

    return items.select("body", "item").mapInArrow(run, "h long, item long").distinct()


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """One bit for each hash modulo ``BITS``; the rows brought here are as many as its bytes at most."""
    place = F.pmod("h", F.lit(BITS))
    rows = seeds.groupBy(F.floor(place / 64).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(h, {BITS}) % 64 as int))")).alias("bits")).toPandas()
    out = np.zeros(BITS // 64, np.uint64)
    out[rows["at"].to_numpy(int)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def _rare(seeds: DataFrame, hits: DataFrame, items: DataFrame, least: float) -> DataFrame:
    """The seeds of each item without those that the documents hold most often.

    A changed word costs 1.5 words of the score and breaks three seeds at most.
    So many of an item's distinct seeds can be missing from a copy that scores
    ``least``; of the others, all but one can go and a rarer one still remains.
    """
    often = hits.groupBy("h").agg(F.count("*").alias("times"))
    order = Window.partitionBy("item").orderBy(F.desc("times"), "h")
    broken = 3 * F.floor((1 - least) * F.col("n") / 1.5 + 1e-9)
    spare = seeds.groupBy("item").agg(F.count("*").alias("seeds")).join(items, "item").select("item", (F.col("seeds") - broken - 1).alias("spare"))
    ranked = seeds.join(often, "h").join(spare, "item").withColumn("rank", F.row_number().over(order))
    return ranked.where("rank > spare").select("h", "item")


def align(one: np.ndarray, two: np.ndarray, match: float = 1.0, other: float = -0.5, gap: float = -0.5) -> float:
    """The best Smith-Waterman score of two word sequences."""
    best, row, slope = 0.0, np.zeros(len(two) + 1), -gap * np.arange(len(two) + 1)
    for word in one:
        new = np.zeros(len(two) + 1)
        new[1:] = np.maximum(0, np.maximum(row[:-1] + np.where(two == word, match, other), row[1:] + gap))
        # a gap in the first sequence runs along the row: a running maximum of what it costs so far
        row = np.maximum(new, np.maximum.accumulate(new + slope) - slope)
        best = max(best, float(row.max()))
    return best


@frees_steps
def find_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text", least: float = 0.6
) -> DataFrame:
    """Pairs of a document and an item that it holds, each once.

    Returns ``id_col``, ``item_id`` and score: the alignment score over the
    item's number of words, from ``least`` to 1 (an exact copy). A changed,
    added or missing word costs about 1.5, 0.5 or 1.5 words. Case and
    punctuation do not count. Null and empty texts and items, and items of
    fewer than three words, match nothing. Repeated items or documents with
    one id give one row, that of the best score.
    """
    known = items.select(F.col(item_id).alias("item_id"), F.expr(_normal(f"`{item_text}`")).alias("body"))
    known = checkpointed(known.withColumn("item", F.xxhash64("body")).withColumn("n", F.size(F.split(F.trim("body"), " "))))
    distinct = known.select("item", "body", "n").distinct()
    reach = int(distinct.agg(F.coalesce(F.max("n"), F.lit(1))).first()[0])
    seeds = checkpointed(_seeds(distinct))
    bitmap = _bitmap(seeds)

    def hit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "body")):
            word = words(part.column("body"))
            h, whole = grams(word, SEED)
            place = (h.view(np.int64) % BITS).astype(np.uint64)
            found = np.flatnonzero(whole & ((bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)) == 1))
            if not len(found):
                continue
            owner = np.searchsorted(word.first, found, side="right") - 1
            block = word.first[owner] + (found - word.first[owner]) // reach * reach
            # a block lists each of its seeds once
            seed = h[found].view(np.int64)
            by = np.lexsort((seed, block))
            by = by[np.concatenate([[True], (np.diff(block[by]) != 0) | (np.diff(seed[by]) != 0)])]
            owner, block, seed = owner[by], block[by], seed[by]
            start = np.flatnonzero(np.concatenate([[True], np.diff(block) != 0]))
            owner, block = owner[start], block[start]
            # a copy of any item around a hit lies within one block's length of the hit's block
            low, high = np.maximum(word.first[owner], block - reach), np.minimum(word.first[owner + 1], block + 2 * reach)
            passage = [word.hash[a:b].tobytes() for a, b in zip(low, high, strict=True)]
            seeds = pa.ListArray.from_arrays(pa.array(np.append(start, len(seed)).astype(np.int32)), pa.array(seed))
            yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(owner)), seeds, pa.array(passage, pa.binary())], ["id", "seeds", "passage"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.expr(_normal(f"`{text_col}`")).alias("body"))
    passages = stored(texts.mapInArrow(hit, f"id {kind}, seeds array<long>, passage binary").withColumn("at", F.monotonically_increasing_id()))
    # passages are wide, so only their numbers meet the seeds
    hits = passages.select("at", F.explode("seeds").alias("h"))
    pairs = hits.join(_rare(seeds, hits, distinct, least), "h").select("at", "item").distinct()
    pairs = pairs.join(passages, "at").join(distinct, "item").select("id", "passage", "item", "body")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word = words(batch.column("body"))
            scores = []
            for i, passage in enumerate(batch.column("passage")):
                own = word.hash[word.first[i] : word.first[i + 1]]
                scores.append(align(own, np.frombuffer(passage.as_buffer(), np.uint64)) / len(own))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("item"), pa.array(scores, pa.float64())], ["id", "item", "score"])

    scored = pairs.mapInArrow(score, f"id {kind}, item long, score double").where(F.col("score") >= least)
    best = scored.join(known.select("item", "item_id"), "item").groupBy("id", "item_id").agg(F.max("score").alias("score"))
    return best.select(F.col("id").alias(id_col), F.col("item_id").alias(item_id), "score")
