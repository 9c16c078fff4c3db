"""Similarity join of documents on the Jaccard similarity of their word n-grams.

Every pair at or above the threshold is found (no sampling, no bands):

1. A document's distinct n-grams are ordered rare first. Two sets similar
   enough must share an n-gram within a short prefix of that order.
2. Documents are joined on prefix n-grams. The lengths of the sets, the
   positions of a match and the number of prefix matches bound the overlap
   that a pair can still reach; pairs that cannot reach it go.
3. What is left is verified once per pair on the full sets, after a suffix
   filter that compares how a pivot splits both sets. Where all remaining
   documents of a shared n-gram are compared, sketches of the sets rule most
   pairs out before they become rows, and a pair becomes a row only where a
   run of shared n-grams begins, early enough for it to be the first one.

Documents with equal sets are one node. Within the documents sharing a prefix
n-gram, a hub is compared with the others first. The first hub is the document
whose prefix n-grams are shared most, which is the one that edited copies have
in common. Pairs already known to be in one component need no comparison, so
large groups of copies cost about as many comparisons as they have members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.components import components
from airshed.llm.storage import frees_steps, stored
from airshed.llm.words import grams, mix, shingle_sets, slices, words
from airshed.sources.workspace import checkpointed

#: Entries of the table of frequent n-grams. It only orders n-grams, so its size never changes a result.
FREQUENT = 1 << 17
#: How often an n-gram stands among those a task counts together before it is reported as frequent, and how many those are.
REPORT, HELD = 6, 1 << 20
#: Rounds in which one hub per shared n-gram is compared, before all remaining pairs are.
HUB_ROUNDS = 2
#: 64-bit words of a document's sketch. It only rules pairs out, so its size never changes a result.
SKETCH = 16


def _often(counts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """The n-grams counted ``REPORT`` times or more in several counts together."""
    value, times = (np.concatenate([np.zeros(0, kind), *(c[i] for c in counts)]) for i, kind in enumerate((np.uint64, np.int64)))
    order = np.argsort(value)
    value, times = value[order], times[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(value)), bool), value[1:] != value[:-1]]))
    total = np.add.reduceat(times, first) if len(first) else times
    often = total >= REPORT
    return pa.RecordBatch.from_arrays([pa.array(value[first][often].view(np.int64)), pa.array(total[often])], ["h", "times"])


def frequent_ngrams(texts: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the most frequent n-grams, sorted, and their counts; at most ``FREQUENT``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held = [], 0
        for batch in (p for whole in batches for p in slices(whole, "text")):
            gram, whole = grams(words(batch.column("text")), n)
            counts.append(np.unique(gram[whole], return_counts=True))
            held += len(counts[-1][0])
            if held > HELD:
                yield _often(counts)
                counts, held = [], 0
        yield _often(counts)

    counts = texts.select("text").mapInArrow(count, "h long, times long").groupBy("h").agg(F.sum("times").alias("times"))
    rows = counts.orderBy(F.desc("times"), "h").limit(FREQUENT).toPandas()
    value, times = rows["h"].to_numpy(np.int64).view(np.uint64), rows["times"].to_numpy(np.int64)
    order = np.argsort(value)
    return value[order], times[order]


def _rare_first(shingles: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    value, times = frequent
    if not len(value) or not len(shingles):
        return shingles
    at = np.minimum(np.searchsorted(value, shingles), len(value) - 1)
    known = np.where(value[at] == shingles, times[at], 0)
    return shingles[np.lexsort((shingles, known))]


def _set_id(shingles: np.ndarray) -> int:
    """One 64-bit value for a whole set of hashed n-grams."""
    place = np.arange(1, len(shingles) + 1, dtype=np.uint64)
    return int(mix(np.bitwise_xor.reduce(mix(shingles + mix(place)), keepdims=True)).view(np.int64)[0])


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Per bit whether an odd number of n-grams fall on it, so two sketches differ in no more bits than their sets in n-grams."""
    falls = np.bincount((shingles % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH)
    return np.packbits((falls & 1).astype(bool)).view(np.int64)


def _signatures(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Per row: id, size of its set, the set's id, its rare-first prefix and its sketch."""
    frequent = frequent_ngrams(texts, n)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for whole in batches for p in slices(whole, "text")):
            sets = shingle_sets(batch.column("text"), n)
            sizes = np.array([len(s) for s in sets], np.int64)
            keep = sizes - (percent * sizes + 99) // 100 + (sizes > 0)
            prefix = [_rare_first(s, frequent)[:k] for s, k in zip(sets, keep, strict=True)]
            flat = np.concatenate([np.zeros(0, np.uint64), *prefix]).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(keep)]).astype(np.int32)), pa.array(flat))
            ids = pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64())
            bits = np.concatenate([np.zeros(0, np.int64), *map(_sketch, sets)])
            sketches = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * SKETCH), pa.array(bits))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes), ids, lists, sketches], ["id", "n", "node", "prefix", "sketch"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(sign, f"id {kind}, n long, node long, prefix array<long>, sketch array<long>")


def _members(signatures: DataFrame) -> DataFrame:
    """Nodes by the prefix n-grams that at least two of them hold; weight sums up how many hold each n-gram of a node."""
    nodes = signatures.where("node is not null").groupBy("node").agg(F.first("n").alias("n"), F.first("prefix").alias("prefix"))
    rows = nodes.select("node", "n", F.posexplode("prefix").alias("at", "h"))
    shared = rows.withColumn("holders", F.count("*").over(Window.partitionBy("h"))).where("holders > 1")
    return shared.withColumn("weight", F.sum("holders").over(Window.partitionBy("node"))).drop("holders")


def _bounded(pairs: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs with a hub whose lengths and matches under that hub allow the threshold.

    With sizes na and nb, the overlap has to be at least t / (1 + t) * (na + nb).
    N-grams that a pair shares under another hub are not counted here, so a
    similar pair can be missing. It is compared after the rounds of hubs.
    """
    return (
        pairs.where(f"a <> b and 100 * least(na, nb) >= {percent} * greatest(na, nb)")
        .where(f"(100 + {percent}) * (1 + least(least(ia, ib) + na - ia - 1, least(ia, ib) + nb - ib - 1)) >= {percent} * (na + nb)")
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.least("na", "nb").alias("low"), F.greatest("na", "nb").alias("high"))
        .agg(F.count("*").alias("shared"))
        .where(f"(100 + {percent}) * (shared + ({percent} * high + 99) div 100 - 1) >= {percent} * (low + high)")
        .select("a", "b")
    )


@frees_steps
def _sharing(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs whose prefixes share enough n-grams to allow the threshold; the rest of the longer set bounds what can follow."""
    wanted = stored(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct())
    prefixes = stored(signatures.select("node", "prefix").join(wanted, "node", "left_semi").groupBy("node").agg(F.first("prefix").alias("prefix")))
    one, two = prefixes.toDF("a", "x"), prefixes.toDF("b", "y")
    room = f"size(array_intersect(x, y)) + ({percent} * greatest(na, nb) + 99) div 100 - 1"
    return pairs.join(one, "a").join(two, "b").where(f"(100 + {percent}) * ({room}) >= {percent} * (na + nb)").select("a", "b")


@frees_steps
def _similar(pairs: DataFrame, texts: DataFrame, signatures: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold. The sets are kept only until they are compared."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for whole in batches for p in slices(whole, "text")):
            sets = [s for s in shingle_sets(batch.column("text"), n) if len(s)]
            yield pa.RecordBatch.from_arrays([pa.array(map(_set_id, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                one, two = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                need = -(-percent * (len(one) + len(two)) // (100 + percent))
                if not _suffix_allows(one, two, need):
                    found.append(False)
                    continue
                both = np.concatenate([one, two])
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                found.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found, pa.bool_())], ["a", "b", "similar"])

    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    ids = signatures.select("id", "node").join(wanted, "node").groupBy("node").agg(F.min("id").alias("least")).select("least").distinct()
    sets = texts.join(ids, texts["id"].eqNullSafe(ids["least"]), "left_semi").select("text").mapInArrow(shingles, "node long, shingles binary")
    sets = stored(sets.dropDuplicates(["node"]))
    x, y = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(verify, "a long, b long, similar boolean").where("similar").drop("similar")


def _suffix_allows(one: np.ndarray, two: np.ndarray, need: int, depth: int = 3) -> bool:
    """Whether splitting both sorted sets at pivots leaves room for ``need`` shared elements."""

    def room(a: np.ndarray, b: np.ndarray, left: int) -> int:
        if not left or len(a) < 8 or len(b) < 8:
            return min(len(a), len(b))
        i = len(a) // 2
        j = int(np.searchsorted(b, a[i]))
        return room(a[:i], b[:j], left - 1) + room(a[i:], b[j:], left - 1)

    return room(one, two, depth) >= need


@frees_steps
def ngram_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row: ``id_col``, n_shingles (size of its set of
    distinct ``n``-word shingles) and component_id (the smallest id reachable
    over links). Words are runs of characters other than ASCII white space,
    A-Z lower-cased. A text of fewer than ``n`` words is one shingle. Null,
    empty and blank texts have no shingles and link with nothing; they form
    their own components. Repeated rows link like any equal texts. Other
    columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signatures = checkpointed(_signatures(texts, n, percent))
    # written first, which frees the space of all n-grams that only one node holds
    members = checkpointed(stored(_members(signatures)).repartition("h"))
    links = _links(texts, signatures, members, n, percent)
    roots = components(links)
    labelled = signatures.select("id", "n", "node").join(roots, "node", "left").select("id", "n", F.coalesce("component", "node").alias("class"))
    # stored, so that the join can split a class that very many rows share
    least = stored(labelled.where("class is not null").groupBy("class").agg(F.min("id").alias("least")))
    return labelled.join(least, "class", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))


def _links(texts: DataFrame, signatures: DataFrame, members: DataFrame, n: int, percent: int) -> DataFrame:
    """Verified links enough to connect every component."""
    group = Window.partitionBy("h")
    # a range, since a table made from Python rows would start further Python workers on every executor
    links = members.sparkSession.range(0).selectExpr("id a", "id b")
    tried = links
    for step in range(HUB_ROUNDS + 1):
        at = members.join(components(links), "node", "left").withColumn("class", F.coalesce("component", "node")).drop("component") if step else members.withColumn("class", F.col("node"))
        if step < HUB_ROUNDS:
            first = F.xxhash64("node", F.lit(step)) if step else -F.col("weight")
            rank = F.struct(first.alias("first"), "node", "n", "at", "class")
            hub = F.min(rank).over(group)
            pairs = at.withColumn("hub", hub).where("class <> hub.class").selectExpr("hub.node a", "node b", "hub.n na", "n nb", "hub.at ia", "at ib")
            pairs = _bounded(pairs, percent)
        else:
            at = at.withColumn("low", F.min("class").over(group)).withColumn("high", F.max("class").over(group)).where("low <> high")
            # prefixes have one order, so a pair that also shares the n-gram before this one meets there already
            at = at.withColumn("previous", F.lag("h").over(Window.partitionBy("node").orderBy("at")))
            at = at.join(signatures.groupBy("node").agg(F.first("sketch").alias("sketch")), "node")
            one, two = at.selectExpr("h", "node a", "n na", "at ia", "class ca", "previous pa", "sketch sa"), at.selectExpr("h", "node b", "n nb", "at ib", "class cb", "previous pb", "sketch sb")
            near = f"100 * na >= {percent} * nb and 100 * nb >= {percent} * na"
            differ = " + ".join(f"bit_count(sa[{i}] ^ sb[{i}])" for i in range(SKETCH))
            # before the first n-gram that a pair shares it shares none, so what follows there has to suffice
            first = f"(100 + {percent}) * least(na - ia, nb - ib) >= {percent} * (na + nb)"
            met = one.join(two, "h").where(f"a < b and ca <> cb and not (pa is not null and pa <=> pb) and {near} and {first} and (100 + {percent}) * (na + nb - ({differ})) >= 2 * {percent} * (na + nb)")
            pairs = _sharing(stored(met.select("a", "b", "na", "nb").distinct()), signatures, percent)
        pairs = stored(pairs.join(tried, ["a", "b"], "left_anti"))
        if pairs.isEmpty():
            continue
        tried = tried.union(pairs)
        links = stored(links.union(_similar(pairs, texts, signatures, n, percent)))
    return links
