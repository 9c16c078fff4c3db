"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighted by how often it occurs. Every
component of a fingerprint samples one (word, weight level) pair by
gamma-distributed draws that depend on the word alone. Two fingerprints agree
in a component with a chance equal to the generalised Jaccard similarity of
the bags, sum of least weights over sum of greatest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.sources.workspace import checkpointed

#: Components of a fingerprint; the standard error of a likeness is at most 0.5 / sqrt(SAMPLES).
SAMPLES = 32


def _uniform(draw: str, place: int) -> str:
    """The ``place``-th of three uniform numbers in (0, 1) held by a 64-bit draw."""
    return f"((shiftrightunsigned({draw}, {21 * place}) & 2097151) + 0.5D) / 2097152D"


def _sample(k: int) -> Column:
    """Logarithm of the k-th hash value of a word; a text's component is the word and level with the least."""
    one, two = f"xxhash64(word, {2 * k})", f"xxhash64(word, {2 * k + 1})"
    r = f"(-ln({_uniform(one, 0)} * ({_uniform(one, 1)})))"
    c = f"(-ln({_uniform(two, 0)} * ({_uniform(two, 1)})))"
    beta = f"({_uniform(one, 2)})"
    return F.expr(f"ln{c} - {r} * (floor(log_weight / {r} + {beta}) - {beta} + 1)")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", samples: int = SAMPLES) -> DataFrame:
    """One row (``id_col``, content, samples) per distinct id and text.

    content is the 64-bit hash of the text, samples an array of doubles to be
    compared with ``likeness``. Equal texts get equal samples. Words are what
    stands between white space, in lower case. Null, empty and blank texts have
    no words; their samples are all zero and match each other only. Other
    columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    blanks = " \t\n\x0b\x0c\r"
    hashes = F.transform(F.split(F.translate(F.lower(text), blanks, " " * len(blanks)), " "), lambda w: F.xxhash64(w))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("content"), F.sort_array(hashes).alias("words"))
    # equal words stand together; a word weighs the distance from where the word before it ends
    ends = F.array_compact(F.transform("words", lambda w, i: F.when(w.eqNullSafe(F.get("words", i + 1)), None).otherwise(i + 1)))
    rows = rows.select("id", "content", F.array_distinct("words").alias("word"), ends.alias("end"))
    bags = F.arrays_zip("word", "end", F.concat(F.array(F.lit(0)), "end").alias("before"))
    weight = F.when(F.col("w.word") != F.xxhash64(F.lit("")), F.col("w.end") - F.col("w.before"))
    words = rows.select("id", "content", F.explode(bags).alias("w")).select("id", "content", "w.word", F.ln(weight).alias("log_weight"))
    least = words.groupBy("id", "content").agg(*[F.min(_sample(k)).alias(f"s{k}") for k in range(samples)])
    return least.select(F.col("id").alias(id_col), "content", F.array(*[F.coalesce(f"s{k}", F.lit(0.0)) for k in range(samples)]).alias("samples"))


def likeness(one: str, two: str) -> Column:
    """The share of components in which two sample arrays agree, an estimate of generalised Jaccard similarity."""
    agree = F.zip_with(one, two, lambda a, b: F.when(a == b, 1).otherwise(0))
    return F.aggregate(agree, F.lit(0), lambda n, x: n + x) / F.size(one)


def as_text(samples: str) -> Column:
    """Samples as text, eight hexadecimal digits each."""
    return F.array_join(F.transform(samples, lambda s: F.lpad(F.hex(F.hash(s).cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", runs: int | None = None) -> DataFrame:
    """``id_col`` and ``text_col`` of each row with next_id and next_text, those of the next lower id.

    The lowest id is followed by the highest. Ids are numbers, without nulls.
    The rows are cut into ``runs`` of ids, by default four for each shuffle
    partition of the session. A copy of each run's first row ends the run
    before it, so no task orders all rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    n = runs or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(rows.approxQuantile("id", [i / n for i in range(1, n)], 0.2 / n))) if n > 1 else []
    run = F.size(F.filter(F.array(*[F.lit(float(c)) for c in cuts]).cast("array<double>"), lambda c: c < F.col("id")))
    order = Window.orderBy("run")
    heads = rows.groupBy(run.alias("run")).agg(F.max("id").alias("head"))
    # one row per run: the highest id of a run follows the lowest of the run above
    above = F.coalesce(F.lead("run").over(order), F.first("run").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    ends = checkpointed(heads.select("head", above.alias("run")))
    copies = rows.join(F.broadcast(ends), rows["id"] == ends["head"]).select("id", "text", "run", F.lit(1).alias("copy"))
    both = rows.select("id", "text", run.alias("run"), F.lit(0).alias("copy")).unionByName(copies)
    down = Window.partitionBy("run").orderBy("copy", F.desc("id"))
    both = both.withColumn("next_id", F.lead("id").over(down)).withColumn("next_text", F.lead("text").over(down)).where("copy = 0")
    return both.select(F.col("id").alias(id_col), F.col("text").alias(text_col), "next_id", "next_text")
