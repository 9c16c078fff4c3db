"""Find secrets in texts through a ledger of contents already scanned.

Every text is addressed by its content, so copies, renamed files and old
versions count once. Only pairs of a content and a rule version that the
ledger lacks are scanned; findings are then joined back to all rows.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret: leftmost matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# A run too short for the access and hex rules holds no longer match, so their patterns ask for the length at once.
RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
)

_SPANS = "array<struct<start:int,place:int,end:int,kind:string,rule:string>>"


def _spans(text: Column, rule: Rule, place: int) -> Column:
    """Where the rule matches, in code points; what lies between matches gives their places."""
    pattern = F.lit(rule.pattern)
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else hits
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), hits.alias("hit"), values.alias("value"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.char_length(x["gap"])
        end = start + F.coalesce(F.char_length(x["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind"), F.lit(rule.key).alias("rule"))
        found = F.when(F.char_length(x["value"]) >= rule.least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    none = F.array().cast(_SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(rule.pattern), F.aggregate(steps, start, step)["found"]).otherwise(none)


def scan_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text_col: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with a column ``into``: the secrets of each text, by start and then in the order of ``rules``.

    A secret is a struct (start, place, end, kind, rule); start and end count
    code points, the end is exclusive, and place is the rule's position.
    ``ledger`` is a folder on shared storage that is created if missing. New
    findings are appended to it, and what it holds is not scanned again, so a
    job that stopped midway just runs again. Null and empty texts have no
    secrets, repeated rows all get the findings of their content, and a column
    named ``into`` is replaced.
    """
    spark, address = docs.sparkSession, F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    seen = _read_ledger(docs, ledger)
    contents = docs.select(address.alias("blob"), F.coalesce(F.col(text_col), F.lit("")).alias("body")).where("body <> ''")
    contents = contents.groupBy("blob").agg(F.any_value("body").alias("body"))
    if seen is None:
        contents = contents.withColumn("known", F.array().cast("array<string>"))
    else:
        known = seen.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("known"))
        contents = contents.join(known, "blob", "left").withColumn("known", F.coalesce("known", F.array().cast("array<string>")))
        contents = contents.where(F.size(F.array_except(F.array(*[F.lit(r.key) for r in rules]), "known")) > 0)
    unseen = [F.when(~F.array_contains("known", r.key), _spans(F.col("body"), r, i)).otherwise(F.array().cast(_SPANS)) for i, r in enumerate(rules)]
    keys = F.array_except(F.array(*[F.lit(r.key) for r in rules]), "known")
    contents.select("blob", keys.alias("rules"), F.concat(*unseen).alias("found")).write.mode("append").parquet(f"{ledger.rstrip('/')}/load={uuid.uuid4().hex}")
    wanted = F.array(*[F.lit(r.key) for r in rules])
    # a second scan of one content and rule, by two jobs at once, finds the same spans
    place = F.array_position(wanted, F.col("s.rule")).cast("int") - 1
    found = _read_ledger(docs, ledger).where(F.size("found") > 0).select("blob", F.explode("found").alias("s")).where(F.array_contains(wanted, F.col("s.rule")))
    found = found.groupBy("blob").agg(F.collect_set(F.struct("s.start", place.alias("place"), "s.end", "s.kind", "s.rule")).alias("_found"))
    joined = docs.drop(into).withColumn("_blob", address).join(found.withColumnRenamed("blob", "_blob"), "_blob", "left")
    return joined.withColumn(into, F.array_sort(F.coalesce("_found", F.array().cast(_SPANS)))).drop("_blob", "_found")


def _read_ledger(docs: DataFrame, ledger: str) -> DataFrame | None:
    """The ledger's rows, or None where nothing has been written yet."""
    try:
        return docs.sparkSession.read.schema(f"blob string, rules array<string>, found {_SPANS}, load string").parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def mask_secrets(docs: DataFrame, text_col: str = "text", secrets_col: str = "secrets", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret of ``secrets_col`` replaced in the text; overlapping ones become one mask."""

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(F.col(text_col), state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        out = F.when(s["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mask))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(secrets_col, start, step)
    rest = F.substring(F.col(text_col), done["at"] + 1, F.char_length(text_col))
    return docs.withColumn(text_col, F.when(F.size(secrets_col) > 0, F.concat(done["out"], rest)).otherwise(F.col(text_col)))


def span_list(secrets: str) -> Column:
    """Secrets as kind:start:end, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
