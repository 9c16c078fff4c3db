"""Clean a corpus of documents for training, stage by stage.

Every stage takes (spark, docs, sf_dir) and returns documents: doc_id, text,
lang, source and n_chars. Its result is written and read again as the next
stage's input. The last stage returns each document's tokens instead.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import decontamination, ngram_join, queries, secret_scan, tokenizing, toxicity
from airshed.llm.storage import stored
from airshed.sources.workspace import run_dir, table_path


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a lasting identity each, since ids can be missing or repeated.

    Rows of Parquet files have one in their file and their place in it, so
    they need no copy. Documents from elsewhere are stored first.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    try:
        return docs.withColumn("_row", place)
    except AnalysisException:
        return stored(docs).withColumn("_row", place)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain does not reject."""
    scored = toxicity.score_toxicity(docs, queries.toxic_chain(spark, sf_dir), into="_toxicity")
    return scored.where(F.get("_toxicity", len(queries.CATEGORIES) - 1) < 0.5).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id; missing ids come last."""
    rows = _numbered(docs)
    keyed = rows.select(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row").alias("key"), "text")
    kept = ngram_join.ngram_join(keyed, "key").where("key._row = component_id._row").select("key._row")
    return rows.join(kept, "_row", "left_semi").drop("_row")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, nor an edited copy of one."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    rows = _numbered(docs)
    leaks = decontamination.find_leaks(rows, items, "_row").select("_row").distinct()
    return rows.join(leaks, "_row", "left_anti").drop("_row")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask in place of every secret."""
    found = secret_scan.scan_secrets(docs, run_dir(spark, "secrets"), into="_secrets")
    masked = secret_scan.mask_secrets(found, secrets_col="_secrets").drop("_secrets")
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Per document its number of tokens and its packed token ids."""
    tokens = tokenizing.encode(docs.select("doc_id", "text"), tokenizing.tokenizer_file("word_bpe_49k.json"))
    return tokens.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("secrets", mask_secrets),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each one's result kept in the shared folder."""
    docs, out = spark.read.parquet(table_path(sf_dir, "documents")), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(path := f"{out}/{i}")
        docs = spark.read.parquet(path)
    return docs
