"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import fingerprints as fp
from airshed.llm import secret_scan, tokenizing, toxicity
from airshed.llm.decontamination import find_leaks
from airshed.llm.hard_negatives import hard_negatives
from airshed.llm.importance import resample
from airshed.llm.license_scan import scan_licenses
from airshed.llm.ngram_join import ngram_join
from airshed.llm.sharding import assign_shards
from airshed.llm.suffix_dedup import drop_repeats
from airshed.llm.url_filter import judge_pages
from airshed.llm.wrappers import extract_text
from airshed.sources.workspace import checkpointed, run_dir, table_path

#: Categories in the order in which the toxicity chain predicts them.
CATEGORIES = ("low_quality", "toxic")
#: Hosts, beginnings of paths, and what to do with their pages.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the licence that it is, and the licences it gives notice of."""
    return scan_licenses(_table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per web page the main text of its article."""
    return extract_text(_table(spark, sf_dir, "pages"))


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document how much of it stands in earlier documents, and a digest of what is left."""
    left = drop_repeats(_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its number of five-word shingles and its group of near duplicates."""
    return ngram_join(_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item or an edited copy of one, with the item and a score."""
    return find_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the secrets found, counted by kind and listed with their places."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan_secrets(docs, run_dir(spark, "secrets"))
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{r.kind}')) as long) as n_{r.kind}") for r in secret_scan.RULES]
    spans = secret_scan.span_list("secrets")
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its number of tokens, and digests of the ids and of the text decoded from them."""
    file = tokenizing.tokenizer_file("word_bpe_49k.json")
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    tokens = tokenizing.decode(tokenizing.encode(docs, file), file)
    return tokens.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document in one of 24 shards, with its shard if there were 25."""
    return assign_shards(_table(spark, sf_dir, "documents"), shards=24)


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document how like its fingerprint is to that of an edited copy and of the next document.

    The copy's last half is replaced by the beginning of the next document.
    """
    pairs = fp.with_next(_table(spark, sf_dir, "documents"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.char_length("text") - half), F.substring(F.col("next_text"), F.lit(1), half))
    both = pairs.select("doc_id", "next_id", F.explode(F.array(F.struct(F.lit(0).alias("copy"), F.col("text")), F.struct(F.lit(1).alias("copy"), edited.alias("text")))).alias("t"))
    texts = both.select(F.struct("doc_id", "next_id", "t.copy", F.char_length("t.text").cast("long").alias("n_chars"), F.sha2("t.text", 256).alias("sha256")).alias("key"), "t.text")
    prints = checkpointed(fp.fingerprints(texts, "key").select("key.*", "samples"))
    own = prints.where("copy = 0").select("doc_id", "next_id", "n_chars", F.col("samples").alias("own"))
    copy = prints.where("copy = 1").select("doc_id", F.col("sha256").alias("edited_sha256"), F.col("samples").alias("edited"))
    following = own.select(F.col("doc_id").alias("next_id"), F.col("own").alias("following"))
    return own.join(copy, "doc_id").join(following, "next_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fp.as_text("own").alias("fingerprint"),
        fp.as_text("edited").alias("edited_fingerprint"),
        fp.likeness("own", "edited").alias("near_edited"),
        fp.likeness("own", "following").alias("near_next"),
    )


def toxic_chain(spark: SparkSession, sf_dir: str) -> list[toxicity.Link]:
    """The chain fitted on the labelled documents of a folder."""
    labels = _table(spark, sf_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return toxicity.fit_chain(_table(spark, sf_dir, "documents"), labels, CATEGORIES)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the probabilities of the chain's categories, and whether it is toxic."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxic_chain(spark, sf_dir))
    p = [F.get("toxicity", i).alias(f"p_{c}") for i, c in enumerate(CATEGORIES)]
    return scored.select("doc_id", *p, (F.get("toxicity", len(CATEGORIES) - 1) >= 0.5).alias("toxic"))


def vector_negatives(vectors: DataFrame) -> DataFrame:
    """For every fiftieth vector and each of its five positives, up to three hard negatives."""
    return hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its importance for the benchmark's distribution, and the rank of those drawn."""
    return resample(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def page_verdicts(pages: DataFrame) -> DataFrame:
    """Per web page whether its address is allowed or blocked, by ``URL_RULES`` or by its host's links."""
    return judge_pages(pages, pages.sparkSession.createDataFrame(URL_RULES, "host string, path string, verdict string"))
