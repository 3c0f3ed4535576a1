"""Clean a corpus for training: language, near duplicates, repeated passages, benchmark leaks, tokens.

Each stage takes the documents that the stage before it kept and returns those
it keeps, with the columns of ``documents``; the last adds token ids.  Between
stages the documents are written as Parquet, so a lost executor never costs
more than the stage that runs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ccpivot.llm.benchmark_leaks import find_leaks
from ccpivot.llm.bpe import encode_texts
from ccpivot.llm.jobs import tokenizer_file
from ccpivot.llm.language import UNDETERMINED, identify_language, train_language_model
from ccpivot.llm.near_duplicates import near_duplicates
from ccpivot.llm.repeated_text import remove_repeated_text
from ccpivot.scratch import Scratch
from ccpivot.sources.tables import read_table

log = logging.getLogger(__name__)

# A text that its best language model cannot shorten is in none of the languages.
MAX_BITS_PER_BYTE = 8.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a letter and those in no language of the corpus.

    Without any label there is no language to compare with, and all stay.
    """
    model = train_language_model(docs)
    if not model.languages:
        log.warning("no document has a language label, so none is dropped for its language")
        return docs
    named = identify_language(docs, model, keep=[F.struct("*").alias("_row")])
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("bits_per_byte") < MAX_BITS_PER_BYTE)
    return named.where(known).select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group, that with the smallest id; missing ids come last.

    Documents without words are in no group and stay.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "tie")).alias("first")
    groups = near_duplicates(docs).where("`group` IS NOT NULL").groupBy("group").agg(first)
    # Ids may be missing or shared, so id and text together name a document.
    chosen = groups.select(F.xxhash64("first.doc_id", "first.tie").alias("document"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("document"))
    has_words = F.coalesce(F.col("row.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = rows.where(has_words).join(chosen, "document", "left_semi").dropDuplicates(["document"])
    return kept.unionByName(rows.where(~has_words)).select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents of which nothing is left."""
    cut = remove_repeated_text(docs).where("n_removed < n_bytes OR n_bytes = 0")
    kept = cut.select("row.*", "text")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item; one or two words in a row are no evidence."""
    # Ids may be missing or shared, so a document is known by its text.
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = find_leaks(texts, read_table(spark, tables, "benchmark")).where("n_words > 2").select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["_leak"], "left_anti")


def add_token_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode every document, and drop any whose ids don't decode to its text."""
    tokens = encode_texts(docs, tokenizer_file("byte_bpe_50k.json"), keep=[F.struct("*").alias("row")])
    same = F.col("decoded_sha256") == F.sha2(F.coalesce("row.text", F.lit("")), 256)
    others = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("n_tokens", "ids")]
    return tokens.where(same).select(*others, "n_tokens", "ids")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", add_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; the written result of the last."""
    docs, scratch = read_table(spark, sf_dir, "documents"), Scratch(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = scratch.path(f"stage-{i + 1}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
