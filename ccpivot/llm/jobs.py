"""Ready-made jobs over a folder of corpus tables, each ``(spark, tables) -> DataFrame``.

The tables are ``documents``, ``labels``, ``benchmark``, ``pages``,
``conversations`` and ``embeddings``.  Tokenizer files lie in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ccpivot.llm.benchmark_leaks import find_leaks
from ccpivot.llm.bpe import encode_texts
from ccpivot.llm.chat_format import chat_digests, format_chats
from ccpivot.llm.language import identify_language, train_language_model
from ccpivot.llm.near_duplicates import near_duplicates
from ccpivot.llm.neighbours import nearest_neighbours
from ccpivot.llm.page_text import extract_text
from ccpivot.llm.ranked_search import search, write_search_index
from ccpivot.llm.repeated_text import remove_repeated_text
from ccpivot.llm.token_files import read_token_files, write_token_files
from ccpivot.llm.toxicity import sample_labels, score_toxicity, train_toxicity
from ccpivot.llm.vector_codes import encode_vectors, train_codebooks
from ccpivot.llm.web_archive import read_archives, write_archives
from ccpivot.scratch import Scratch
from ccpivot.sources.tables import read_table

TOXIC_FROM = 0.3


def tokenizer_file(name: str) -> str:
    """A tokenizer's path on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by a checksum of its id; one without an id belongs to none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items that documents contain, with their place."""
    return find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score of every document, learned from three of four folds of the labels."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = in_fold(4, 2)
    labels = sample_labels(read_table(spark, tables, "labels").where(~held_out), "toxic")
    model = train_toxicity(docs.join(F.broadcast(labels), "doc_id").select("text", "label"))
    scored = score_toxicity(docs, model, keep=["doc_id", held_out.alias("held_out")])
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, tables, "documents")
    return encode_texts(docs, tokenizer_file("byte_bpe_50k.json"), keep=["doc_id"], ids=False)


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files, and list what the files hold."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    index = write_token_files(docs, tokenizer_file("word_bpe_49k.json"), Scratch(spark, "tokens").path("files"))
    return read_token_files(index, ids=False)


def vector_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth id."""
    return nearest_neighbours(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as web archives, and list what the archives hold."""
    files = write_archives(read_table(spark, tables, "pages"), Scratch(spark, "archives").path("files"))
    return read_archives(files, payloads=False).drop("url")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates of every document, and whether it is the one to keep."""
    groups = near_duplicates(read_table(spark, tables, "documents")).drop("tie", "group")
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document an earlier one has already, and a digest of what is left."""
    cut = remove_repeated_text(read_table(spark, tables, "documents").select("doc_id", "text"), with_text=False)
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def visible_page_text(spark: SparkSession, tables: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, tables, "pages"), keep=["page_id", "url"])


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from two of three folds."""
    docs = read_table(spark, tables, "documents")
    held_out = in_fold(3, 1)
    model = train_language_model(docs.where(~held_out))
    return identify_language(docs, model, keep=["doc_id", held_out.alias("held_out")])


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Format conversations given as one row per turn, and list what the formatted text holds."""
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    formatted, _ = format_chats(turns, F.col("conv_id"), F.col("turn"), record)
    return chat_digests(formatted).withColumnRenamed("chat", "conv_id")


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """A four-byte code of every vector, its error, and the error of all vectors with its label."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", "label", "embedding")
    books = train_codebooks(vectors)
    coded = encode_vectors(vectors, books).select("row.*", "code", "error").checkpoint()
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(books.text().encode()).hexdigest()
    return coded.join(totals, coded["label"].eqNullSafe(totals["_label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that rank highest for the terms of each benchmark item."""
    index = write_search_index(read_table(spark, tables, "documents"), Scratch(spark, "search").path("index"))
    return search(index, read_table(spark, tables, "benchmark"))
