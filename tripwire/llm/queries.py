"""The operators with their production parameters, over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm import (mixing, near_text, packing, plane_files, privacy, ranked_search, toxicity, vectors,
                          warc, web_text)
from tripwire.llm.storage import folder, stored
from tripwire.sources.tables import read_table

SEQUENCE_TOKENS = 2048


def word_tokenizer() -> str:
    """The tokenizer file; its folder is named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    docs = read_table(spark, base_dir, "documents")
    pieces = stored(packing.token_pieces(spark, docs, word_tokenizer(), SEQUENCE_TOKENS), "pieces")
    return packing.pack(spark, pieces, SEQUENCE_TOKENS)


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files and read them back: place, length and checksum of each."""
    docs = read_table(spark, base_dir, "documents")
    to = folder(spark, "token_files")
    files = plane_files.write_token_files(spark, docs, to, word_tokenizer())
    return plane_files.read_token_files(files, to)


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as WARC archives and read them back: type, size and digest of each record."""
    to = folder(spark, "page_archives")
    files = warc.write_archives(spark, read_table(spark, base_dir, "pages"), to)
    return warc.read_archives(files, to)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.mix(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "pieces")


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vectors linked by a cosine of at least 0.9, and which one of each linked group stays."""
    return vectors.near_duplicates(read_table(spark, base_dir, "embeddings"), least=0.9)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best inner products, over all vectors, for every fiftieth vector id."""
    rows = read_table(spark, base_dir, "embeddings").where(vectors.is_sound("embedding")).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return vectors.top_products(rows, F.col("vec_id") % 50 == 0, k=5)


def toxicity_model(spark: SparkSession, base_dir: str) -> dict:
    """A model of ``labels.toxic``, from the documents that aren't held out."""
    return toxicity.train(read_table(spark, base_dir, "documents"),
                          read_table(spark, base_dir, "labels").where(~held_out()))


def held_out() -> Column:
    """A fifth of the documents, by a checksum of the id, is never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model learnt from the labelled ones."""
    model = toxicity_model(spark, base_dir)
    return (read_table(spark, base_dir, "documents")
            .select("doc_id", held_out().alias("held_out"), toxicity.score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return web_text.extract(read_table(spark, base_dir, "pages"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document has personal data, or words that give it away."""
    found = privacy.find(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    counts = [F.expr(f"cast(size(filter(entities, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
              for kind in privacy.KINDS]
    return found.select("doc_id", *counts, F.sha2(privacy.listed("entities"), 256).alias("base_sha256"),
                        F.concat_ws(",", F.nullif(privacy.listed("entities"), F.lit("")),
                                    F.nullif(privacy.listed("terms"), F.lit(""))).alias("spans"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that are copies or near-copies, and which one of each stays."""
    return near_text.near_copies(read_table(spark, base_dir, "documents"))


def best_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return ranked_search.best_documents(read_table(spark, base_dir, "documents"),
                                        read_table(spark, base_dir, "benchmark"), k=50)
