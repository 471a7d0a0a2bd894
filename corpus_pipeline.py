"""From raw documents to training sequences, in five stages.

Each stage reads what the one before it wrote.  All but the last return the
columns of ``documents``; the last returns every document piece with its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwire.llm import mixing, near_text, packing, privacy, queries, toxicity
from tripwire.llm.storage import stored
from tripwire.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a model of ``labels.toxic`` finds clean."""
    labels = read_table(spark, sf_dir, "labels").where(~queries.held_out())
    return docs.where(toxicity.score(toxicity.train(docs, labels)) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return near_text.without_near_copies(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and words that give it away, by what they are."""
    return privacy.sanitise(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source as many words as its weight asks for."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its place in sequences of tokens."""
    pieces = stored(packing.token_pieces(spark, docs, queries.word_tokenizer(),
                                         queries.SEQUENCE_TOKENS), "pieces")
    return packing.pack(spark, pieces, queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("personal_data", remove_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` of a data folder; returns the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
