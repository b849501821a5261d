"""From raw documents to training sequences: five stages, each written before the next one reads it.

Every stage takes the documents that the one before it kept. The first four
return them with all their columns; the last returns the packed pieces.

Documents are told apart by ``doc_id``: rows that share one are kept or left out
together, and rows without one are left out by the first stage. A null text counts
as empty; it is never toxic, a duplicate or contaminated, and packs into the end
token alone. Further columns are carried along, and an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homesift.llm.contamination import contamination
from homesift.llm.near_duplicates import near_duplicates
from homesift.llm.packing import pack
from homesift.llm.personal_data import redact
from homesift.llm.texts import documents
from homesift.llm.tokens import tokenizer_path
from homesift.llm.toxicity import train
from homesift.session import materialize
from homesift.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out toxic documents; the classifier learns from the labels of the raw ones."""
    return train(documents(spark, sf_dir), read_table(spark, sf_dir, "labels")).without_toxic(docs.where("doc_id IS NOT NULL"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents of which a twentieth or more stands in the benchmark."""
    found = contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace addresses and numbers of people by the kind of data they are."""
    return redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 1024 tokens."""
    return pack(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
