"""Turns raw documents into packed training sequences.

STAGES lists the steps in order. Each takes the documents that the step before
has kept and returns a DataFrame, which is written to the shared checkpoint
folder and read again, so a lost executor never costs more than one step. All
but the last step keep the columns of the documents; ``n_chars`` follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm import packing, personal_data, quality_rules, repeated_passages, simhash
from tabforge.llm.common import read_table
from tabforge.llm.token_counts import read_tokenizer
from tabforge.storage import cut_lineage

#: Repeated passages go from this many words on.
PASSAGE_WORDS = 51


def _counted(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep; the labels teach the rules."""
    return quality_rules.keep_good(docs, quality_rules.fit_rules(docs, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group with similar fingerprints."""
    return simhash.keep_one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without the long passages that occur more than once."""
    return _counted(repeated_passages.remove_repeats(docs, words=PASSAGE_WORDS))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind."""
    return _counted(personal_data.mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in training sequences of similar documents."""
    return packing.pack(docs, read_tokenizer())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
