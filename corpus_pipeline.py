"""From raw documents to training sequences in five stages.

``run`` applies the stages in order. Each stage's result is written to the
shared folder and read again by the next, so a lost executor costs at most the
work of one stage.

Stages judge rows by their texts, never by their ids alone. Ids may be missing,
repeated or used for several texts: no text is lost with another one's id, and of rows
that are repeated whole one stays. NULL texts count as empty. An empty table passes
through all stages as such.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vialflow.llm.components import stored
from vialflow.llm.decontamination import drop_contaminated
from vialflow.llm.exact_dedup import drop_exact_duplicates
from vialflow.llm.packing import pack_documents
from vialflow.llm.queries import TOXIC_FROM, held_out, vocabulary_path
from vialflow.llm.simhash_dedup import keep_first_of_each
from vialflow.llm.toxicity import drop_toxic, fit_toxicity, labelled_texts
from vialflow.sources.tables import read_landing_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    labels = read_landing_table(spark, sf_dir, "labels")
    return drop_toxic(spark, docs, fit_toxicity(labelled_texts(docs, labels, ~held_out())), TOXIC_FROM)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return drop_exact_duplicates(spark, docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_first_of_each(spark, docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, read_landing_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents, laid out in training sequences."""
    return pack_documents(spark, docs, vocabulary_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    docs = read_landing_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name)
    return docs
