"""The operators applied to the standard tables of a folder.

Each function takes ``(spark, source_dir)``, reads whole tables
(``documents``, ``pages``, ``benchmark``, ``labels``) and returns a DataFrame.
Texts, tokens and spans are returned as digests, so results stay small.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialflow.llm import pii
from vialflow.llm.decontamination import find_leaks
from vialflow.llm.exact_dedup import exact_duplicates
from vialflow.llm.filter_audit import audit_filters
from vialflow.llm.license_scan import find_licenses
from vialflow.llm.packing import pack_documents
from vialflow.llm.reply_trees import format_conversations, read_trained_text, read_turns
from vialflow.llm.resampling import draw_similar
from vialflow.llm.sharding import assign_shards
from vialflow.llm.simhash_dedup import simhash_components
from vialflow.llm.suffix_dedup import remove_repeats
from vialflow.llm.toxicity import train_and_score
from vialflow.llm.url_filter import judge_urls
from vialflow.sources.tables import read_landing_table

SHARDS = [f"shard-{number:03d}" for number in range(128)]
TOXIC_FROM = 0.3


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block verdict of every page's URL."""
    return judge_urls(read_landing_table(spark, source_dir, "pages"))


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without strings that stand earlier."""
    left = remove_repeats(spark, read_landing_table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return find_licenses(spark, read_landing_table(spark, source_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash_components(spark, read_landing_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard of every document."""
    docs = read_landing_table(spark, source_dir, "documents").select("doc_id")
    return assign_shards(spark, docs, "doc_id", SHARDS)


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staying row and group size of every document."""
    return exact_duplicates(spark, read_landing_table(spark, source_dir, "documents"))


def held_out() -> Column:
    """A quarter of the ids, whose labels never train a model."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document; labels of a quarter are held out."""
    scores = train_and_score(spark, read_landing_table(spark, source_dir, "documents"),
                             read_landing_table(spark, source_dir, "labels"), ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def span_list(spans: str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, pii.KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = pii.find_pii(spark, read_landing_table(spark, source_dir, "documents"))

    def count_of(number: int) -> Column:
        return F.size(F.filter("strict_spans", lambda s: s["kind"] == number)).cast("long")

    counts = [count_of(number).alias(f"n_{kind}") for number, kind in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_list("strict_spans"), 256).alias("base_sha256"),
                        span_list("spans").alias("spans"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain a benchmark passage, with the passage's item."""
    return find_leaks(read_landing_table(spark, source_dir, "documents"),
                      read_landing_table(spark, source_dir, "benchmark"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    pieces = pack_documents(spark, read_landing_table(spark, source_dir, "documents"), vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five quality filters remove from each language, in every order."""
    return audit_filters(spark, read_landing_table(spark, source_dir, "documents"),
                         read_landing_table(spark, source_dir, "labels"))


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight, score and rank of every document in a draw by likeness to the benchmark."""
    return draw_similar(spark, read_landing_table(spark, source_dir, "documents"),
                        read_landing_table(spark, source_dir, "benchmark"))


def conversation_digests(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Digests of what is read back from the formatted conversations of ``turns``."""
    found = format_conversations(spark, turns)
    spoken = F.transform(read_turns(F.col("formatted")), lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return (found.select("conv_id", spoken.alias("turns"), F.char_length("formatted").cast("long").alias("formatted_chars"),
                         read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
                    F.char_length("trained").cast("long").alias("loss_chars"),
                    F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars"))
