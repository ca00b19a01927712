"""The corpus operators applied to whole source tables."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.llm import quality_model, quality_rules
from chronolake.llm.decontamination import contaminated, contamination
from chronolake.llm.html_text import extract_text
from chronolake.llm.language import label_languages, learn_languages
from chronolake.llm.lines import without_repeated_lines
from chronolake.llm.packing import pack_documents
from chronolake.llm.phrases import best_per_language, collocations
from chronolake.llm.privacy import KINDS, TERM, personal_data
from chronolake.llm.repair import REPORT, repair_conversations
from chronolake.llm.simhash import near_duplicate_groups
from chronolake.llm.stats import measured
from chronolake.llm.storage import stored
from chronolake.session import new_workspace


def _documents(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", *columns)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, chosen by a checksum of their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark, _documents(spark, source_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted main language of every document, learned without the held-out third."""
    docs = _documents(spark, source_dir, "lang")
    labelled = label_languages(docs, learn_languages(docs.where(~held_out())))
    return labelled.select("doc_id", held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines each document loses to earlier documents, and a digest of what stays."""
    docs = without_repeated_lines(spark, _documents(spark, source_dir))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document lies in windows of 1024 tokens, with a checksum of its ids."""
    pieces = pack_documents(_documents(spark, source_dir), default_rank_file())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def default_rank_file() -> str:
    """The byte-level BPE rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the newest policy for every document."""
    rows = quality_rules.ledger(_documents(spark, source_dir))
    return rows.select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        quality_rules.rejected("base").alias("base_failed"),
        (~quality_rules.rejected("v2")).alias("kept"),
        "failed_rules",
    )


def document_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out third."""
    stats = stored(measured(_documents(spark, source_dir)), new_workspace(spark, "quality"), "stats")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out()).select("doc_id", "quality")
    model = quality_model.fit(stats.join(labels, "doc_id"), "quality")
    scores = quality_model.scored(stats, model)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test passages found in every document; ``near`` has those with words moved by one place, which do not count as hits."""
    found = contamination(spark, _documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"), slop=1)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        "near",
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    texts = extract_text(spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, and places as ``kind:start:end``."""
    found = personal_data(spark, _documents(spark, source_dir))

    def places(keep) -> Column:
        kept = F.filter("spans", keep)
        return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = (count(kind) for kind in KINDS if kind != TERM)
    values = places(lambda s: s["kind"] != TERM)
    return found.select("doc_id", *counts, F.sha2(values.cast("binary"), 256).alias("base_sha256"), places(lambda s: F.lit(True)).alias("spans"))


def best_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    found = collocations(spark, _documents(spark, source_dir, "lang"))
    return best_per_language(found, 2000).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def conversation_repairs(spark: SparkSession, turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, repair and a digest of the repaired turns for every ``conv_id`` of ``conversations``.

    A conversation without turns needs no repair: its counts are zero and nothing is left to digest.
    """
    plans, repaired = repair_conversations(spark, turns)
    found = plans.join(turn_digests(repaired), "conv_id", "left")
    counts = (F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in REPORT if name != "n_turns")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return conversations.select("conv_id").distinct().join(found, "conv_id", "left").select(
        "conv_id", *counts, F.coalesce("edits", F.lit("")).alias("audit"), F.coalesce("sha256", nothing).alias("repaired_sha256")
    )


def turn_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns as ``role:text`` lines, fed turn by turn in the order of ``place``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            ids, digests = [], []
            for conv, place, line in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 0:
                    if digest:
                        ids.append(current)
                        digests.append(digest.hexdigest())
                    current, digest = conv, hashlib.sha256()
                digest.update((line if place == 0 else "\n" + line).encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    lines = turns.select(F.col("conv_id").cast("bigint"), "place", F.concat_ws(":", "role", "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(run, "conv_id bigint, sha256 string")
