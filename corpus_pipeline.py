"""Turn raw documents into packed training windows, stage by stage.

Every stage takes the documents that the one before it kept and writes its result,
so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.llm import quality_rules
from chronolake.llm.decontamination import contaminated, contamination
from chronolake.llm.lines import without_repeated_lines
from chronolake.llm.packing import pack_documents
from chronolake.llm.queries import default_rank_file
from chronolake.llm.simhash import one_per_group
from chronolake.llm.storage import stored
from chronolake.session import new_workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the newest quality policy."""
    return quality_rules.filtered(docs, "v2")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without lines that an earlier document has; ``n_chars`` follows the text."""
    rebuilt = without_repeated_lines(spark, docs, counts=False)
    if "n_chars" in docs.columns:
        rebuilt = rebuilt.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rebuilt


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return one_per_group(spark, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents of which test passages cover less than a twentieth."""
    items = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    found = contamination(spark, docs, items).where(contaminated()).select("doc_id")
    return docs.join(found, "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token windows for training."""
    return pack_documents(docs, default_rank_file())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``; each result is written and read back."""
    docs, folder = spark.read.parquet(f"{source_dir}/documents.parquet"), new_workspace(spark, "corpus")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), folder, name.replace(" ", "-"))
    return docs
