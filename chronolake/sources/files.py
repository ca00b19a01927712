"""Batch reads of the details feed folder: inferred schemas and a SQL view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chronolake.sources.details import FILE_SCHEMA


def infer_feed_schema(spark: SparkSession, folder: str) -> T.StructType:
    """Schema Spark infers from every record of every file, read in multi-line mode.

    Spark's inference is what the audit needs: integers give bigint, integers mixed
    with fractions double, numbers mixed with text or booleans string, always-null
    fields string and always-empty arrays array<string>.
    """
    return (
        spark.read.option("multiLine", True).option("recursiveFileLookup", True).json(folder).schema
    )


def schema_paths(schema: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    """Leaf paths of a schema (struct levels joined by '.') with their type names;
    arrays are leaves with their element type."""
    out = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            out.extend(schema_paths(f.dataType, path + "."))
        else:
            out.append((path, f.dataType.simpleString()))
    return out


def inferred_feed_schema(spark: SparkSession, folder: str) -> DataFrame:
    """One row per leaf field path of the inferred feed schema, with its type."""
    rows = schema_paths(infer_feed_schema(spark, folder))
    return spark.createDataFrame(rows, "path string, type string")


def register_feed_view(spark: SparkSession, name: str, folder: str) -> None:
    """Expose the feed folder to SQL as view ``name``: one row per file with its
    path below ``folder`` (``file_name``) and its whole text (``value``)."""
    root = folder.split(":", 1)[-1] if folder.startswith("file:") else folder
    root = root.rstrip("/") + "/"
    files = spark.read.option("recursiveFileLookup", True).text(folder, wholetext=True)
    path = "_metadata.file_path"
    files.selectExpr(f"substr({path}, instr({path}, '{root}') + {len(root)}) AS file_name", "value").createOrReplaceTempView(name)


FIRST_KEYWORD_SQL = """
SELECT file_name,
       CAST(pos AS INT) AS record_index,
       rec.accountMetadata.accountAge.createdYear AS created_year,
       get(rec.profileAnalysis.keywordsExtracted, 0) AS first_keyword
FROM (
  SELECT file_name, posexplode(from_json(value, '{schema}')) AS (pos, rec)
  FROM {view}
)
"""


def first_keywords(spark: SparkSession, view: str) -> DataFrame:
    """Each record's creation year (as text) and first extracted keyword, in SQL."""
    sql = FIRST_KEYWORD_SQL.format(view=view, schema=FILE_SCHEMA.simpleString())
    return spark.sql(sql)
