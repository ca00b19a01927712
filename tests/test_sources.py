"""Feed folder reads: inferred schema paths and the SQL view; partitioned extracts' options."""

import json
import os

from pyspark.sql import types as T

from chronolake.sources import files as FS
from chronolake.sources.jdbc import stamp_ingest_time


def write(folder, name, records):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write("[\n" + ",\n".join(json.dumps(r) for r in records) + "\n]")


def test_inferred_paths_follow_spark_rules(spark, tmp_root):
    # made-up feed records whose field types drift between files
    write(tmp_root, "a/1.json", [{"userId": 1, "m": {"y": 2019, "z": None}, "k": [], "f": 1.5}])
    write(tmp_root, "b/2.json", [{"userId": "2", "m": {"y": 2020}, "k": [], "f": 2, "flag": True}])
    got = {r.path: r.type for r in FS.inferred_feed_schema(spark, tmp_root).collect()}
    assert got == {"userId": "string", "m.y": "bigint", "m.z": "string", "k": "array<string>", "f": "double",
                   "flag": "boolean"}


def test_schema_paths_flatten_structs():
    schema = T.StructType([T.StructField("a", T.StructType([T.StructField("b", T.LongType())])),
                           T.StructField("c", T.ArrayType(T.StringType()))])
    assert FS.schema_paths(schema) == [("a.b", "bigint"), ("c", "array<string>")]


def test_sql_view_numbers_records(spark, tmp_root):
    # made-up feed records
    write(tmp_root, "d/x.json", [
        {"userId": 1, "accountMetadata": {"accountAge": {"createdYear": 2019}}, "profileAnalysis": {"keywordsExtracted": ["a", "b"]}},
        {"userId": 2, "accountMetadata": {"accountAge": {"createdYear": "2020"}}, "profileAnalysis": {"keywordsExtracted": []}},
        {"userId": 3},
    ])
    FS.register_feed_view(spark, "feed_test_view", tmp_root)
    got = sorted(tuple(r) for r in FS.first_keywords(spark, "feed_test_view").collect())
    assert got == [("d/x.json", 0, "2019", "a"), ("d/x.json", 1, "2020", None), ("d/x.json", 2, None, None)]


def test_stamp_ingest_time(spark):
    df = stamp_ingest_time(spark.createDataFrame([(1,)], "a int"), "2026-01-01 02:00:00")
    assert df.schema["ingest_time"].dataType == T.TimestampType()
