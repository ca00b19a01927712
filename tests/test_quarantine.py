"""Feed files that do not parse, deliberately broken for these tests."""

import os

import pytest

from chronolake.streaming.quarantine import QuarantinePaths, count_objects, ingest_with_quarantine


@pytest.mark.parametrize(
    "content, objects",
    [
        (b"[]", 0), (b' [{"a": 1}, {}]\n', 2), ('[{"é": "\\u00e9"}]'.encode(), 1), (b"[{\"a\": " + b"9" * 5000 + b"}]", 1),
        (b"", None), (b"[", None), (b"{}", None), (b"[1]", None), (b"[{}, null]", None), (b"[{}] x", None), (b"[{},]", None),
        (b"[{'a': 1}]", None), (b'[{"a": NaN}]', None), (b'[{"a": "\xff"}]', None), (b'[{"a": 01}]', None), (b"[" * 200_000, None),
    ],
)
def test_what_counts_as_a_good_file(content, objects):
    assert count_objects(content) == objects


def test_each_file_is_loaded_or_quarantined_once(spark, tmp_root):
    landing, paths = f"{tmp_root}/landing", QuarantinePaths(f"{tmp_root}/feed")

    def put(name, text):
        os.makedirs(os.path.dirname(f"{landing}/{name}"), exist_ok=True)
        with open(f"{landing}/{name}", "w", encoding="utf-8") as file:
            file.write(text)

    put("d1/good.json", '[{"userId": 1, "x": {"y": [1, 2]}}, {"userId": "é"}]')
    put("d1/cut.json", '[{"userId": 1')
    put("d1/nothing.json", "")
    assert ingest_with_quarantine(spark, landing, paths).count() == 3
    put("d2/none.json", "[]")
    for _ in range(2):
        log = {tuple(r) for r in ingest_with_quarantine(spark, landing, paths, 1).collect()}
    assert log == {("d1/good.json", False, 2), ("d1/cut.json", True, 0), ("d1/nothing.json", True, 0), ("d2/none.json", False, 0)}
    raw = sorted((r["file_name"], r["record_index"], r["record"]) for r in spark.read.parquet(paths.raw).collect())
    assert raw == [("d1/good.json", 0, '{"userId":1,"x":{"y":[1,2]}}'), ("d1/good.json", 1, '{"userId":"é"}')]
    broken = {(r["file_name"], r["body"]) for r in spark.read.parquet(paths.quarantine).collect()}
    assert broken == {("d1/cut.json", '[{"userId": 1'), ("d1/nothing.json", "")}
