"""Stored histories: shared folders, removal of old versions, loads taken out again."""

import os
from datetime import datetime, timedelta

import pytest

from chronolake import specs as S
from chronolake.operators import history as H
from chronolake.plans import versions as V
from chronolake.sources.tables import EXTRACTED_AT

LOADS = [datetime(2026, month, 1) for month in (1, 2, 3, 4)]
# Tag texts of each load by id: changes, deletions and returns around every load.
TEXTS = [
    {1: "a", 2: "b", 3: "c", 4: "d", **dict.fromkeys(range(10, 40), "same")},
    {1: "x", 2: "b", 4: "e", 5: "new", **dict.fromkeys(range(10, 40), "same")},
    {1: "a", 3: "c", 4: "e", 6: "f", **dict.fromkeys(range(10, 40), "same")},
    {1: "a", 2: "b", 4: "d", 6: "f", **dict.fromkeys(range(10, 40), "same")},
]
SPEC = S.HASHTAGS


@pytest.fixture(scope="module")
def source(spark):
    rows = [(i, text, 20250101, load) for load, texts in zip(LOADS, TEXTS) for i, text in texts.items()]
    return spark.createDataFrame([*rows, (None, "no id", 1, LOADS[0])], "hashtag_id bigint, tag_text string, first_use_time int, extracted_at timestamp")


@pytest.fixture()
def stored(source):
    history = V.StoredHistory(source, SPEC)
    for load in LOADS:
        history.load(source.where(source[EXTRACTED_AT] == load), load)
    return history


def state(changes):
    current = H.current_rows(H.history_from_deltas(changes, SPEC.keys, SPEC.history_cols))
    return {row["hashtag_id"]: row["tag_text"] for row in current.collect()}


def test_every_version_stays_readable_until_removed(stored):
    assert [state(stored.read(version)) for version in stored.versions] == TEXTS
    # The large first load is written once and shared by all versions.
    assert len({version.folders[0] for version in stored.versions}) == 1
    now = LOADS[-1] + timedelta(days=14)
    removed = stored.remove_old_versions(now, keep_hours=720)
    assert removed and not any(map(os.path.exists, removed))
    assert [version.loaded_at for version in stored.versions] == LOADS[2:]
    assert [state(stored.read(version)) for version in stored.versions] == TEXTS[2:]
    assert stored.remove_old_versions(now, keep_hours=720) == []


@pytest.mark.parametrize("bad", range(4))
def test_history_without_a_load(source, stored, bad):
    repaired = V.without_load(stored.read(), LOADS, LOADS[bad], SPEC.keys)
    others = source.where((source[EXTRACTED_AT] != LOADS[bad]) & source["hashtag_id"].isNotNull())
    rebuilt = H.history_from_extracts(SPEC.cleaned(others), SPEC.keys, SPEC.history_cols)
    history = H.history_from_deltas(repaired, SPEC.keys, SPEC.history_cols)
    assert sorted(map(str, history.collect())) == sorted(map(str, rebuilt.select(history.columns).collect()))
    left = [load for load in LOADS if load != LOADS[bad]]
    again = V.without_load(repaired, left, LOADS[bad], SPEC.keys)
    assert again.exceptAll(repaired).count() == repaired.exceptAll(again).count() == 0


def test_the_only_load_stays(stored):
    first = stored.read(stored.versions[0])
    assert V.without_load(first, LOADS[:1], LOADS[0], SPEC.keys).count() == first.count()
