"""Stored histories with a version per load: compaction, removal of old versions, and loads taken out again.

A load adds the rows of the keys that it changes.  A version is a list of folders with
such rows, so versions share what did not change between them, and an old one stays
readable until its time is over.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake import specs as S
from chronolake.operators import history as H
from chronolake.operators.dedup import drop_null_keys
from chronolake.plans.jobs import Arrivals, delta_schema, history_differences
from chronolake.session import new_workspace
from chronolake.sources.tables import EXTRACTED_AT, SNAPSHOT_TABLES, read_table

#: Tables handled at a time.
PARALLEL_TABLES = 5

STORAGE_SCHEMA = "table_name string, version_at timestamp, replaced_at timestamp, keys bigint, current_rows bigint"
ROLLBACK_SCHEMA = "table_name string, keys bigint, current_rows bigint, deletions bigint, dropped_keys bigint"


@dataclass(frozen=True)
class Version:
    loaded_at: datetime
    folders: tuple[str, ...]


class StoredHistory:
    """The history of one entity, in a new folder of its own."""

    def __init__(self, source: DataFrame, spec: S.EntitySpec):
        self.spark, self.spec = source.sparkSession, spec
        self.root = new_workspace(self.spark, f"stored-histories/{spec.table}")
        self.schema = delta_schema(self.spark, source, spec)
        self.versions: list[Version] = []
        #: Rows of each folder that this object wrote and has not removed.
        self.rows: dict[str, int] = {}
        self._written = 0

    def read(self, version: Version | None = None) -> DataFrame:
        """The changes that make up a version, by default the newest."""
        version = version or (self.versions[-1] if self.versions else None)
        return self._read(version.folders if version else ())

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def _write(self, changes: DataFrame) -> str:
        """Write rows clustered by key.  Adaptive execution merges small ranges, so files have a useful size."""
        self._written += 1
        folder = f"{self.root}/part={self._written}"
        changes.repartitionByRange(*self.spec.keys).sortWithinPartitions(*self.spec.keys, "loaded_at").write.parquet(folder)
        self.rows[folder] = self._read([folder]).count()
        return folder

    def load(self, extract: DataFrame, loaded_at: datetime) -> None:
        """Add a full extract as a new version, then compact it.

        The last two folders are merged while the older one has less than twice the rows of
        the newer: a row is rewritten a few times at most however many loads follow, and a
        version has few folders.
        """
        spec = self.spec
        rows = spec.cleaned(drop_null_keys(extract, spec.keys))
        delta = H.snapshot_delta(self.read(), rows, spec.keys, spec.history_cols, F.lit(loaded_at))
        folders = [*(self.versions[-1].folders if self.versions else ()), self._write(delta)]
        while len(folders) > 1 and self.rows[folders[-2]] < 2 * self.rows[folders[-1]]:
            folders[-2:] = [self._write(self._read(folders[-2:]))]
        self.versions.append(Version(loaded_at, tuple(folders)))

    def replaced_at(self, version: Version) -> datetime | None:
        later = self.versions.index(version) + 1
        return self.versions[later].loaded_at if later < len(self.versions) else None

    def remove_old_versions(self, now: datetime, keep_hours: int) -> list[str]:
        """Forget versions replaced more than ``keep_hours`` before ``now`` and delete the folders that only they
        and compaction used.  Returns the deleted folders, all written by this object."""
        oldest = now - timedelta(hours=keep_hours)
        self.versions = [v for v in self.versions if (end := self.replaced_at(v)) is None or end >= oldest]
        used = {folder for version in self.versions for folder in version.folders}
        unused = [folder for folder in self.rows if folder not in used]
        for folder in unused:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            del self.rows[folder]
        return unused


def key_counts(changes: DataFrame, keys: Sequence[str]) -> tuple[int, int, int]:
    """Keys of a history, those that are current, and how often a key was deleted."""
    last = F.max_by("opens", "loaded_at").alias("current")
    by_key = changes.groupBy(*keys).agg(last, F.count_if(~F.col("opens")).alias("deletions"))
    return tuple(by_key.agg(F.count(F.lit(1)), F.count_if("current"), F.coalesce(F.sum("deletions"), F.lit(0))).first())


def all_loads(spark: SparkSession, source_dir: str, spec: S.EntitySpec) -> StoredHistory:
    """The stored history of a table after all its extracts, oldest first."""
    source = read_table(spark, source_dir, spec.table)
    history = StoredHistory(source, spec)
    for loaded_at, _, extract in Arrivals(source, f"{history.root}/arrivals").extracts():
        history.load(extract, loaded_at)
    return history


def _each_table(work: Callable[[S.EntitySpec], list[tuple]]) -> list[tuple]:
    with ThreadPoolExecutor(PARALLEL_TABLES) as pool:
        return [row for rows in pool.map(lambda table: work(S.ENTITIES[table]), SNAPSHOT_TABLES) for row in rows]


# ------------------------------------------------------------------ maintenance


def storage_maintenance(spark: SparkSession, source_dir: str, keep_hours: int = 720, days_after: int = 14) -> DataFrame:
    """Load every history, compacted after each load, then remove old versions ``days_after`` days after the last load.

    Returns each remaining version with its keys and current rows as read back from storage.
    """

    def maintain(spec: S.EntitySpec) -> list[tuple]:
        history = all_loads(spark, source_dir, spec)
        if history.versions:
            history.remove_old_versions(history.versions[-1].loaded_at + timedelta(days=days_after), keep_hours)
        return [(spec.table, v.loaded_at, history.replaced_at(v), *key_counts(history.read(v), spec.keys)[:2]) for v in history.versions]

    return spark.createDataFrame(_each_table(maintain), STORAGE_SCHEMA)


# ------------------------------------------------------------------ rollback


def without_load(changes: DataFrame, loads: Sequence[datetime], bad: datetime, keys: Sequence[str]) -> DataFrame:
    """The changes of a history as if the load at ``bad`` had never run.

    ``loads`` are the times of all loads in the history.  What the bad load and the one
    after it changed together is what the latter would have changed alone; where that
    leaves a key as it was before both, nothing is left.  All other changes stay.  A load
    that is not in ``loads``, or is the only one, changes nothing.
    """
    if bad not in loads or len(loads) == 1:
        return changes
    keys, loaded_at = list(keys), F.col("loaded_at")
    following = min((load for load in loads if load > bad), default=None)
    if following is None:
        return changes.where(loaded_at != F.lit(bad))
    both = loaded_at.isin(bad, following)
    values = [c for c in changes.columns if c not in {*keys, "loaded_at"}]
    after = changes.where(both).groupBy(*keys).agg(F.max_by(F.struct(*values), "loaded_at").alias("_after"))
    earlier = changes.where(loaded_at < F.lit(bad)).groupBy(*keys).agg(F.max_by("row_hash", "loaded_at").alias("_before"))
    changed = after.join(earlier, keys, "left").where(~F.col("_after.row_hash").eqNullSafe(F.col("_before")))
    return changes.where(~both).unionByName(changed.select(*keys, "_after.*", F.lit(following).alias("loaded_at")))


def bad_load_rollback(spark: SparkSession, source_dir: str, load: int = 2) -> DataFrame:
    """Take the load with this number out of every table's history and keep what the others brought.

    The repaired histories are written below ``repaired`` in a new folder.  Rows that differ
    from a history built without the load go to a table below ``differences``, which is
    empty when both agree.
    """
    root = new_workspace(spark, "rollback")

    def repair(spec: S.EntitySpec) -> list[tuple]:
        history = all_loads(spark, source_dir, spec)
        loads = [version.loaded_at for version in history.versions]
        bad = loads[load - 1] if 1 < len(loads) >= load else None
        path = f"{root}/repaired/{spec.table}"
        without_load(history.read(), loads, bad, spec.keys).write.parquet(path)
        repaired = spark.read.schema(history.schema).parquet(path)

        rows = drop_null_keys(read_table(spark, source_dir, spec.table), spec.keys)
        others = rows if bad is None else rows.where(F.col(EXTRACTED_AT) != F.lit(bad))
        rebuilt = H.history_from_extracts(spec.cleaned(others), spec.keys, spec.history_cols)
        differences = history_differences(H.history_from_deltas(repaired, spec.keys, spec.history_cols), rebuilt)
        differences.write.parquet(f"{root}/differences/{spec.table}")
        counts = key_counts(repaired, spec.keys)
        return [(spec.table, *counts, key_counts(history.read(), spec.keys)[0] - counts[0])]

    return spark.createDataFrame(_each_table(repair), ROLLBACK_SCHEMA)


# ------------------------------------------------------------------ the same results as statements


def _for_all_tables(statement: str) -> str:
    """A statement over ``{table}`` and its key ``{key}``, for every table."""
    parts = []
    for table in SNAPSHOT_TABLES:
        keys = S.ENTITIES[table].keys
        parts.append(statement.format(table=table, key=", ".join(keys), full=" AND ".join(f"{k} IS NOT NULL" for k in keys)))
    return "\nUNION ALL\n".join(f"SELECT * FROM ({part})" for part in parts)


STORAGE_MAINTENANCE_SQL = _for_all_tables("""
WITH k AS (SELECT DISTINCT extracted_at AS t, ({key}) AS key FROM {table} WHERE {full}),
loads AS (SELECT t, lead(t) OVER (ORDER BY t) AS next_t FROM (SELECT DISTINCT extracted_at AS t FROM {table}))
SELECT '{table}' AS table_name, t AS version_at, next_t AS replaced_at,
       (SELECT count(DISTINCT key) FROM k WHERE k.t <= loads.t) AS keys,
       (SELECT count(*) FROM k WHERE k.t = loads.t) AS current_rows
FROM loads
WHERE next_t IS NULL OR next_t >= (SELECT max(t) FROM loads) + INTERVAL 14 DAY - INTERVAL 720 HOUR
""")

BAD_LOAD_ROLLBACK_SQL = _for_all_tables("""
WITH k AS (SELECT DISTINCT extracted_at AS t, ({key}) AS key FROM {table} WHERE {full}),
loads AS (SELECT t, row_number() OVER (ORDER BY t) AS n FROM (SELECT DISTINCT extracted_at AS t FROM {table})),
kept AS (SELECT t, lead(t) OVER (ORDER BY t) AS next_t FROM loads WHERE n <> 2)
SELECT '{table}' AS table_name,
       (SELECT count(DISTINCT key) FROM k JOIN kept USING (t)) AS keys,
       (SELECT count(*) FROM k WHERE t = (SELECT max(t) FROM kept)) AS current_rows,
       (SELECT count(*) FROM k JOIN kept USING (t)
        WHERE next_t IS NOT NULL AND (next_t, key) NOT IN (SELECT (t, key) FROM k)) AS deletions,
       (SELECT count(DISTINCT key) FROM k) - (SELECT count(DISTINCT key) FROM k JOIN kept USING (t)) AS dropped_keys
""")
