"""Job outputs with atomic commits, where reruns never duplicate or delete data.

An output is a directory of numbered commits. Each is written to a staging directory that Spark
readers ignore and published with a single rename, so an interrupted job exposes no partial output.
A table's latest commit has a manifest of its active file groups; unreferenced files are left to the
storage retention policy. Each output supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timezone
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, desc, lit
from pyspark.sql.types import StructType

from riskloom.errors import SourceNotFoundError
from riskloom.sources.files import Location
from riskloom.staging import (
    Counted,
    broadcast_if_small,
    compute_id_ranges,
    in_ranges,
    semi_join,
    checkpoint_and_count,
)

TOMBSTONE_COLUMN = "withdrawn"

_COMMIT, _PART = "_commit", "part"
_MANIFEST = "_manifest.json"


class _Output:
    def __init__(self, folder: Location):
        self.folder = folder
        self._published: int | None = None

    def commits(self) -> list[int]:
        """Return the published commit IDs in ascending order."""
        name_parts = (name.partition("=") for name in self.folder.children())
        return sorted(
            int(commit) for prefix, _, commit in name_parts if prefix == "commit"
        )

    def newest(self) -> int | None:
        """Return the latest commit ID. The writer caches it to avoid a directory listing."""
        if (
            self._published is not None
            and not self._commit_folder(self._published + 1).exists()
        ):
            return self._published
        name = self.folder.last_child("commit=*")
        return name and int(name.partition("=")[2])

    def exists(self) -> bool:
        return self.newest() is not None

    def _commit_folder(self, commit: int | None) -> Location:
        if commit is None:
            raise SourceNotFoundError(f"Nothing has been written to {self.folder.path}")
        return self.folder / f"commit={commit:010d}"

    def _publish(
        self, write_fn: Callable[[Location, int], None], commit: int | None = None
    ) -> None:
        """Publish the given commit unless it already exists. Defaults to the next commit ID."""
        if commit is None:
            commit = (self.newest() or 0) + 1
        elif self._commit_folder(commit).exists():
            return
        staging_dir = self.folder / f"_staging-{uuid.uuid4().hex}"
        write_fn(staging_dir, commit)
        staging_dir.rename_to(self._commit_folder(commit))
        self._published = commit


class Document(_Output):
    """A JSON document of bounded size, such as a report or a model."""

    _FILE = "document.json"

    def write(self, content: dict[str, Any]) -> None:
        text = json.dumps(content, default=lambda timestamp: timestamp.isoformat())
        self._publish(
            lambda staging_dir, _: (staging_dir / self._FILE).write_text(text)
        )

    def read(self) -> dict[str, Any]:
        return json.loads((self._commit_folder(self.newest()) / self._FILE).read_text())


class Report(Document):
    """A timestamped document in the ``reports`` directory of a job's output."""

    def __init__(self, output: Location, name: str):
        super().__init__(output / f"reports/{name}")

    def write(self, content: dict[str, Any]) -> None:
        super().write({"generated_at": datetime.now(timezone.utc), **content})


class _FileGroup(NamedTuple):
    """A directory of data files within a commit, with its size in bytes and min/max ID statistics."""

    commit: int
    path: str
    part: int | None
    size: int
    bounds: dict[str, list[int]]


class Table(_Output):
    """A Parquet or JSON Lines table. Tables with ``partition_by`` columns can only be overwritten.

    Passing ``commit`` makes a write idempotent; streams number their commits by micro-batch. The
    manifest stores min/max statistics for the ``ids`` columns. Once ``compact_after`` file groups
    accumulate, the next write compacts them, skipping older groups that are larger than all newer
    ones combined. A row is therefore rewritten only when its file group would roughly double in size.
    """

    def __init__(
        self,
        folder: Location,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        ids: Sequence[str] = (),
        compact_after: int = 32,
    ):
        super().__init__(folder)
        self._format = file_format
        self._partition_by = list(partition_by)
        self._ids = ids
        self._compact_after = compact_after
        self._key: list[str] = []

    def replace(self, df: DataFrame, commit: int | None = None) -> None:
        """Overwrite the table with the given rows."""
        self._write(df, commit, supersedes=True)

    def seed(self, df: DataFrame) -> None:
        """Initialize the table with the given rows if it does not exist."""
        if not self.exists():
            self.replace(df, commit=0)

    def append(self, df: DataFrame, commit: int | None = None) -> None:
        """Append rows to the table."""
        self._write(df, commit, supersedes=False)

    def unseen(self, incoming: Counted, key: str) -> DataFrame:
        """Return the incoming rows whose ID is not yet in the table."""
        existing_ids = Counted(self.with_ids(incoming, key).select(key), incoming.size)
        return incoming.rows.join(
            broadcast_if_small(existing_ids), key, "left_anti"
        ).select(*incoming.rows.columns)

    def append_unseen(self, df: DataFrame, key: str) -> None:
        """Append only rows whose unique ID is new, making reruns idempotent."""
        self.append(self.unseen(checkpoint_and_count(df), key) if self.exists() else df)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._scan(self._runs())

    def read_commit(self, commit: int) -> DataFrame:
        """Read the rows added by the given commit."""
        return self._scan([_FileGroup(commit, "", None, 0, {})]).drop(_COMMIT)

    def read_before(self, commit: int) -> DataFrame:
        """Read the snapshot preceding the given commit."""
        previous_commit = self._manifest(commit)["previous"]
        return self._scan(
            [] if previous_commit is None else self._runs(previous_commit)
        )

    def commits_after(self, commit: int | None) -> list[int]:
        """Return later commit IDs (all if ``commit`` is None) in ascending order, using the manifest chain."""
        commit_ids = [self.newest()]
        while commit_ids[-1] not in (commit, None):
            commit_ids.append(self._manifest(commit_ids[-1])["previous"])
        return commit_ids[-2::-1]

    def with_ids(self, lookup_keys: Counted, key: str) -> DataFrame:
        """Read rows with the given IDs, skipping file groups and row groups outside their ranges."""
        file_groups = [group for group in self._runs() if group.bounds.get(key) != []]
        ranges = compute_id_ranges(lookup_keys, key) if file_groups else []

        def overlaps_ranges(group: _FileGroup) -> bool:
            min_id, max_id = group.bounds.get(key, (-(2**63), 2**63))
            return any(min_id <= end and start <= max_id for start, end in ranges)

        return semi_join(
            self._scan(filter(overlaps_ranges, file_groups)).filter(
                in_ranges(key, ranges)
            ),
            lookup_keys,
            key,
        )

    def greatest(self, key: str) -> int:
        """Return the maximum of an ``ids`` column, floored at 0, using only manifest statistics."""
        return max(
            [0, *(bound for group in self._runs() for bound in group.bounds[key])]
        )

    def _write(self, df: DataFrame, commit: int | None, supersedes: bool) -> None:
        def write_commit(staging_dir: Location, commit_id: int) -> None:
            previous_commit = self.newest()
            file_groups = (
                []
                if supersedes or previous_commit is None
                else self._runs(previous_commit)
            )
            if groups_to_compact := self._piled_up(file_groups):
                compacted_groups = self._save(
                    self._latest(self._scan(groups_to_compact)),
                    staging_dir,
                    commit_id,
                    "_merged",
                )
                file_groups = [
                    group for group in file_groups if group not in groups_to_compact
                ] + compacted_groups
            output_df = df.withColumn(_COMMIT, lit(commit_id)) if self._key else df
            file_groups += self._save(output_df, staging_dir, commit_id, "")
            manifest = {
                "previous": previous_commit,
                "key": self._key,
                "schema": output_df.schema.jsonValue(),
                "runs": file_groups,
            }
            (staging_dir / _MANIFEST).write_text(json.dumps(manifest))

        self._publish(write_commit, commit)

    def _save(
        self, df: DataFrame, staging_dir: Location, commit: int, path: str
    ) -> list[_FileGroup]:
        observation = Observation()
        if self._ids:
            min_max_exprs = (
                array_compact(array(F.min(name), F.max(name))).alias(name)
                for name in self._ids
            )
            df = df.observe(observation, *min_max_exprs)
        if path:
            df = df.hint("rebalance")
        partitions = self._save_parts(df, staging_dir / path)
        id_bounds = (
            {name: list(bounds) for name, bounds in observation.get.items()}
            if self._ids
            else {}
        )
        return [
            _FileGroup(
                commit,
                f"{path}/{name}",
                part,
                (staging_dir / path / name).size(),
                id_bounds,
            )
            for part, name in partitions
        ]

    def _save_parts(
        self, df: DataFrame, folder: Location
    ) -> list[tuple[int | None, str]]:
        df.write.save(folder.path, self._format, "append", self._partition_by)
        return [(None, "")]

    def _piled_up(self, file_groups: list[_FileGroup]) -> list[_FileGroup]:
        groups_to_compact = []
        for part in {group.part for group in file_groups}:
            candidates = [group for group in file_groups if group.part == part]
            if len(candidates) >= self._compact_after:
                while len(candidates) > 2 and candidates[0].size > sum(
                    group.size for group in candidates[1:]
                ):
                    del candidates[0]
                groups_to_compact += candidates
        return groups_to_compact

    def _latest(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row from the latest commit. No-op for tables without a key."""
        row_number = F.row_number().over(
            Window.partitionBy(*self._key).orderBy(desc(_COMMIT))
        )
        return (
            df.withColumn("_age", row_number).filter("_age = 1").drop("_age")
            if self._key
            else df
        )

    def _manifest(self, commit: int | None = None) -> dict[str, Any]:
        return json.loads(
            (
                self._commit_folder(self.newest() if commit is None else commit)
                / _MANIFEST
            ).read_text()
        )

    def _runs(self, commit: int | None = None) -> list[_FileGroup]:
        return [_FileGroup(*entry) for entry in self._manifest(commit)["runs"]]

    def _scan(self, file_groups: Iterable[_FileGroup]) -> DataFrame:
        schema = StructType.fromJson(self._manifest()["schema"])
        paths = [
            (self._commit_folder(group.commit) / group.path).path
            for group in file_groups
        ]
        return self.folder.spark.read.load(
            paths, self._format, schema, recursiveFileLookup=not self._partition_by
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where the latest commit takes precedence.

    An upsert writes only changed rows; a row whose `TOMBSTONE_COLUMN` is true deletes its key.
    ``part`` is an integer partition expression derived from the key. Partitions are compacted
    independently, so inactive ones are not rewritten, and lookups read only matching partitions.
    """

    def __init__(
        self,
        folder: Location,
        key: Sequence[str],
        part: Column | None = None,
        **options: Any,
    ):
        super().__init__(folder, **options)
        self._key = list(key)
        self._part = lit(0) if part is None else part

    def upsert(self, df: DataFrame, commit: int | None = None) -> None:
        """Insert, update or delete rows. The input must have at most one row per key."""
        self.append(df, commit)

    def read(self) -> DataFrame:
        return self._current(file_groups := self._runs(), self._scan(file_groups))

    def lookup(
        self, lookup_keys: Counted, *key_columns: str, within: Column | None = None
    ) -> DataFrame:
        """Return the current rows that match ``lookup_keys`` on ``key_columns``.

        ``key_columns`` must belong to the table key and include all columns that determine the partition.
        ``within`` filters the scan. If it matches a row, it must also match all later versions of that row.
        """
        file_groups = self._runs()
        if len({group.part for group in file_groups}) > 1:
            partitions = {
                part
                for (part,) in lookup_keys.rows.select(self._part).distinct().collect()
            }
            file_groups = [group for group in file_groups if group.part in partitions]
        df = (
            self._scan(file_groups)
            if within is None
            else self._scan(file_groups).filter(within)
        )
        return self._current(file_groups, semi_join(df, lookup_keys, *key_columns))

    def _current(self, file_groups: list[_FileGroup], df: DataFrame) -> DataFrame:
        if len(file_groups) > len({group.part for group in file_groups}):
            df = self._latest(df)
        return (
            df.filter(~col(TOMBSTONE_COLUMN)) if TOMBSTONE_COLUMN in df.columns else df
        ).drop(_COMMIT, TOMBSTONE_COLUMN)

    def _save_parts(
        self, df: DataFrame, folder: Location
    ) -> list[tuple[int | None, str]]:
        df.withColumn(_PART, self._part).write.parquet(folder.path, "append", _PART)
        partition_values = {
            name: name.partition("=")[2]
            for name in folder.children()
            if name.startswith(f"{_PART}=")
        }
        return [
            (int(value) if value[-1].isdigit() else None, name)
            for name, value in partition_values.items()
        ]


def read_committed(folder: Location) -> DataFrame:
    """Read the current snapshot of a committed Parquet table, keyed or not."""
    key = Table(folder)._manifest()["key"]
    return (KeyedTable(folder, key) if key else Table(folder)).read()
