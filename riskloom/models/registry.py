"""Model registry with one row per released version. The most recently promoted version is the champion."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from riskloom.errors import ModelUnavailableError, RiskloomError
from riskloom.models.artifact import RiskModel
from riskloom.sources.files import Location
from riskloom.sources.outputs import Table
from riskloom.sources.tables import (
    collect_as_dicts,
    locate_table,
    read_location,
    create_small_dataframe,
    table_path,
)

REGISTRY_TABLE = "model_versions"
REGISTRY_SCHEMA = """
    model_version string, model_name string, registered_at timestamp, promoted_at timestamp,
    intercept double,
    inputs array<struct<feature string, source_field string, category string, mean double,
                        scale double, weight double, square_weight double>>,
    nodes array<struct<tree_no int, node_no int, input_no int, threshold double, below int,
                       above int, leaf_value double>>,
    background array<array<double>>, link string, tags map<string, string>
"""


class Release(NamedTuple):
    """Registry metadata for a model version, excluding the model artifact."""

    model_version: str
    registered_at: datetime
    promoted_at: datetime | None
    tags: Mapping[str, str]


@dataclass(frozen=True)
class Registry:
    """Keeps version metadata (``releases``) in memory and loads models from ``rows`` on demand."""

    rows: DataFrame
    releases: tuple[Release, ...]

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, required: bool = True
    ) -> "Registry":
        """Load the registry from a data folder or store. If it is missing and not ``required``, return an empty one."""
        versions_df = _read_versions(spark, folder, required)
        metadata = collect_as_dicts(versions_df.select(*Release._fields))
        return cls(
            versions_df,
            tuple(
                Release(**{**row, "tags": dict(row["tags"] or ())}) for row in metadata
            ),
        )

    def save(self, output: Location) -> None:
        """Write all versions to the output folder in the layout `load` expects."""
        table = Table(Location(output.spark, table_path(output.path, REGISTRY_TABLE)))
        if table.folder.holds_data() and not table.exists():
            raise RiskloomError(
                f"{table.folder.path} is an input; choose another output folder"
            )
        table.replace(self.rows)

    def versions(self, condition: Column | None = None) -> list[RiskModel]:
        """Load all model versions, optionally filtered by ``condition``."""
        return list(
            map(
                RiskModel.from_dict,
                collect_as_dicts(
                    self.rows if condition is None else self.rows.filter(condition)
                ),
            )
        )

    def intact_versions(self, condition: Column | None = None) -> list[RiskModel]:
        return [model for model in self.versions(condition) if model.is_intact]

    def version(self, model_version: str) -> RiskModel:
        for model in self.versions(col("model_version") == model_version):
            return model
        raise ModelUnavailableError(f"The registry has no version {model_version}")

    def champion_version(self) -> str:
        promotions = [
            (release.promoted_at, release.model_version)
            for release in self.releases
            if release.promoted_at
        ]
        if not promotions:
            raise ModelUnavailableError("The registry has no champion")
        return max(promotions)[1]

    def champion(self) -> RiskModel:
        """Return the champion model. Raise if it is missing or invalid, with no fallback to another version."""
        return _find_champion(self.rows)

    def next_version(self) -> str:
        """Return the highest numeric version plus one, ignoring non-numeric versions."""
        numeric_versions = [
            int(release.model_version)
            for release in self.releases
            if release.model_version.isdecimal()
        ]
        return str(max(numeric_versions, default=0) + 1)

    def register(self, model: RiskModel, tags: Mapping[str, str]) -> "Registry":
        """Return a new registry with the model added as `next_version`, without promoting it."""
        now = _next_timestamp([release.registered_at for release in self.releases])
        new_release = Release(self.next_version(), now, None, dict(tags))
        model_df = create_small_dataframe(
            self.rows.sparkSession,
            [replace(model, **new_release._asdict()).to_dict()],
            REGISTRY_SCHEMA,
        )
        return Registry(self.rows.unionByName(model_df), (*self.releases, new_release))

    def promote(self, model_version: str) -> "Registry":
        """Return a new registry with the given version promoted to champion."""
        releases = {release.model_version: release for release in self.releases}
        if model_version not in releases:
            raise ModelUnavailableError(f"The registry has no version {model_version}")
        now = _next_timestamp([release.promoted_at for release in self.releases])
        releases[model_version] = releases[model_version]._replace(promoted_at=now)
        promoted_at = when(col("model_version") == model_version, lit(now)).otherwise(
            col("promoted_at")
        )
        return Registry(
            self.rows.withColumn("promoted_at", promoted_at), tuple(releases.values())
        )


def load_champion(spark: SparkSession, folder: str) -> RiskModel:
    """Load the champion from the folder's registry without collecting other versions."""
    return _find_champion(_read_versions(spark, folder, required=True))


def get_latest_model(versions: list[RiskModel]) -> RiskModel | None:
    """Return the most recently registered version, promoted or not, or None if the list is empty."""
    return max(versions, key=lambda v: (v.registered_at, v.model_version), default=None)


def _read_versions(spark: SparkSession, folder: str, required: bool) -> DataFrame:
    location = locate_table(spark, folder, REGISTRY_TABLE)
    if location.holds_data():
        return read_location(location, REGISTRY_SCHEMA)
    if required:
        raise ModelUnavailableError(f"There is no model registry at {location.path}")
    return create_small_dataframe(spark, [], REGISTRY_SCHEMA)


def _find_champion(versions_df: DataFrame) -> RiskModel:
    promoted_df = versions_df.filter(isnotnull("promoted_at")).orderBy(
        "promoted_at", "model_version", ascending=False
    )
    for champion in map(RiskModel.from_dict, collect_as_dicts(promoted_df.limit(1))):
        if errors := champion.defects():
            raise ModelUnavailableError(
                f"The champion cannot score: {'; '.join(errors)}"
            )
        return champion
    raise ModelUnavailableError("The registry has no champion")


def _next_timestamp(timestamps: list[datetime | None]) -> datetime:
    """Return the current time, advanced past all existing timestamps if needed to tolerate clock skew."""
    lower_bounds = [
        timestamp + timedelta(microseconds=1) for timestamp in timestamps if timestamp
    ]
    return max([datetime.now(timezone.utc), *lower_bounds])
