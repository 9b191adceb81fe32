"""A document table that stays readable while loads rewrite only its changed partitions.

Each partition holds the documents of one state and is double-buffered across two Parquet
directories (slots). A load writes each changed partition to its inactive slot, then switches them
all atomically by adding a small commit file that lists every partition's active slot. If a load
fails before the commit, readers still see the previous documents. At most two copies of a
partition exist, however many loads have run.
"""

import json
from collections.abc import Collection
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tractwise.functions.sql import Sql, is_in, literal
from tractwise.operators.lineage import observed, staged
from tractwise.operators.merge import (
    MATCHED_ROWS_COLUMN,
    OUTCOME_COLUMN,
    OUTCOME_COUNTS,
)
from tractwise.operators.relational import project, union_all
from tractwise.sources import folders
from tractwise.territory import STATE_CODES, extract_state_code

UNKNOWN_STATE_PARTITION = "other"
PARTITIONS = (*STATE_CODES.values(), UNKNOWN_STATE_PARTITION)

_PART, _FOLDER = "part", "turn"
_COMMIT_PREFIX = "commit-"
# Legacy layout: earlier releases wrote a full snapshot per version to a directory with this prefix.
_FULL_VERSION_PREFIX = "version="


def get_state_partition(code: Sql) -> Sql:
    """Return the partition for an area code or school ID, both of which start with a state code."""
    state = extract_state_code(code)
    return f"IF({is_in(state, STATE_CODES.values())}, {state}, {literal(UNKNOWN_STATE_PARTITION)})"


@dataclass(frozen=True)
class PublishedTable:
    """A partitioned table with a commit log that tracks the active slot of each partition."""

    spark: SparkSession
    folder: str

    def read(self, partitions: Collection[str] = PARTITIONS) -> DataFrame | None:
        """Return the current documents in ``partitions``, or None before the initial load."""
        if commit := self._latest():
            return self._read(commit, partitions).drop(
                OUTCOME_COLUMN, MATCHED_ROWS_COLUMN
            )
        for version in reversed(
            folders.list_child_numbers(self.spark, self.folder, _FULL_VERSION_PREFIX)
        ):
            if folders.is_committed(
                self.spark, path := f"{self.folder}/{_FULL_VERSION_PREFIX}{version}"
            ):
                return self.spark.read.parquet(path).drop(
                    OUTCOME_COLUMN, MATCHED_ROWS_COLUMN
                )
        return None

    def reach(self, updates_df: DataFrame, partition_expr: Sql) -> Collection[str]:
        """Return the partitions that merging ``updates_df`` must read (all, on an initial load)."""
        if not self._versions():
            return PARTITIONS
        return {
            UNKNOWN_STATE_PARTITION,
            *updates_df.selectExpr(f"collect_set({partition_expr})").first()[0],
        }

    def replace(
        self,
        merged_df: DataFrame,
        partition_expr: Sql,
        partitions: Collection[str] = PARTITIONS,
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Commit the result of a merge into ``partitions``, rewriting only those that changed.

        Returns all documents, each with its ``outcome`` in this merge, and the merge metrics.
        """
        last_commit = self._latest() or {"version": 0, "parts": {}}
        manifest = last_commit["parts"]
        schema = merged_df.schema
        merged_df, observation = observed(
            project(merged_df, "*", **{_PART: partition_expr}),
            **OUTCOME_COUNTS,
            **{name: f"count_if({_PART} = {literal(name)})" for name in partitions},
            changed=f"collect_set(IF({OUTCOME_COLUMN} IN ('inserted', 'modified'), {_PART}, NULL))",
        )
        if manifest:
            merged_df = staged(merged_df)
        else:
            self._write(merged_df, {})
        stats = observation.get
        resized = {
            name
            for name in partitions
            if stats[name] != manifest.get(name, {}).get("rows", 0)
        }
        changed = sorted({*stats["changed"], *resized})
        if manifest and changed:
            self._write(merged_df.filter(is_in(_PART, changed)), manifest)
        new_entries = {
            name: {_FOLDER: _get_inactive_slot(manifest, name), "rows": stats[name]}
            for name in changed
        }
        commit = {
            "version": last_commit["version"] + 1,
            "parts": manifest | new_entries,
            "schema": schema.json(),
        }
        self._commit(commit)
        metrics = {name: stats[name] for name in OUTCOME_COUNTS} | {
            "version": commit["version"],
            "rows": sum(entry["rows"] for entry in commit["parts"].values()),
            "rewritten_parts": changed,
        }
        if not manifest:
            return self._read(commit, partitions), metrics
        untouched_df = self._read(commit, set(PARTITIONS) - set(partitions)).drop(
            OUTCOME_COLUMN, MATCHED_ROWS_COLUMN
        )
        unmatched_defaults = {OUTCOME_COLUMN: "'kept'", MATCHED_ROWS_COLUMN: "0L"}
        merge_columns = {
            name: default
            for name, default in unmatched_defaults.items()
            if name in schema.names
        }
        return (
            union_all(
                [merged_df.drop(_PART), project(untouched_df, "*", **merge_columns)]
            ),
            metrics,
        )

    def _versions(self) -> list[int]:
        return folders.list_child_numbers(
            self.spark, f"{self.folder}/_commits", _COMMIT_PREFIX
        )

    def _latest(self) -> dict | None:
        if not (versions := self._versions()):
            return None
        fs, path = folders.resolve_hadoop_path(
            self.spark, f"{self.folder}/_commits/{_COMMIT_PREFIX}{versions[-1]}"
        )
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _commit(self, commit: dict) -> None:
        """Write the commit to a temporary file and rename it, so it is only visible once complete."""
        commits_dir = f"{self.folder}/_commits"
        fs, temp_path = folders.resolve_hadoop_path(
            self.spark, f"{commits_dir}/draft-{uuid4().hex}"
        )
        _, commit_path = folders.resolve_hadoop_path(
            self.spark, f"{commits_dir}/{_COMMIT_PREFIX}{commit['version']}"
        )
        stream = fs.create(temp_path)
        try:
            stream.write(json.dumps(commit).encode())
        finally:
            stream.close()
        if fs.exists(commit_path) or not fs.rename(temp_path, commit_path):
            raise FileExistsError(f"Another load has changed {self.folder} meanwhile.")

    def _read(self, commit: dict, partitions: Collection[str]) -> DataFrame:
        paths = [
            f"{self.folder}/{_PART}={name}/{_FOLDER}={entry[_FOLDER]}"
            for name, entry in commit["parts"].items()
            if name in partitions and entry["rows"]
        ]
        schema = StructType.fromJson(json.loads(commit["schema"]))
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, documents_df: DataFrame, manifest: dict) -> None:
        slot_one_partitions = [
            name for name in manifest if _get_inactive_slot(manifest, name)
        ]
        writer = project(
            documents_df, "*", **{_FOLDER: f"int({is_in(_PART, slot_one_partitions)})"}
        ).write
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.folder, "overwrite", [_PART, _FOLDER])


def _get_inactive_slot(manifest: dict, partition: str) -> int:
    return 1 - manifest[partition][_FOLDER] if partition in manifest else 0
