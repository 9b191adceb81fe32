"""The published area documents, one table per level, shared by the education and census loads.

Each load updates one nested block of a document and a few root fields, preserving all other fields.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tractwise.functions.geo import is_valid_shape
from tractwise.functions.sql import Sql, is_in
from tractwise.operators.merge import (
    OUTCOME_COLUMN,
    FieldUpdateRules,
    relabel_matched_outcome,
    upsert_fields,
)
from tractwise.operators.relational import project, union_all
from tractwise.sources.published import PARTITIONS, get_state_partition
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import AREA_KEY, LEVELS


class AreaDocuments:
    """Reads and upserts a warehouse's area tables, seeded from the ``published_areas`` input."""

    def __init__(self, tables: Tables, warehouse: Warehouse) -> None:
        self._handed_over = tables.optional("published_areas")
        self._warehouse = warehouse
        self._loaded: dict[str, DataFrame] = {}

    def current(
        self, level: str, partitions: Collection[str] = PARTITIONS
    ) -> DataFrame:
        """Read the given partitions of a level, or its seed documents if it is not yet published."""
        published_df = self._warehouse.documents(level).read(partitions)
        return (
            self._handed_over.filter(f"nivel = '{level}'")
            if published_df is None
            else published_df
        )

    def upsert(
        self, level: str, updates_df: DataFrame, rules: FieldUpdateRules
    ) -> None:
        """Upsert one row per area into the affected state partitions and publish them."""
        partition_expr = get_state_partition("cd_area")
        affected_partitions = self._warehouse.documents(level).reach(
            updates_df, partition_expr
        )
        target_df = self.current(level, affected_partitions)
        merged_df = upsert_fields(
            target_df, updates_df, AREA_KEY, rules, unique_keys=True
        )
        self._loaded[level] = self._warehouse.publish(
            level, merged_df, partition_expr, affected_partitions
        )

    def everything(self) -> DataFrame:
        """Return all documents, each with the ``outcome`` of this instance's latest ``upsert``."""
        unchanged_dfs = [
            self.current(level) for level in LEVELS if level not in self._loaded
        ]
        unchanged_dfs.append(self._handed_over.filter(f"NOT {is_in('nivel', LEVELS)}"))
        labelled_dfs = (
            project(df, "*", **{OUTCOME_COLUMN: "'kept'"}) for df in unchanged_dfs
        )
        return union_all(
            [*(self._loaded[level] for level in sorted(self._loaded)), *labelled_dfs]
        )

    def overview(self, **extra_fields: Sql) -> DataFrame:
        """Return each document's upsert outcome, shared root fields and ``extra_fields``."""
        return project(
            self.everything(),
            *AREA_KEY,
            f"{relabel_matched_outcome('updated')} AS outcome",
            *("nome", "cd_municipio", "uf"),
            has_geometry=is_valid_shape("geometria"),
            **extra_fields,
        )
