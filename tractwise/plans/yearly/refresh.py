"""Incrementally update a municipality-by-year summary with late-arriving and corrected rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.sql import Sql, all_not_null, all_of, is_in
from tractwise.operators.lineage import checkpoint, checkpoint_with_metrics
from tractwise.operators.relational import (
    aggregate,
    last_per_key,
    skew_safe_join,
    disable_broadcast,
    project,
)
from tractwise.plans.yearly.records import (
    MUNICIPALITY_YEAR_KEY,
    SCHOOL_YEAR_KEY,
    measure,
)
from tractwise.session import run_together
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse

HISTORY_TABLE = "silver/school_year_history"
SUMMARY_TABLE = "gold/municipal_years"

_AGE_GRADE_DISTORTION_COLUMN = "tdi_ef_anos_iniciais"
_METRIC_COLUMNS = ("schools", "late_schools", "mean_tdi")
_SCHEMAS = {
    HISTORY_TABLE: "row_no bigint, id_escola string, id_municipio string, tdi double,"
    " late boolean, ano int",
    SUMMARY_TABLE: "id_municipio string, schools bigint, late_schools bigint, mean_tdi double,"
    " revision bigint, ano int",
}


def flag_late_arrivals(yearly_df: DataFrame) -> DataFrame:
    """Flag a row as ``late`` if its school already had a row for the same or a later year.

    Rows with a null school or year are dropped.
    """
    valid_df = yearly_df.filter(all_not_null(SCHOOL_YEAR_KEY))
    first_arrivals_df = aggregate(valid_df, SCHOOL_YEAR_KEY, row_no="min(row_no)")
    # Each window partition contains one row per year, however many duplicates the school has.
    running_min_row_no = "min(row_no) OVER (PARTITION BY id_escola ORDER BY ano DESC)"
    on_time_flags_df = project(
        first_arrivals_df, "row_no", on_time=f"row_no = {running_min_row_no}"
    )
    return project(
        valid_df.join(disable_broadcast(on_time_flags_df), "row_no", "left"),
        *("row_no", *SCHOOL_YEAR_KEY, "id_municipio"),
        tdi=measure(_AGE_GRADE_DISTORTION_COLUMN),
        late="on_time IS NOT TRUE",
    )


class YearlySummary:
    """Maintains the summary table and its source row history, both partitioned by year.

    Batches must have the schema returned by ``flag_late_arrivals``. Updates are append-only: a
    recomputed municipality-year gets a higher ``revision``, so an interrupted run loses no data.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse

    def build(self, batch_df: DataFrame) -> None:
        """Build the history and summary tables from scratch using an initial batch."""
        write_partitioned = partial(self._warehouse.write, partition_by=["ano"])
        summary_df = project(
            _aggregate_by_municipality_year(last_per_key(batch_df, SCHOOL_YEAR_KEY)),
            "*",
            revision="0L",
        )
        run_together(
            self._warehouse.spark,
            [
                partial(write_partitioned, HISTORY_TABLE, _rebalance_by_year(batch_df)),
                partial(
                    write_partitioned, SUMMARY_TABLE, _rebalance_by_year(summary_df)
                ),
            ],
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Recompute the municipality-years affected by a batch, using only their schools' rows.

        The history retains superseded rows, so when a correction moves a school, its previous
        municipality can still be found, even if the batch is reapplied after an interrupted run.
        """
        year_filter = is_in("ano", batch_df.selectExpr("collect_set(ano)").first()[0])
        history_df = self._extend_history(batch_df, year_filter)
        batch_keys_df = batch_df.selectExpr(*SCHOOL_YEAR_KEY).distinct()
        versions_df = skew_safe_join(
            history_df, batch_keys_df, SCHOOL_YEAR_KEY, "left_semi"
        )
        affected_keys_df = (
            versions_df.selectExpr(*MUNICIPALITY_YEAR_KEY).dropna().distinct()
        )
        affected_keys_df, metrics = checkpoint_with_metrics(affected_keys_df)

        school_keys_df = skew_safe_join(
            history_df, affected_keys_df, MUNICIPALITY_YEAR_KEY, "left_semi"
        ).select(*SCHOOL_YEAR_KEY)
        latest_df = last_per_key(
            skew_safe_join(history_df, school_keys_df, SCHOOL_YEAR_KEY, "left_semi"),
            SCHOOL_YEAR_KEY,
        )
        aggregated_df = _aggregate_by_municipality_year(
            skew_safe_join(
                latest_df, affected_keys_df, MUNICIPALITY_YEAR_KEY, "left_semi"
            )
        )
        # A municipality-year with no schools left gets a tombstone row that supersedes the old one.
        recomputed_df = affected_keys_df.join(
            aggregated_df, list(MUNICIPALITY_YEAR_KEY), "left"
        )
        stored_df = self._current(year_filter).withColumnsRenamed(
            {n: f"old_{n}" for n in _METRIC_COLUMNS}
        )
        is_unchanged = all_of(f"{name} <=> old_{name}" for name in _METRIC_COLUMNS)
        changed_df = project(
            recomputed_df.join(stored_df, list(MUNICIPALITY_YEAR_KEY), "left").filter(
                f"NOT {is_unchanged}"
            ),
            *recomputed_df.columns,
            revision="coalesce(revision, 0) + 1",
        )
        _rebalance_by_year(changed_df).write.parquet(
            self._warehouse.path(SUMMARY_TABLE), "append", ["ano"]
        )
        self._warehouse.report.record(SUMMARY_TABLE, recomputed=metrics["rows"])

    def read(self) -> DataFrame:
        """Return the latest revision of each municipality-year, excluding tombstones."""
        return (
            self._current()
            .filter("schools > 0")
            .select(*MUNICIPALITY_YEAR_KEY, *_METRIC_COLUMNS)
        )

    def _current(self, year_filter: Sql = "true") -> DataFrame:
        return last_per_key(
            self._read(SUMMARY_TABLE).filter(year_filter),
            MUNICIPALITY_YEAR_KEY,
            "revision",
        )

    def _extend_history(self, batch_df: DataFrame, year_filter: Sql) -> DataFrame:
        """Append the batch's new rows to the history and return the history for its years."""
        existing_keys_df = (
            self._read(HISTORY_TABLE).filter(year_filter).selectExpr("row_no")
        )
        new_rows_df = batch_df.join(
            disable_broadcast(existing_keys_df), "row_no", "left_anti"
        )
        _rebalance_by_year(new_rows_df).write.parquet(
            self._warehouse.path(HISTORY_TABLE), "append", ["ano"]
        )
        return self._read(HISTORY_TABLE).filter(year_filter)

    def _read(self, table_name: str) -> DataFrame:
        return self._warehouse.spark.read.schema(_SCHEMAS[table_name]).parquet(
            self._warehouse.path(table_name)
        )


def _aggregate_by_municipality_year(school_years_df: DataFrame) -> DataFrame:
    return aggregate(
        school_years_df.filter("id_municipio IS NOT NULL"),
        MUNICIPALITY_YEAR_KEY,
        schools="count(*)",
        late_schools="count_if(late)",
        mean_tdi="avg(tdi)",
    )


def _rebalance_by_year(df: DataFrame) -> DataFrame:
    """Rebalance by year to avoid small files while still splitting large years across tasks."""
    return df.hint("rebalance", "ano")


def run_incremental_year_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the summary from on-time rows, then incrementally apply the late-arriving rows."""
    summary = YearlySummary(warehouse or Warehouse.scratch(spark))
    flagged_df = checkpoint(
        flag_late_arrivals(Tables(spark, data_dir).read("yearly_indicators"))
    )
    summary.build(flagged_df.filter("NOT late"))
    summary.apply(flagged_df.filter("late"))
    return summary.read()
