"""End-to-end education pipeline, from downloaded archives to published school and area documents."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tractwise.operators.geocoding import Geocoder, GeocodingBatchConfig
from tractwise.operators.lineage import staged
from tractwise.operators.relational import last_per_key, union_all
from tractwise.plans.area_documents import AreaDocuments
from tractwise.plans.education.areas import (
    AreaInputs,
    get_outlines_with_attributes,
    build_area_inputs,
)
from tractwise.plans.education.publishing import build_education_overview, publish_level
from tractwise.plans.geography.layers import repair_and_simplify
from tractwise.plans.ingest.boundaries import (
    to_boundaries_schema,
    ingest_boundaries,
    get_layer_table_name,
)
from tractwise.plans.ingest.indicator_sheets import (
    to_indicator_sheets_schema,
    ingest_workbooks,
)
from tractwise.plans.ingest.outputs import POSITION_COLUMNS
from tractwise.plans.ingest.school_census import (
    REGIONAL_SCHOOLS_TABLE,
    ingest_school_census,
)
from tractwise.plans.schools import indicators, locations
from tractwise.plans.schools.documents import SCHOOL_DOCUMENTS_TABLE, build_documents
from tractwise.plans.schools.publishing import upsert_documents
from tractwise.report import validate_choices
from tractwise.session import run_together
from tractwise.sources.landing import RECORD_SORT_KEY
from tractwise.sources.tables import Tables, create_empty_table
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import MUNICIPALITY, NEIGHBOURHOOD, NORTHEAST, TRACT, Region

AREA_STAGES = {
    "neighbourhoods": NEIGHBOURHOOD,
    "municipalities": MUNICIPALITY,
    "tracts": TRACT,
}
STAGES = ("school_census", "indicators", "geocoding", "boundaries", *AREA_STAGES)


def education_full_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    stages: Sequence[str] = STAGES,
    region: Region = NORTHEAST,
    geocoder: Geocoder | None = None,
    pace: GeocodingBatchConfig = GeocodingBatchConfig(),
    unpacked_census: str | None = None,
) -> DataFrame:
    """Run the education pipeline from raw archives and return an overview of the area documents.

    Stages exchange data only through the warehouse, so each can run independently and an
    interrupted run can be restarted. Without a geocoder, schools with no coordinates stay pending.
    """
    validate_choices("stage", stages, STAGES)
    warehouse = warehouse or Warehouse.scratch(spark)
    levels = [level for name, level in AREA_STAGES.items() if name in stages]
    run = EducationRun(
        Tables(spark, data_dir), warehouse, region, levels, unpacked_census
    )
    steps_by_stage = {
        "school_census": [run.school_census],
        "indicators": [run.indicators],
        "geocoding": [partial(run.locate_schools, geocoder, pace), run.load_schools],
        "boundaries": [run.boundaries],
        **{name: [partial(run.areas, level)] for name, level in AREA_STAGES.items()},
    }
    for name in filter(stages.__contains__, STAGES):
        with warehouse.report.stage(name):
            for step in steps_by_stage[name]:
                step()
    return build_education_overview(run.documents)


@dataclass
class EducationRun:
    """The steps of the education pipeline, which exchange data through the warehouse.

    Tables with one row per school are bucketed by school id, so they join without a shuffle.
    """

    tables: Tables
    warehouse: Warehouse
    region: Region
    levels: list[str]
    unpacked_census: str | None = None
    map_areas: DataFrame | None = field(default=None, init=False)

    @cached_property
    def documents(self) -> AreaDocuments:
        """The area documents that the steps upsert into."""
        return AreaDocuments(self.tables, self.warehouse)

    def school_census(self) -> None:
        """Write the regional school tables."""
        source = self.unpacked_census or self.tables.read("landed_files")
        ingest_school_census(source, self.warehouse, self.region)

    def indicators(self) -> None:
        """Ingest the indicator sheets and write the per-school records and results."""
        rows = ingest_workbooks(
            self.tables.read("landed_files"), self.warehouse, self.region
        )
        sheets = to_indicator_sheets_schema(rows)
        results = indicators.school_results(sheets)
        write_records = partial(indicators.write_indicator_records, in_buckets=True)
        write_tasks = [
            partial(write_records, sheets, self.warehouse, self.region),
            partial(
                self.warehouse.write_in_buckets,
                indicators.SCHOOL_RESULTS_TABLE,
                results,
            ),
        ]
        run_together(self.warehouse.spark, write_tasks)

    def locate_schools(
        self, geocoder: Geocoder | None, pace: GeocodingBatchConfig
    ) -> None:
        """Write the eligible schools with coordinates, geocoding missing ones if given a geocoder."""
        records = self.warehouse.read(REGIONAL_SCHOOLS_TABLE)
        census = last_per_key(records, ["co_entidade"], RECORD_SORT_KEY).drop(
            *POSITION_COLUMNS
        )
        get_geocoded_schools = partial(
            locations.geocoded_schools, self.tables, self.warehouse, census, self.region
        )
        if geocoder is not None:
            locations.fetch_pending_geocodes(
                get_geocoded_schools(), self.tables, self.warehouse, geocoder, pace
            )
        locations.write_geocoded_schools(
            get_geocoded_schools(), self.warehouse, in_buckets=True
        )

    def load_schools(self) -> None:
        """Write and publish the school documents."""
        schools = self.warehouse.read(locations.GEOCODED_SCHOOLS_TABLE)
        documents = build_documents(schools, self._records())
        stored = self.warehouse.write(SCHOOL_DOCUMENTS_TABLE, documents)
        upsert_documents(stored, self.tables, self.warehouse)

    def boundaries(self) -> None:
        """Ingest the boundary layers that are not complete yet."""
        ingest_boundaries(self.tables.read("landed_files"), self.warehouse)

    def draw_areas(self) -> None:
        """Repair and simplify the outlines before the area stages, so other stages can reuse them."""
        outlines = get_outlines_with_attributes(self._layers(), self.levels)
        self.map_areas = staged(repair_and_simplify(outlines, self.levels))

    def areas(self, level: str) -> None:
        """Write and publish the metrics of one level."""
        publish_level(level, self._area_inputs, self.warehouse, self.documents)

    @cached_property
    def _area_inputs(self) -> AreaInputs:
        """Inputs for all levels in this run, built by the first area stage and then cached."""
        results = self._from_sheets(
            indicators.SCHOOL_RESULTS_TABLE, indicators.school_results
        )
        return build_area_inputs(
            self.warehouse.read(locations.GEOCODED_SCHOOLS_TABLE),
            [
                self._records(),
                results.selectExpr("co_entidade AS id_escola", "inse_valor"),
            ],
            self._layers(),
            self.levels,
            self.warehouse.report,
            is_stored=True,
            map_areas=self.map_areas,
        )

    def _layers(self) -> DataFrame:
        layers = (
            self.warehouse.read(get_layer_table_name(level)) for level in self.levels
        )
        return to_boundaries_schema(union_all(layers))

    def _records(self) -> DataFrame:
        return self._from_sheets(
            indicators.INDICATOR_RECORDS_TABLE, indicators.indicator_records
        )

    def _from_sheets(
        self, table_name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read an output of the optional indicators stage, or an empty table if it has not run."""
        if self.warehouse.has(table_name):
            return self.warehouse.read(table_name)
        self.warehouse.report.warn(table_name, "not written yet; going on without it")
        return transform(create_empty_table(self.warehouse.spark, "indicator_sheets"))
