"""Test that the initial load prepares each map outline once and shares it across publishers."""

from tests.support import assert_same_rows, collect_by_key, records
from tractwise.plans.first_load import initial_load
from tractwise.plans.geography import layers
from tractwise.plans.ingest.boundaries import to_boundaries_schema, get_layer_table_name
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import AREA_KEY, LEVELS, TRACT


def test_initial_load_repairs_each_outline_once(
    spark, sample_data, inputs, warehouse, tmp_path, monkeypatch
):
    original_repair = layers.repaired
    repaired_keys = []

    def spy_repair(areas, tolerance):
        repaired_keys.extend(areas.select(*AREA_KEY).collect())
        return original_repair(areas, tolerance)

    inputs.copy(sample_data / "sf0.001", "landed_files")
    with monkeypatch.context() as patch:
        patch.setattr(layers, "repaired", spy_repair)
        initial_load(spark, inputs.path, warehouse)
    layer_dfs = (
        warehouse.read(get_layer_table_name(level)).select(*AREA_KEY).dropna()
        for level in LEVELS
    )
    assert sorted(repaired_keys) == sorted(
        {key for layer_df in layer_dfs for key in layer_df.collect()}
    )

    tracts_df = to_boundaries_schema(warehouse.read(get_layer_table_name(TRACT)))
    standalone_df = layers.write_map_outlines(
        tracts_df, TRACT, Warehouse(spark, str(tmp_path / "alone"))
    )
    shared_df = warehouse.read(f"gold/outlines/{TRACT}")
    assert shared_df.columns == standalone_df.columns and collect_by_key(
        standalone_df, "cd_area"
    )
    assert_same_rows(records(shared_df), records(standalone_df))
