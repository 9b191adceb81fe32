"""Test the star schema against hand-computed results for a small school history."""

import pytest

from tests.support import records
from tractwise.plans.yearly.records import PASS_RATE_COLUMN
from tractwise.plans.yearly.star_schema import (
    DIMENSIONS,
    FACT_TABLE,
    ReferentialIntegrityError,
    validate_referential_integrity,
    build_education_star_schema,
)


def test_scd2_versions_stable_keys_and_referential_integrity(spark, inputs, warehouse):
    history = [
        ("a", 2010, "2507507", " Estadual", 90.0),
        ("a", 2013, "2507507", "estadual", 10.0),
        ("a", 2013, "2507507", "ESTADUAL", 70.0),
        ("a", 2015, "2507507", None, float("nan")),
        ("a", 2016, "2507507", "estadual", 50.0),
        ("b", 2010, None, None, None),
        ("b", 2011, None, None, None),
        ("b", None, "1", None, 1.0),
        (None, 2012, "1", None, 1.0),
    ]
    columns = ("id_escola", "ano", "id_municipio", "rede", PASS_RATE_COLUMN)
    inputs.add(
        "yearly_indicators",
        [{**dict(zip(columns, row)), "atu_ei": 0.0} for row in history],
    )
    municipality = {"tipo": "municipio", "codigo": "2507507"}
    inputs.add(
        "directories",
        [{**municipality, "nome": name} for name in ("Beta", None, "Alfa")],
    )
    result_df = build_education_star_schema(spark, inputs.path, warehouse).drop(
        "localizacao", "icg"
    )
    assert sorted(result_df.collect()) == [
        ("a", 2010, 2014, "2507507", "Alfa", "estadual", 2, 2, 80.0),
        ("a", 2015, 2015, "2507507", "Alfa", None, 1, 0, None),
        ("a", 2016, None, "2507507", "Alfa", "estadual", 1, 1, 50.0),
        ("b", 2010, None, None, None, None, 2, 0, None),
    ]

    def snapshot_tables() -> list[list[str]]:
        tables = [FACT_TABLE, *(table for table, _ in DIMENSIONS.values())]
        return [sorted(map(repr, records(warehouse.read(table)))) for table in tables]

    snapshot = snapshot_tables()
    assert (
        list(map(len, snapshot)) == [6, 5, 2, 4] and "'sg_uf': 'PB'" in snapshot[2][0]
    )
    build_education_star_schema(spark, inputs.path, warehouse)
    assert snapshot_tables() == snapshot

    place_dim_df = spark.createDataFrame(
        warehouse.read(DIMENSIONS["place_key"][0]).toArrow()
    )
    warehouse.write(
        DIMENSIONS["place_key"][0], place_dim_df.filter("id_municipio IS NOT NULL")
    )
    with pytest.raises(ReferentialIntegrityError, match="'place_key': 2"):
        validate_referential_integrity(warehouse)
