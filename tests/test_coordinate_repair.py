"""Tests for school coordinate repair with hand-computed expected results."""

import pyarrow.parquet as pq

from tests.geometry import box, shape
from tests.support import InputFolder, collect_by_key
from tractwise.plans.schools.repair import (
    CLEANED_COORDINATES_TABLE,
    UNRESOLVED_SCHOOLS_TABLE,
    school_coordinate_repair,
)

PUBLIC_SCHOOL_FIELDS = {
    "sg_uf": "PB",
    "tp_dependencia": "3",
    "tp_situacao_funcionamento": "1",
}


def at(longitude: float, latitude: float, **extra_fields: str) -> dict:
    return {"longitude": longitude, "latitude": latitude, **extra_fields}


def test_tries_sources_in_priority_order_with_geocoder_last(
    spark, inputs, warehouse, tmp_path
):
    streets = {"1": "A", "2": "B", "3": "C", "4": "D", "5": "D", "6": "E"}
    schools = [
        {**PUBLIC_SCHOOL_FIELDS, "co_entidade": key, "ds_endereco": name}
        for key, name in streets.items()
    ]
    inputs.add(
        "school_census",
        [*schools, {**PUBLIC_SCHOOL_FIELDS, "co_entidade": "7", "sg_uf": "PE"}],
    )
    tract = {
        "nivel": "setor",
        "cd_area": "1",
        "uf": "PB",
        "geometria": shape([box(0, 0, 9, 9)]),
    }
    inputs.add("boundaries", [tract])
    known_coords = {
        "1": (9, 9),
        "2": (-999, -999),
        "3": (50, 5),
        "6": (50, 50),
        "7": (50, 50),
    }
    inputs.add(
        "known_coordinates",
        [at(*xy, co_entidade=key) for key, xy in known_coords.items()],
    )
    cached_coords = {"A": (1, 1), "B": (2, 2), "C": (30, 3), "D": (None, None)}
    cache_rows = [
        at(*xy, endereco_completo=f"{street}, , , , PB, ")
        for street, xy in cached_coords.items()
    ]
    inputs.add("geocode_cache", cache_rows)
    directory_coords = [
        ("2", (7, 7)),
        ("3", (-1, 1)),
        ("3", (3, 4)),
        ("3", (3, 3)),
        ("3", (4, 1)),
    ]
    inputs.add(
        "directories",
        [at(*xy, tipo="escola", codigo=key) for key, xy in directory_coords],
    )
    call_log = tmp_path / "calls"

    def geocoder(address: str) -> tuple[float, float]:
        with call_log.open("a") as log_file:
            log_file.write(address[0])
        return {"D": (5.0, 4.0)}[address[0]]

    first_run = sorted(
        school_coordinate_repair(spark, inputs.path, warehouse, geocoder).collect()
    )
    assert first_run == [
        ("1", "PB", "kept", None, 9, 9),
        ("2", "PB", "cache", "placeholder", 2, 2),
        ("3", "PB", "directory", "outside_state", 3, 3),
        ("4", "PB", "geocoder", "no_point", 4, 5),
        ("5", "PB", "geocoder", "no_point", 4, 5),
        ("6", "PB", "unresolved", "outside_state", None, None),
        ("7", "PE", "kept", None, 50, 50),
    ]
    assert sorted(call_log.read_text()) == ["D", "E"]
    assert warehouse.report.figures["coordinate_repair/PB"]["geocoder"] == 2
    assert (
        collect_by_key(warehouse.read(UNRESOLVED_SCHOOLS_TABLE), "co_entidade")["6"][
            "longitude"
        ]
        == 50
    )

    rerun_inputs = InputFolder(tmp_path / "again")
    rerun_inputs.copy(inputs.folder, "school_census", "boundaries")
    rerun_inputs.add_table(
        "known_coordinates", pq.read_table(warehouse.path(CLEANED_COORDINATES_TABLE))
    )
    second_run = sorted(
        school_coordinate_repair(spark, rerun_inputs.path, geocoder=geocoder).collect()
    )
    assert [row[4:] for row in second_run] == [row[4:] for row in first_run]
