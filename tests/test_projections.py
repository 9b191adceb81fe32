"""Test inverse projections against the worked examples in Snyder's map projections manual."""

import pytest

from tests.support import make_df
from tractwise.functions.geo import COORDINATES_TYPE
from tractwise.operators.unprojection import unproject_coordinates
from tractwise.sources.archives import UnusableFileError
from tractwise.sources.projections import CRS_TYPE, parse_crs

CLARKE_1866 = "6378206.4,294.9786982"
WGS_84 = "6378137.0,298.257223563"


def system(
    projection: str, spheroid: str = CLARKE_1866, unit: float = 1.0, **parameters: float
) -> str:
    parameters_wkt = "".join(
        f'PARAMETER["{name}",{value}],' for name, value in parameters.items()
    )
    geographic_wkt = f'GEOGCS["G",DATUM["D",SPHEROID["S",{spheroid}]],UNIT["Degree",0.0174532925199433]]'
    return f'PROJCS["P",{geographic_wkt},PROJECTION["{projection}"],{parameters_wkt}UNIT["U",{unit}]]'


def unproject_vertices(spark, wkt: str, *vertices: tuple) -> list:
    row = parse_crs(wkt), [[list(vertices)]]
    shapes_df = make_df(
        spark, f"system {CRS_TYPE}, coordinates {COORDINATES_TYPE}", [row]
    )
    return unproject_coordinates(shapes_df).first().coordinates[0][0]


CONIC_PARAMETERS = {"Central_Meridian": -96, "Latitude_Of_Origin": 23}


@pytest.mark.parametrize(
    ("text", "projected", "degrees"),
    [
        (
            system(
                "Transverse_Mercator",
                Central_Meridian=-75,
                Scale_Factor=0.9996,
                False_Easting=5e5,
            ),
            (627_106.5, 4_484_124.4),
            (-73.5, 40.5),
        ),
        (
            system(
                "Transverse_Mercator",
                Central_Meridian=-33,
                Scale_Factor=0.9996,
                False_Northing=1e7,
            ),
            (-127_106.5, 1e7 - 4_484_124.4),
            (-34.5, -40.5),
        ),
        (
            system("Mercator", Central_Meridian=-180),
            (11_688_673.7, 4_139_145.6),
            (-75, 35),
        ),
        (
            system(
                "Albers",
                Standard_Parallel_1=29.5,
                Standard_Parallel_2=45.5,
                **CONIC_PARAMETERS,
            ),
            (1_885_472.7, 1_535_925.0),
            (-75, 35),
        ),
        (
            system(
                "Lambert_Conformal_Conic",
                Standard_Parallel_1=33,
                Standard_Parallel_2=45,
                **CONIC_PARAMETERS,
            ),
            (1_894_410.9, 1_564_649.5),
            (-75, 35),
        ),
        (
            system(
                "Polyconic", unit=1000.0, Central_Meridian=-96, Latitude_Of_Origin=30
            ),
            (1_776.7745, 1_319.6578),
            (-75, 40),
        ),
        (
            system("Mercator_Auxiliary_Sphere", WGS_84),
            (-10_018_754.17, 20_037_508.34),
            (-90, 85.051129),
        ),
    ],
)
def test_inverse_projection_matches_published_examples(spark, text, projected, degrees):
    assert tuple(unproject_vertices(spark, text, projected)[0]) == pytest.approx(
        degrees, abs=2e-6
    )


@pytest.mark.parametrize(
    "name", ["Plate_Carree", "Transverse_Mercator", "Polyconic", "Albers"]
)
def test_out_of_bounds_points_become_null(spark, name):
    wkt = system(name, Standard_Parallel_1=-12)
    *invalid_points, origin = unproject_vertices(
        spark, wkt, (0, 5e7), (1e12, 0), (float("nan"), 0), (0, 0)
    )
    assert invalid_points == [None] * 3 and origin == pytest.approx([0, 0], abs=1e-9)


def test_missing_standard_parallel_defaults_to_equator(spark):
    implicit_wkt = system("Albers", Standard_Parallel_1=-12)
    explicit_wkt = system("Albers", Standard_Parallel_1=-12, Standard_Parallel_2=0)
    assert unproject_vertices(spark, implicit_wkt, (9e5, -7e5)) == unproject_vertices(
        spark, explicit_wkt, (9e5, -7e5)
    )


def test_applies_prime_meridian_offset_to_longitudes(spark):
    paris_wkt = system("Plate_Carree").replace(
        'UNIT["Degree"', 'PRIMEM["Paris",\n2.5],UNIT["Degree"'
    )
    geographic_wkt = paris_wkt[
        paris_wkt.index("GEOGCS") : paris_wkt.index(",PROJECTION")
    ]
    assert unproject_vertices(spark, paris_wkt, (0, 0)) == [[2.5, 0]]
    assert unproject_vertices(spark, geographic_wkt, (179, 5)) == [[-178.5, 5]]


@pytest.mark.parametrize(
    "text",
    [
        system("Polyconic")[:-20],
        system("Polyconic").replace("0.0174532925199433", "0.015707963"),
        'LOCAL_CS["Site",UNIT["Meter",1.0]]',
        "",
    ],
)
def test_rejects_malformed_or_unsupported_crs(text):
    with pytest.raises(UnusableFileError):
        parse_crs(text)
