"""Corrupt a copy of the sample tables with nulls, key skew, invalid geometries and edge-case strings.

All corruption is synthetic and generated for the tests.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tractwise.sources.schemas import SCHEMAS

_NON_NULL_COLUMNS = {
    "landed_files": {"file_id", "file_path", "kind", "modified_at", "content"},
    "projected_archives": {
        "file_id",
        "file_path",
        "nivel",
        "uf",
        "modified_at",
        "content",
    },
    "dictionary_workbooks": {"file_id", "file_path", "modified_at", "content"},
    "school_census": {"co_entidade"},
    "indicator_sheets": {"row_no", "fonte"},
    "directories": {"codigo", "tipo"},
    "boundaries": {"row_no", "nivel", "cd_area", "uf"},
    "census_themes": {"row_no", "nivel", "tema", "cd_area"},
    "published_schools": {"doc_id"},
    "published_areas": {"cd_area", "nivel"},
}

# To create skew, about a third of each table's rows copy these columns from a single row.
_SKEWED_COLUMNS = {
    "school_census": "sg_uf co_municipio no_municipio ds_endereco nu_endereco no_bairro co_cep",
    "indicator_sheets": "co_entidade",
    "yearly_indicators": "id_escola id_municipio",
    "directories": "codigo tipo nome latitude longitude",
    "known_coordinates": "latitude longitude",
    "geocode_cache": "endereco_completo",
    "postal_codes": "cep latitude longitude",
    "census_themes": "nivel cd_area",
    "published_schools": "escola_id_inep",
}

_EDGE_CASE_STRINGS = (
    "",
    " ",
    "\t1\n",
    "1.0",
    "-3",
    "2,5",
    "0",
    "nan",
    "1d",
    "--",
    "1e3",
    "999999999999",
    "é'",
)
_EDGE_CASE_DOUBLES = (float("nan"), float("inf"), -999.0, 0.0)
_EDGE_CASE_COORDINATES = (
    None,
    [],
    [[]],
    [None],
    [[None]],
    [[[None]]],
    [[[[-35.0]]]],
    [[[[-35.0, None]]]],
    [[[[-35.0, 91.0], [-35.0, -12.0], [-34.0, -12.0]]]],
    [[[[-35.0, -12.0]]]],
    [[[], [[-35.0, -12.0], [-34.99, -12.0], [-34.99, -11.99]]]],
    [[[[-45.0, -13.0], [-39.0, -13.0], [-39.0, -6.0], [-45.0, -13.0]]]],
)


def write_corrupted_tables(source: Path, target: Path, seed: int) -> Path:
    """Write each corrupted table to ``target`` as three Parquet files, with rows in random order."""
    rng = random.Random(seed)
    for name in SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        hot_row = dict(rng.choice(rows))
        nullable_fields = [
            field
            for field in table.schema
            if field.name not in _NON_NULL_COLUMNS.get(name, {"row_no"})
        ]
        for row in rows:
            if rng.random() < 1 / 3:
                row.update(
                    {
                        column: hot_row[column]
                        for column in _SKEWED_COLUMNS.get(name, "").split()
                    }
                )
            row.update(
                {
                    field.name: _corrupt_value(field, rng)
                    for field in nullable_fields
                    if rng.random() < 0.04
                }
            )
        rng.shuffle(rows)
        (target / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            part_table = pa.Table.from_pylist(rows[part::3], table.schema)
            pq.write_table(
                part_table, target / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return target


def _corrupt_value(field: pa.Field, rng: random.Random) -> object:
    if field.name == "geometria":
        return {"type": None, "coordinates": rng.choice(_EDGE_CASE_COORDINATES)}
    edge_cases = {
        pa.string(): _EDGE_CASE_STRINGS,
        pa.float64(): _EDGE_CASE_DOUBLES,
    }.get(field.type, [None])
    return rng.choice([None, rng.choice(edge_cases)])
