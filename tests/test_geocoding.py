"""Tests that each address is geocoded once, including across interrupted runs."""

import time
from pathlib import Path

import pytest

from tests.support import collect_by_key
from tractwise.operators.geocoding import GeocodingBatchConfig, GeocodeResponseStore
from tractwise.plans.schools.locations import (
    GEOCODER_REPLIES_PATH,
    geocode_resume,
    geocode_schools,
    get_reply_store,
)


def make_school_row(school_id: int, street: str) -> dict:
    public_school_fields = {
        "sg_uf": "PB",
        "tp_dependencia": "3",
        "tp_situacao_funcionamento": "1",
    }
    return {
        "co_entidade": str(school_id),
        "ds_endereco": street,
        **public_school_fields,
    }


def make_address(street: str) -> str:
    return f"{street}, , , , PB, "


def make_recording_geocoder(call_log: Path, crash_at: str | None = None):
    """Return a fake geocoder that logs calls to a file and crashes its task on street `crash_at`."""

    def geocode(address: str):
        street = address.split(",")[0]
        if street == crash_at:
            raise SystemExit
        with open(call_log, "a") as log_file:
            log_file.write(street + "\n")
        return None if street == "unknown" else (-float(street), -35.0)

    return geocode


def test_each_uncached_address_is_looked_up_once(spark, inputs, warehouse, tmp_path):
    streets = ["1", "1", "2", "unknown", "raises", "cached failure", "known"]
    inputs.add("school_census", [make_school_row(*item) for item in enumerate(streets)])
    inputs.add(
        "geocode_cache",
        [{"endereco_completo": make_address("cached failure")}, {"latitude": 1.0}],
    )
    inputs.add("known_coordinates", [{"co_entidade": "6", "latitude": -999.0}])
    call_log = tmp_path / "calls"
    for _ in range(2):
        cache = collect_by_key(
            geocode_resume(
                spark, inputs.path, warehouse, make_recording_geocoder(call_log)
            ),
            "endereco_completo",
        )
        assert sorted(call_log.read_text().splitlines()) == [
            "1",
            "2",
            "raises",
            "unknown",
        ]
        assert {
            address: (row["latitude"], row["is_new"]) for address, row in cache.items()
        } == {
            make_address("1"): (-1, True),
            make_address("2"): (-2, True),
            make_address("unknown"): (None, True),
            make_address("raises"): (None, True),
            make_address("cached failure"): (None, False),
        }
    assert geocode_schools(spark, inputs.path, warehouse).filter("located").count() == 3


def test_restart_looks_up_only_unsaved_addresses(spark, inputs, warehouse, tmp_path):
    batch_config = GeocodingBatchConfig(batch_size=3, batches_at_once=5)
    streets = [str(number) for number in range(10, 50)]
    inputs.add("school_census", [make_school_row(*item) for item in enumerate(streets)])
    with pytest.raises(Exception, match="SystemExit"):
        geocode_resume(
            spark,
            inputs.path,
            warehouse,
            make_recording_geocoder(tmp_path / "first", "49"),
            batch_config,
        )
    responses_df = spark.read.parquet(warehouse.path(GEOCODER_REPLIES_PATH))
    saved_streets = {
        row.endereco_completo.split(",")[0] for row in responses_df.collect()
    }
    assert (
        30 <= len(saved_streets) < 40
        and len(responses_df.inputFiles()) == len(saved_streets) / 3
    )

    cache_df = geocode_resume(
        spark,
        inputs.path,
        warehouse,
        make_recording_geocoder(tmp_path / "second"),
        batch_config,
    )
    assert sorted((tmp_path / "second").read_text().split()) == sorted(
        set(streets) - saved_streets
    )
    assert sorted(-row.latitude for row in cache_df.collect()) == list(range(10, 50))


def test_postal_geocoder_resumes_and_compacts_files(
    spark, inputs, warehouse, monkeypatch
):
    inputs.add(
        "school_census",
        [make_school_row(n, "Rua") | {"co_cep": str(n)} for n in range(1, 21)],
    )
    postal_rows = [
        {"cep": str(n), "latitude": float(n), "longitude": 0.0} for n in range(1, 20)
    ]
    inputs.add("postal_codes", postal_rows)
    batch_config = GeocodingBatchConfig(batch_size=2, batches_at_once=4)
    original_fold = GeocodeResponseStore.fold

    def fail_before_compaction(store: GeocodeResponseStore) -> None:
        if store.read() is not None:
            raise ConnectionError

    monkeypatch.setattr(GeocodeResponseStore, "fold", fail_before_compaction)
    with pytest.raises(ConnectionError):
        geocode_resume(spark, inputs.path, warehouse, pace=batch_config)
    assert len(get_reply_store(warehouse).read().inputFiles()) == 4

    monkeypatch.setattr(GeocodeResponseStore, "fold", original_fold)
    cache_rows = geocode_resume(
        spark, inputs.path, warehouse, pace=batch_config
    ).collect()
    assert warehouse.report.figures["geocoder"] == {"lookups": 12}
    assert sorted(row.latitude or 20 for row in cache_rows) == list(range(1, 21))
    assert len(get_reply_store(warehouse).read().inputFiles()) == 3


def test_rate_limit_applies_across_all_tasks(spark, inputs, warehouse):
    def timestamp_geocoder(address: str) -> tuple[float, float]:
        return time.time(), 0.0

    inputs.add("school_census", [make_school_row(n, str(n)) for n in range(24)])
    batch_config = GeocodingBatchConfig(batch_size=6, calls_per_second=12)
    cache_df = geocode_resume(
        spark, inputs.path, warehouse, timestamp_geocoder, batch_config
    )
    call_times = sorted(row.latitude for row in cache_df.collect())
    assert len(call_times) == 24 and call_times[-1] - call_times[0] >= 20 / 12 - 0.01


def test_missing_coordinate_and_cache_tables_are_treated_as_empty(
    spark, inputs, warehouse
):
    inputs.add("school_census", [make_school_row(1, "Rua A")])
    assert geocode_schools(spark, inputs.path, warehouse).first().origin == "pending"
    assert warehouse.report.figures["silver/geocoded_schools"] == {
        "rows": 1,
        "matched": 0,
        "pending": 1,
        "located": 0,
    }
