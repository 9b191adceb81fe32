"""Geocode addresses and persist responses incrementally to avoid paying for repeated lookups."""

import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol, runtime_checkable

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.operators.lineage import observed, new_scratch_path
from tractwise.operators.ranking import with_running_total
from tractwise.operators.relational import project
from tractwise.sources import folders

ADDRESS_COLUMN = "endereco_completo"

_RESPONSE_SCHEMA = (
    f"row_no bigint, {ADDRESS_COLUMN} string, latitude double, longitude double"
)
_WAVE_PARTITION_PREFIX = "wave="

AddressGeocoder = Callable[[str], tuple[float, float] | None]
"""Maps an address to ``(latitude, longitude)``, or None if not found. Runs on the executors."""


@runtime_checkable
class TableGeocoder(Protocol):
    """A geocoder that resolves addresses by joining against a lookup table."""

    def locate_all(self, addresses: DataFrame) -> DataFrame:
        """Add ``latitude`` and ``longitude`` to every row, null for unmatched addresses."""


Geocoder = AddressGeocoder | TableGeocoder


@dataclass(frozen=True)
class GeocodingBatchConfig:
    """Batching and rate limit settings for geocoding requests."""

    batch_size: int = 100
    """Number of addresses geocoded sequentially before their responses are saved."""
    batches_at_once: int = 10_000
    """Number of batches per wave. They may run in parallel and are then compacted into one file."""
    calls_per_second: float | None = None
    """Global rate limit across all executors."""

    def __post_init__(self) -> None:
        rate = 1 if self.calls_per_second is None else self.calls_per_second
        if min(self.batch_size, self.batches_at_once, rate) <= 0:
            raise ValueError(f"All numbers must be positive: {self}")

    @property
    def lanes(self) -> int:
        """Number of batches per Spark job. If rate limited, each makes about one call a second."""
        return min(
            self.batches_at_once,
            math.ceil(self.calls_per_second or self.batches_at_once),
        )


@dataclass(frozen=True)
class GeocodeResponseStore:
    """Persisted responses: one file per batch while a wave runs, then one compacted file per wave.

    Reads skip the batch files of compacted waves, so read cost does not grow with the batch count.
    """

    spark: SparkSession
    batches: str
    folded: str

    def read(self) -> DataFrame | None:
        """Return all saved responses, or None if there are none yet."""
        uncompacted_waves = self._unfolded()
        paths = [
            f"{self.batches if wave in uncompacted_waves else self.folded}/{_WAVE_PARTITION_PREFIX}{wave}"
            for wave in self._waves()
        ]
        return (
            self.spark.read.schema(_RESPONSE_SCHEMA).parquet(*paths) if paths else None
        )

    def new_wave(self) -> str:
        """Return the output path for the next wave's batch files."""
        return f"{self.batches}/{_WAVE_PARTITION_PREFIX}{max(self._waves(), default=0) + 1}"

    def fold(self) -> None:
        """Compact each uncompacted wave into one file, including waves from interrupted runs."""
        for wave in self._unfolded():
            responses = self.spark.read.schema(_RESPONSE_SCHEMA).parquet(
                f"{self.batches}/{_WAVE_PARTITION_PREFIX}{wave}"
            )
            responses.repartition(1).write.parquet(
                f"{self.folded}/{_WAVE_PARTITION_PREFIX}{wave}", mode="append"
            )

    def _waves(self) -> list[int]:
        wave_numbers = (
            folders.list_child_numbers(self.spark, path, _WAVE_PARTITION_PREFIX)
            for path in (self.batches, self.folded)
        )
        return sorted(set().union(*wave_numbers))

    def _unfolded(self) -> list[int]:
        return [
            wave
            for wave in self._waves()
            if not folders.is_committed(
                self.spark, f"{self.folded}/{_WAVE_PARTITION_PREFIX}{wave}"
            )
        ]


def geocode_into_store(
    store: GeocodeResponseStore,
    addresses: DataFrame,
    geocoder: Geocoder,
    after_row_no: int,
    batch_config: GeocodingBatchConfig = GeocodingBatchConfig(),
) -> int:
    """Geocode each distinct address, append the responses to the store, and return their count.

    Responses are numbered from ``after_row_no + 1``. Unmatched addresses and errors are saved with
    null coordinates. Each batch is one task that commits its own file, so an interrupted run or an
    executor failure loses only the batches in flight.
    """
    is_table_geocoder = isinstance(geocoder, TableGeocoder)
    requests = project(
        with_running_total(
            addresses.selectExpr(ADDRESS_COLUMN).distinct(), [], [ADDRESS_COLUMN]
        ),
        f"running + {after_row_no} AS row_no",
        ADDRESS_COLUMN,
        wave=f"(running - 1) div {batch_config.batch_size * batch_config.batches_at_once}",
        batch=f"int((running - 1) div {batch_config.batch_size} % {batch_config.batches_at_once})",
    )
    requests, observation = observed(
        geocoder.locate_all(requests) if is_table_geocoder else requests
    )
    staging_path = new_scratch_path(store.spark, "requests")
    requests.write.parquet(staging_path, partitionBy="wave")
    n_requests = observation.get["rows"]
    n_batches = math.ceil(n_requests / batch_config.batch_size)
    batches_per_job = (
        batch_config.batches_at_once if is_table_geocoder else batch_config.lanes
    )
    store.fold()
    for wave, completed_batches in enumerate(
        range(0, n_batches, batch_config.batches_at_once)
    ):
        wave_requests = store.spark.read.parquet(
            f"{staging_path}/{_WAVE_PARTITION_PREFIX}{wave}"
        )
        wave_path = store.new_wave()
        batches_in_wave = min(
            batch_config.batches_at_once, n_batches - completed_batches
        )
        for first_batch in range(0, batches_in_wave, batches_per_job):
            n_tasks = min(batches_per_job, batches_in_wave - first_batch)
            job_requests = wave_requests.where(
                f"batch >= {first_batch} AND batch < {first_batch + n_tasks}"
            )
            job_requests = job_requests.repartitionById(
                n_tasks, F.expr(f"batch - {first_batch}")
            ).drop("batch")
            responses = (
                job_requests
                if is_table_geocoder
                else _geocode_requests(
                    geocoder, job_requests, n_tasks, batch_config.calls_per_second
                )
            )
            writer = responses.write.option(
                "mapreduce.fileoutputcommitter.algorithm.version", 2
            )
            writer.option("maxRecordsPerFile", batch_config.batch_size).parquet(
                wave_path, mode="append"
            )
        store.fold()
    return n_requests


def _geocode_requests(
    geocoder: AddressGeocoder,
    requests: DataFrame,
    n_tasks: int,
    calls_per_second: float | None,
) -> DataFrame:
    def geocode_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Split the rate limit evenly across tasks and stagger their start times.
        call_interval = 1 / calls_per_second if calls_per_second else 0.0
        time.sleep(call_interval * TaskContext.get().partitionId())
        for batch in batches:
            responses = [
                _geocode_address(geocoder, address, call_interval * n_tasks)
                for address in batch[ADDRESS_COLUMN]
            ]
            latitudes, longitudes = zip(*responses)
            yield batch.assign(latitude=latitudes, longitude=longitudes)

    return requests.mapInPandas(geocode_partition, _RESPONSE_SCHEMA)


def _geocode_address(
    geocoder: AddressGeocoder, address: str, min_interval_seconds: float
) -> tuple[float, float] | tuple[None, None]:
    next_call_time = time.monotonic() + min_interval_seconds
    # The geocoder is user-supplied, so any exception should fail only this address, not the job.
    try:
        latitude, longitude = geocoder(address)
        return float(latitude), float(longitude)
    except Exception:
        return None, None
    finally:
        time.sleep(max(0.0, next_call_time - time.monotonic()))
