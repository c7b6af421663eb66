"""Track delivered trip files and split their trips into batches by arrival time."""

import logging
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.clock import timestamp_ntz_literal
from kerbside.rules import TripRules
from kerbside.sinks.snapshots import SnapshotTable
from kerbside.sources.parquet import list_files, literal_path
from kerbside.sources.tables import read_trips

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Delivery:
    """A set of files discovered together, split into batches at ascending arrival times.

    The first and last batches are open-ended, and trips with a null ``received_at`` go in the last,
    so every trip belongs to exactly one batch.
    """

    number: int
    cuts: tuple[datetime, ...]

    def batch_names(self) -> list[str]:
        """Return each batch's name (delivery number and time interval), in arrival order."""
        bounds = ["..", *(boundary.isoformat() for boundary in self.cuts), ".."]
        return [f"{self.number}: {start}/{end}" for start, end in pairwise(bounds)]

    def batch(self) -> Column:
        """Return the index of each trip's batch in ``batch_names``."""
        received_at = F.col("received_at")
        cases = (
            F.when(received_at < timestamp_ntz_literal(boundary), i)
            for i, boundary in enumerate(self.cuts)
        )
        return F.coalesce(*cases, F.lit(len(self.cuts)))


class DeliveryLog:
    """A persistent manifest that maps each trip file to the delivery it first appeared in."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._files = SnapshotTable(spark, path)

    def deliveries(self) -> list[Delivery]:
        """Return the deliveries that make up the table, oldest first."""
        return [
            Delivery(number, tuple(map(datetime.fromisoformat, boundaries)))
            for number, boundaries in self._files.notes.get("deliveries", [])
        ]

    def take_in(self, pattern: str, boundaries: tuple[datetime, ...]) -> None:
        """Register any new files that match ``pattern`` as the next delivery.

        If a registered file was modified or deleted, the table is treated as rewritten: all its
        files form the next delivery, which replaces the previous ones.
        """
        current_files = list_files(self._files.spark, pattern)
        history = self._files.notes.get("deliveries", [])
        number = history[-1][0] + 1 if history else 0
        manifest = current_files.withColumn("delivery", F.lit(number))
        if history:
            known_files = self._files.read()
            if known_files.join(
                current_files, current_files.columns, "left_anti"
            ).isEmpty():
                new_files = manifest.join(
                    known_files, current_files.columns, "left_anti"
                )
                if new_files.isEmpty():
                    return
                manifest = known_files.unionByName(new_files)
            else:
                log.warning(
                    "files of %s were changed or removed, so all count as new", pattern
                )
                history = []
        delivery = [number, [boundary.isoformat() for boundary in boundaries]]
        self._files.commit(manifest, deliveries=[*history, delivery])

    def trips(self, delivery: Delivery) -> DataFrame:
        """Read the trips of one delivery, opening only that delivery's files."""
        files = (
            self._files.read()
            .filter(F.col("delivery") == delivery.number)
            .select("path")
        )
        return read_trips(
            self._files.spark, *(literal_path(path) for (path,) in files.collect())
        )


def compute_batch_boundaries(
    rules: TripRules, num_batches: int
) -> tuple[datetime, ...]:
    """Return the timestamps that split the reporting period into equal intervals."""
    if num_batches < 1:
        raise ValueError(f"there must be at least one batch, not {num_batches}")
    step = (rules.period_end - rules.period_start) / num_batches
    return tuple(sorted({rules.period_start + step * i for i in range(1, num_batches)}))
