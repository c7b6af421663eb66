"""Access to the input tables and to the trips at each cleaning stage."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import cleaning, geocoding
from kerbside.rules import DEFAULT_RULES, TripRules
from kerbside.sources.tables import InputFolder


class TripInputs(InputFolder):
    """Input tables with methods that filter trips according to a set of cleaning rules."""

    def __init__(
        self, spark: SparkSession, path: str, rules: TripRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, path)
        self.rules = rules

    def report_inputs(self) -> list[DataFrame]:
        """Return the trips, the erasure list and the zone lookup."""
        return self.tables("trips", "erased_taxis", "zone_cells")

    def retained(self) -> DataFrame:
        """Return all trips, valid or not, except those of erased taxis."""
        return cleaning.drop_erased(*self.tables("trips", "erased_taxis"))

    def cleaned(self) -> DataFrame:
        """Return the retained trips that are in the period and have a positive distance."""
        return cleaning.clean(*self.tables("trips", "erased_taxis"), self.rules)

    def capped(self) -> DataFrame:
        """Return the cleaned trips within the distance cap."""
        return cleaning.filter_within_cap(self.cleaned(), self.rules)

    def reportable(self) -> DataFrame:
        """Return the capped trips with a zone and a borough for both pickup and dropoff."""
        return geocoding.reportable_trips(*self.report_inputs(), self.rules)
