"""Taxi trip analytics on Apache Spark.

``functions``, ``operators`` and ``models`` transform columns and DataFrames. ``sources`` and
``sinks`` read and write them. ``streaming`` updates tables as trips arrive, and ``plans``
combines all of these into jobs that run on a directory of input tables.
"""

from kerbside.rules import TripRules

__all__ = ["TripRules"]
