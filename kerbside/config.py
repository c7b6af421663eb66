"""JSON configuration for the report job."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, fields
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession

from kerbside import filesystem
from kerbside.rules import DEFAULT_RULES, TripRules

_RULE_PARSERS = {
    "period_start": datetime.fromisoformat,
    "period_end": datetime.fromisoformat,
    "max_distance": float,
}


@dataclass(frozen=True)
class JobConfig:
    """Input paths, output path and trip rules for the report job. Every setting has a default.

    In JSON, the fields of ``rules`` are top-level keys, with timestamps in ISO format.
    ``zones_csv_options`` are passed to Spark's CSV reader, for lookup files in another dialect.
    """

    trips_path: str = "data/trips/*.parquet"
    erasure_list_path: str = "data/erased_taxis.csv"
    zones_path: str = "data/zone_cells.csv"
    output_path: str = "results"
    zones_csv_options: Mapping[str, str] = field(default_factory=dict)
    rules: TripRules = DEFAULT_RULES

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> "JobConfig":
        """Build a config from parsed JSON. Unknown keys are rejected, as they are likely typos."""
        config_keys = {setting.name for setting in fields(cls)} - {"rules"}
        unknown_keys = sorted(settings.keys() - config_keys - _RULE_PARSERS.keys())
        if unknown_keys:
            raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
        rules = {
            key: parse(settings[key])
            for key, parse in _RULE_PARSERS.items()
            if key in settings
        }
        overrides = {key: settings[key] for key in config_keys & settings.keys()}
        return cls(**overrides, rules=TripRules(**rules))

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "JobConfig":
        """Load the JSON file at ``path``, or return the defaults if no path is given."""
        if path is None:
            return cls()
        text = filesystem.read_text(spark, path)
        if text is None:
            raise FileNotFoundError(f"there is no configuration at {path}")
        return cls.from_settings(json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the config to a JSON file that ``load`` can read."""
        settings = asdict(self)
        for key, value in settings.pop("rules").items():
            settings[key] = value.isoformat() if isinstance(value, datetime) else value
        filesystem.write_json(spark, path, settings)
