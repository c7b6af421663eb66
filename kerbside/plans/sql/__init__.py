"""DuckDB reference queries for the expected job results under the default rules.

``<job>.sql`` computes that job's result from views named after the input tables. It may use the
CTEs in ``_shared.sql`` and reference another job's query as ``${job}``. The queries are not
designed to scale and share no logic with the jobs. The tests compare their results with the
job output.
"""

import re
from importlib.resources import files

# Maps streaming jobs to the batch jobs that produce the same final table.
EQUIVALENT_JOBS = {
    "stream_geocoded_trips": "geocoded_trips_table",
    "stream_dropoff_stats": "dropoff_stats_by_zone",
    "stream_top_dropoffs": "top_dropoffs_per_pickup_zone",
    "stream_erasure_requests": "fare_by_distance_bin",
}


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to ``query``."""
    return f"{_read('_shared')}SELECT * FROM (\n{query})"


def get_job_sql(job: str) -> str:
    """Return a job's full reference query, with ``${job}`` placeholders expanded."""
    query = _read(EQUIVALENT_JOBS.get(job, job))
    return with_shared_ctes(
        re.sub(r"\$\{(\w+)\}", lambda match: get_job_sql(match[1]), query)
    )


def get_all_job_sql() -> dict[str, str]:
    """Return all reference queries, keyed by job name."""
    names = (entry.name for entry in files(__package__).iterdir())
    jobs = [name.removesuffix(".sql") for name in names if not name.startswith("_")]
    return {job: get_job_sql(job) for job in sorted([*jobs, *EQUIVALENT_JOBS])}


def _read(name: str) -> str:
    return (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
