"""Command-line entry point for the corpus jobs: ``python -m kerbside.llm JOB DATA_DIR``."""

from kerbside import cli
from kerbside.llm import jobs

if __name__ == "__main__":
    cli.main(
        parser=cli.build_jobs_parser(
            jobs.JOBS, "kerbside.llm", "Corpus preparation on Spark."
        )
    )
