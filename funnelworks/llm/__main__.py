"""Entry point for `python -m funnelworks.llm`, with one subcommand per corpus job."""

import argparse
from collections.abc import Sequence

from funnelworks.cli import run_job
from funnelworks.llm import jobs

JOBS = {
    "license_scan": jobs.license_scan,
    "token_matrices": jobs.token_matrices,
    "source_mix": jobs.source_mix,
    "line_dedup": jobs.line_dedup,
    "fingerprints": jobs.fingerprints,
    "quality_scores": jobs.quality_scores,
    "near_dedup": jobs.near_dedup,
    "revisit_contents": jobs.revisit_contents,
    "balanced_packing": jobs.balanced_packing,
    "exact_dedup": jobs.exact_dedup,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job on a corpus directory."""
    parser = argparse.ArgumentParser(
        prog="funnelworks.llm", description="Prepare text corpora for training."
    )
    run_job(
        parser,
        JOBS,
        "folder that holds documents.parquet, labels.parquet or records.parquet",
        argv,
    )


if __name__ == "__main__":
    main()
