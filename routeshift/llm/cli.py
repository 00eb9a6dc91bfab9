"""The command line of the corpus jobs: ``python -m routeshift.llm JOB INPUT OUT_DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from routeshift.llm import queries
from routeshift.llm.warc_derivatives import derive_archives
from routeshift.session import build_session
from routeshift.sources.releases import publishing
from routeshift.workspace import temporary_staging

JOBS = (
    derive_archives,
    queries.perplexity_quality,
    queries.language_predictions,
    queries.toxicity_scores,
    queries.simhash_groups,
    queries.benchmark_contamination,
    queries.recurrent_scores,
    queries.unigram_token_counts,
    queries.sentencepiece_ids,
    queries.stored_tokens,
    queries.byte_pair_round_trip,
    queries.source_divergence,
    queries.dataset_manifest,
    queries.manifest_check,
)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="routeshift.llm", description="Prepare a corpus for a language model."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("input", help="the folder of tables, or the WARC files")
        job_parser.add_argument(
            "out_dir",
            help="gets the result as JOB.parquet, and the job's own files under JOB",
        )
        job_parser.add_argument(
            "--master", help="such as local[*]; leave it out under spark-submit"
        )
        if "manifest_dir" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--manifest-dir",
                required=True,
                help="the folder that dataset_manifest wrote",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and publish its output only after it completes."""
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    job_name = args.job.__name__
    with temporary_staging(), publishing(spark, args.out_dir) as pending_dir:
        available_args = vars(args) | {"out_dir": f"{pending_dir}/{job_name}"}
        job_kwargs = {
            param: available_args[param]
            for param in inspect.signature(args.job).parameters
            if param in available_args
        }
        args.job(spark, args.input, **job_kwargs).write.parquet(
            f"{pending_dir}/{job_name}.parquet"
        )
    print(f"Wrote {args.out_dir}/{job_name}.parquet")
