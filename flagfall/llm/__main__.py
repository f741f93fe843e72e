"""Run one corpus job from the command line."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from flagfall.llm import jobs
from flagfall.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flagfall").setLevel(logging.INFO)
    result = job(session_builder(f"flagfall {job.__name__}").getOrCreate(), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m flagfall.llm", description=__doc__)
    commands = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        job_params = inspect.signature(job).parameters
        if job.__module__ != jobs.__name__ or "data_dir" not in job_params:
            continue
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=description.splitlines()[0].replace("%", "%%")
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--data", dest="data_dir", required=True, help="folder of input tables"
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result as Parquet to this new path",
        )
        if "out_dir" in job_params:
            command.add_argument(
                "--out", dest="out_dir", help="folder for the job's files"
            )
        if "tokenizer_dir" in job_params:
            command.add_argument(
                "--tokenizers",
                dest="tokenizer_dir",
                help="their folder (default: TOKENIZER_DIR)",
            )
    return parser


if __name__ == "__main__":
    main()
