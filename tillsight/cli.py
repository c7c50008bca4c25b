"""Run a job from the command line: ``python -m tillsight JOB DATA_DIR [--out-dir DIR]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from tillsight.catalog import discover_jobs
from tillsight.plans.inputs import CLEAN_DIR_SETTING
from tillsight.session import build_session
from tillsight.settings import read_settings

# Each option is exposed only for jobs that have a parameter with the same name.
JOB_OPTIONS = {
    "out_dir": {"metavar": "DIR", "help": "where the job keeps its tables and models"},
    "settings": {"metavar": "FILE", "help": "JSON file with settings or tuning grids"},
    "resume": {"action": "store_true", "help": "carry on with a stopped batch"},
    "as_of": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "use this report date",
    },
    "month": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "replace only this month",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="tillsight", description="Run a customer analytics job."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        for option, kwargs in JOB_OPTIONS.items():
            if option in inspect.signature(job).parameters:
                subparser.add_argument(f"--{option.replace('_', '-')}", **kwargs)
        subparser.add_argument(
            "--clean-dir", metavar="DIR", help="read the clean table stored here"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--master", help="the Spark master, if not set by spark-submit"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print the first result rows. Any error terminates the process."""
    options = vars(build_parser().parse_args(argv))
    job, save_path, num_rows, master = (
        options.pop(key) for key in ("job", "save", "show", "master")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillsight").setLevel(logging.INFO)

    spark = build_session(master)
    # Spark's default log level is verbose enough to obscure the job's own messages.
    spark.sparkContext.setLogLevel(spark.conf.get("spark.log.level", "WARN"))
    if clean_dir := options.pop("clean_dir"):
        spark.conf.set(CLEAN_DIR_SETTING, clean_dir)
    if settings_file := options.pop("settings", None):
        options["settings"] = read_settings(spark, settings_file)
    result_df = job(spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.parquet(save_path)
    if num_rows:
        result_df.show(num_rows, truncate=False)
