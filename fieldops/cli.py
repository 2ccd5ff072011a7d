"""Work-order analytics for field crews."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from fieldops.catalog import JOBS
from fieldops.errors import FieldOpsError, SetupError
from fieldops.ml.predictions import run_predictions
from fieldops.ml.settings import PRODUCTION, REHEARSAL
from fieldops.plans.features import build_feature_table
from fieldops.plans.importing import import_sheets, read_unified_csv
from fieldops.plans.refresh import full_refresh
from fieldops.session import build_session
from fieldops.sources.outputs import OutputFolder

log = logging.getLogger("fieldops")

_DATE_OPTIONS = {
    "as_of": "the reporting date",
    "training_end": "visits requested before this date train",
    "loaded_from": "visits loaded from this date on are merged",
}


def _handle_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    full_refresh(
        spark, args.input, args.output, args.as_of, args.settings, args.resume
    ).show(truncate=False)


def _handle_predict(spark: SparkSession, args: argparse.Namespace) -> None:
    features = build_feature_table(read_unified_csv(spark, args.unified), args.as_of)
    run_predictions(OutputFolder(spark, args.output), features, args.settings)


def _handle_import(spark: SparkSession, args: argparse.Namespace) -> None:
    import_sheets(spark, args.commercial, args.emergency, args.lookup, args.into)


def _handle_run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    options = {
        name: getattr(args, name) for name in _DATE_OPTIONS if getattr(args, name)
    }
    if unsupported := options.keys() - job_params.keys():
        raise SetupError(f"{args.job} does not take {', '.join(sorted(unsupported))}")
    if has_own_outputs := "output_dir" in job_params:
        options["output_dir"] = args.output
    result = job(spark, args.input, **options)
    if args.store or not has_own_outputs:
        result = OutputFolder(spark, args.output).write_table(
            f"results/{args.job}", result
        )
    result.show(args.show, truncate=False)


def _list_jobs() -> None:
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fieldops", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not give one"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    in_opts, out_opts, ml_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    in_opts.add_argument(
        "--input", required=True, help="the folder that holds the input tables"
    )
    out_opts.add_argument(
        "--output", required=True, help="the folder for tables, exports and models"
    )
    ml_opts.add_argument(
        "--as-of", required=True, type=date.fromisoformat, help=_DATE_OPTIONS["as_of"]
    )
    ml_opts.add_argument(
        "--rehearse",
        dest="settings",
        action="store_const",
        const=REHEARSAL,
        default=PRODUCTION,
        help="train with few trees, as a quick trial",
    )

    refresh = commands.add_parser(
        "refresh",
        parents=[in_opts, out_opts, ml_opts],
        help="rebuild all tables and models",
    )
    refresh.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that the last refresh finished",
    )
    refresh.set_defaults(action=_handle_refresh)

    predict = commands.add_parser(
        "predict",
        parents=[out_opts, ml_opts],
        help="train and score from a unified export",
    )
    predict.add_argument(
        "--unified",
        required=True,
        metavar="PATH",
        help="the unified table as delimited text",
    )
    predict.set_defaults(action=_handle_predict)

    run = commands.add_parser("run", parents=[in_opts, out_opts], help="run one job")
    run.add_argument("job", choices=JOBS, metavar="job", help="see the list command")
    for name, help_text in _DATE_OPTIONS.items():
        run.add_argument(
            f"--{name.replace('_', '-')}", type=date.fromisoformat, help=help_text
        )
    run.add_argument(
        "--store",
        action="store_true",
        help="store the result even if the job has outputs of its own",
    )
    run.add_argument(
        "--show",
        type=int,
        default=10,
        metavar="ROWS",
        help="how many result rows to print",
    )
    run.set_defaults(action=_handle_run)

    import_parser = commands.add_parser(
        "import", help="make an input folder from workbooks or CSV files"
    )
    for sheet in ("commercial", "emergency", "lookup"):
        import_parser.add_argument(
            f"--{sheet}", required=True, metavar="PATH", help=f"the {sheet} sheet"
        )
    import_parser.add_argument(
        "--into", required=True, metavar="FOLDER", help="the input folder to fill"
    )
    import_parser.set_defaults(action=_handle_import)

    commands.add_parser("list", help="list the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or build_session(args.master), args)
    except FieldOpsError as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0
