"""Run a report, job, stream or single stage from the command line."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from lendgauge.catalog import discover_commands
from lendgauge.errors import IntegrityError, MissingInputError
from lendgauge.models.candidates import boosted_candidates, forest_candidates
from lendgauge.operators.metrics import Costs
from lendgauge.operators.thresholds import ReviewPolicy
from lendgauge.plans.stages import STAGE_NAMES, run_stage
from lendgauge.plans.training import CANDIDATES, FULL_SEARCH, TrainingPlan
from lendgauge.session import build_session
from lendgauge.sources.store import Store
from lendgauge.streaming.rolling import Windows


def _plan(text: str) -> TrainingPlan:
    num_forest_trials, num_boosted_trials, *candidates = text.split(",")
    if set(candidates) - set(CANDIDATES):
        raise argparse.ArgumentTypeError(f"choose models from {', '.join(CANDIDATES)}")
    return TrainingPlan(
        tuple(candidates or CANDIDATES),
        forest_trials=forest_candidates(int(num_forest_trials)),
        boosted_trials=boosted_candidates(int(num_boosted_trials)),
    )


def _make_number_list_parser(
    factory: Callable, number_type: type
) -> Callable[[str], object]:
    def comma_separated(text: str) -> object:
        return factory(*map(number_type, text.split(",")))

    return comma_separated


# Each command exposes only the options that match its function's parameters.
_OPTIONS = {
    "stage": {"choices": STAGE_NAMES, "required": True, "help": "the stage to run"},
    "seed": {"type": int, "help": "seed of the random choices"},
    "threshold": {"type": float, "help": "probability from which a loan is reviewed"},
    "files_per_batch": {"type": int, "help": "most input files per micro-batch"},
    "batches": {"type": int, "help": "micro-batches into which the new rows are cut"},
    "windows": {
        "type": _make_number_list_parser(Windows, int),
        "metavar": "LENGTH,SLIDE,LATENESS",
        "help": "window settings, in days",
    },
    "plan": {
        "type": _plan,
        "metavar": "FORESTS,BOOSTERS[,MODEL...]",
        "help": "trials per search, models to fit",
    },
    "learner": {"choices": tuple(FULL_SEARCH.baselines), "help": "the model to refit"},
    "standardise": {
        "action": "store_true",
        "help": "scale continuous features to mean 0 and variance 1",
    },
    "costs": {
        "type": _make_number_list_parser(Costs, float),
        "metavar": "MISSED,REVIEWED",
        "help": "costs of the two errors",
    },
    "policy": {
        "type": _make_number_list_parser(ReviewPolicy, float),
        "metavar": "CAP,FLOOR",
        "help": "review cap and recall floor",
    },
    "grid": {
        "type": _make_number_list_parser(range, int),
        "metavar": "START,STOP,STEP",
        "help": "thresholds, in thousandths",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per report, job and stream."""
    parser = argparse.ArgumentParser(prog="lendgauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in (discover_commands() | {"run_stage": run_stage}).items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function)
        subparser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        subparser.add_argument("--output", help="folder for the results")
        for option in inspect.signature(function).parameters:
            if option in _OPTIONS:
                subparser.add_argument(
                    f"--{option.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    **_OPTIONS[option],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command and show the first rows of its result. Reports are saved only if `--output` is given."""
    args = build_parser().parse_args(argv)
    spark = build_session()
    function = args.function
    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    try:
        if "output_dir" in inspect.signature(function).parameters:
            result_df = function(
                spark=spark, data_dir=args.data, output_dir=args.output, **options
            )
        else:
            result_df = function(spark, args.data, **options)
            if args.output:
                result_df = Store(spark, args.output, "reports").write(
                    function.__name__, result_df
                )
    except (MissingInputError, IntegrityError) as error:
        raise SystemExit(f"lendgauge: {error}") from error
    result_df.show()
