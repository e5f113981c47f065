import pandas as pd
import pytest

from lendgauge.cli import build_parser, main
from lendgauge.operators.metrics import Costs


def test_options_match_command_parameters():
    parser = build_parser()
    args = parser.parse_args(
        "select_operating_threshold --data in --costs 900,30 --grid 100,901,100".split()
    )
    assert (args.costs, args.grid) == (Costs(900, 30), range(100, 901, 100))
    plan = parser.parse_args(
        "run_all_stages --data in --plan 2,3,logistic,boosted_tuned".split()
    ).plan
    assert (len(plan.forest_trials), len(plan.boosted_trials), plan.candidates) == (
        2,
        3,
        ("logistic", "boosted_tuned"),
    )
    with pytest.raises(SystemExit):
        parser.parse_args("lift_table --data in --seed 1".split())


def test_report_is_printed_and_written_to_parquet(spark, small_dir, tmp_path, capsys):
    main(["target_stability", "--data", small_dir, "--output", str(tmp_path)])
    assert "validation" in capsys.readouterr().out
    assert "train" in set(pd.read_parquet(tmp_path / "reports/target_stability").split)
