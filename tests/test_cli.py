import pandas as pd
import pytest

from musterkit.cli import JOBS, build_parser, main
from musterkit.sources.tables import MANIFEST_HEADER


def test_every_job_has_help(capsys):
    parser = build_parser()
    for name in JOBS:
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--save" in capsys.readouterr().out


def test_model_report_runs_on_single_csv_file(spark, tmp_path, capsys):
    sexes = ["male", "female"]
    lines = [
        f'{i},{i % 2},3,"Doe, Mx. Al",{sexes[i % 2]},{i},0,0,T,7.25,,S'
        for i in range(60)
    ]
    (tmp_path / "list.csv").write_text("\n".join([MANIFEST_HEADER, *lines]))
    options = "--n-trees 3 --max-depth none --max-features all --seed 5 --test-share 0.25".split()

    main(
        [
            "csv_to_model_report",
            f"{tmp_path}/list.csv",
            f"--output-dir={tmp_path}/out",
            *options,
        ]
    )

    assert "100.0%" in capsys.readouterr().out
    assert pd.read_parquet(tmp_path / "out" / "report").n_test.item() == 15


def test_forest_train_applies_hyperparameter_options(spark, small_dir, tmp_path):
    main(
        [
            "forest_train",
            small_dir,
            "--n-trees=2",
            "--max-depth=1",
            f"--save={tmp_path}/nodes",
        ]
    )
    nodes = pd.read_parquet(tmp_path / "nodes")
    assert set(nodes.tree_no) == {1, 2} and set(nodes.node_path) <= {"", "L", "R"}


def test_sql_check_counts_accepts_statements_option(spark, awkward_dir, tmp_path):
    statement = "first=SELECT count(*) FROM passengers WHERE passenger_id = 1"
    main(
        [
            "sql_check_counts",
            awkward_dir,
            "--statements",
            statement,
            f"--save={tmp_path}/counts",
        ]
    )
    assert pd.read_parquet(tmp_path / "counts").to_numpy().tolist() == [["first", 1]]


def test_csv_scan_reads_arbitrary_schema(spark, tmp_path):
    (tmp_path / "bags.csv").write_text('Tag no.,Remark\n7,"two\nlines"\n')
    main(["csv_scan", f"{tmp_path}/bags.csv", f"--save={tmp_path}/bags"])
    expected = {"Tag no.": [7], "Remark": ["two\nlines"]}
    assert pd.read_parquet(tmp_path / "bags").to_dict("list") == expected


def test_feature_columns_can_be_set_from_cli(spark, small_dir, tmp_path):
    options = "--numeric --categorical pclass --n-trees 1 --max-features all --n-bins 8".split()
    main(["forest_chosen_inputs", small_dir, *options, f"--save={tmp_path}/scores"])
    assert 3 <= pd.read_parquet(tmp_path / "scores").probability.nunique() <= 4
