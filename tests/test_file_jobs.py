"""Test the output, input validation and failure recovery of file-writing jobs."""

from __future__ import annotations

from pathlib import Path

import pytest

from basketweave import Threshold, cli, mine_files
from basketweave.jobs import resumable, saved_files
from basketweave.jobs.file_mining import mine_from_ranks
from basketweave.jobs.requests import run_requests
from basketweave.jobs.resumable import ResumableMiningJob
from basketweave.jobs.scans import export_scans
from basketweave.sources import text
from basketweave.sources.tables import create_small_dataframe
from tests.support import brute
from tests.support.results import (
    make_baskets_df,
    read_part_lines,
    rows,
    collect_supports,
)

LINES = ["1 3 4 2 5", "2 3 5", "1 2 3 5", "2 5 ", "2 5 6 1", "1 2 3 4"]
PAIRS_AT_HALF_SUPPORT = [
    "[1, 2] : \t4",
    "[1, 3] : \t3",
    "[1, 5] : \t3",
    "[1] : \t4",
    "[2, 3] : \t4",
    "[2, 5] : \t5",
    "[2] : \t6",
    "[3, 5] : \t3",
    "[3] : \t4",
    "[5] : \t5",
]


@pytest.fixture
def source(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "receipts").write_text("\n".join(LINES))
    return str(tmp_path / "in")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "out")


def snapshot(folder):
    """Return the contents of every file under a directory, keyed by path."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def fail(*_):
    raise OSError("the disk is full")


def test_mine_files_writes_all_outputs(spark, source, target):
    output = mine_files(spark, source, target, min_support=0.5, max_len=2, by_item=True)
    assert read_part_lines(output.items) == ["1\t4", "2\t6", "3\t4", "5\t5"]
    assert read_part_lines(output.ranked) == ["2 6", "5 5", "1 4", "3 4"]
    assert read_part_lines(output.itemsets) == PAIRS_AT_HALF_SUPPORT
    assert read_part_lines(output.by_item)[-1] == (
        "5\t([2, 5] : 5) , ([5] : 5) , ([1, 5] : 3) , ([3, 5] : 3)"
    )


def test_mine_files_accepts_glob_input(spark, tmp_path, target):
    for name, lines in {
        "03-01": LINES[:2],
        "03-02": LINES[2:],
        "04-01": ["9"] * 9,
    }.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "receipts.txt").write_text("\n".join(lines))
    for index, pattern in enumerate(["03-*", "03-0{1,2}/*.txt"]):
        output = mine_files(
            spark, f"{tmp_path}/{pattern}", f"{target}{index}", 0.5, max_len=2
        )
        assert read_part_lines(output.itemsets) == PAIRS_AT_HALF_SUPPORT
    with pytest.raises(FileNotFoundError):
        mine_files(spark, f"{tmp_path}/05-*", target, 0.5)
    with pytest.raises(ValueError, match="overlap"):
        mine_files(spark, f"{tmp_path}/03-*", f"{tmp_path}/03-02/out", 0.5)


@pytest.mark.parametrize("pattern", ["*", "*/*"])
def test_globs_skip_hidden_paths_and_allow_special_characters(
    spark, tmp_path, target, pattern
):
    archive = tmp_path / "_archive"
    files = {
        "a[1]/x": LINES[:2],
        "b c/x": LINES[2:],
        "b c/.x": ["9"] * 9,
        "_draft/x": ["9"] * 9,
    }
    for name, lines in files.items():
        (archive / name).parent.mkdir(parents=True, exist_ok=True)
        (archive / name).write_text("\n".join(lines))
    output = mine_files(spark, f"{archive}/{pattern}", target, 0.5, max_len=2)
    assert (read_part_lines(output.itemsets), output.n_baskets) == (
        PAIRS_AT_HALF_SUPPORT,
        len(LINES),
    )
    with pytest.raises(FileNotFoundError):
        mine_files(spark, f"{archive}/*draft", f"{target}-refused", 0.5)
    assert not list(tmp_path.glob("*refused*"))


def test_saved_ranks_are_filtered_by_threshold_before_grouping(
    spark, source, tmp_path, target
):
    (tmp_path / "ranked").write_text("2 6\n5 5\n1 4\n3 4\n4 2\n6 1\n")
    baskets = text.read_baskets(spark, source)
    itemsets_df = mine_from_ranks(
        baskets, f"{tmp_path}/ranked", target, Threshold(0.5), 2, n_groups=2
    )
    assert read_part_lines(target) == PAIRS_AT_HALF_SUPPORT
    assert rows(itemsets_df.where("gid = 1"), "items") == [("2",), ("2 5",), ("5",)]


def test_existing_output_is_replaced_only_by_successful_overwrite(
    spark, source, target, monkeypatch
):
    mine_files(spark, source, target, min_support=0.5, max_len=2, by_item=True)
    original_files = snapshot(target)
    with pytest.raises(FileExistsError):
        mine_files(spark, source, target, min_support=1.0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk is full"):
        patch.setattr(text, "write_itemsets", fail)
        mine_files(spark, source, target, min_support=1.0, mode="overwrite")
    assert snapshot(target) == original_files

    output = mine_files(
        spark, source, target, min_support=0.5, data_size=12, mode="overwrite"
    )
    assert read_part_lines(output.itemsets) == ["[2] : \t6"]
    assert not Path(output.by_item).exists()


@pytest.mark.parametrize(
    "wrong",
    [{"min_support": 1.5}, {"max_len": -1}, {"data_size": 0}, {"mode": "append"}],
)
def test_rejects_invalid_arguments_before_writing(spark, source, target, wrong):
    with pytest.raises(ValueError):
        mine_files(spark, source, target, **{"min_support": 0.5, **wrong})
    assert list(Path(target).parent.iterdir()) == [Path(source)]


def test_rejects_overlapping_input_and_output_paths(spark, source, tmp_path):
    with pytest.raises(ValueError, match="overlap"):
        mine_files(spark, source, str(tmp_path), min_support=0.5, mode="overwrite")


@pytest.mark.usefixtures("spark")
def test_cli_single_job_matches_three_stage_pipeline(source, tmp_path):
    def run_cli(job, input_dir, output_dir, options=""):
        assert (
            cli.main(
                [
                    job,
                    str(tmp_path / input_dir),
                    str(tmp_path / output_dir),
                    *options.split(),
                ]
            )
            == 0
        )

    mining_options = "--min-support 0.5 --data-size 6 --max-len 2 --partitions 3"
    run_cli("mine", source, "whole", mining_options)
    run_cli("count", source, "counted", "--min-count 3")
    run_cli(
        "mine-ranked",
        source,
        "raw",
        f"{mining_options} --ranked {tmp_path}/counted/ranked",
    )
    run_cli("merge", "raw", "merged", "--by-item")
    assert read_part_lines(tmp_path / "whole" / "itemsets") == PAIRS_AT_HALF_SUPPORT
    assert read_part_lines(tmp_path / "merged" / "itemsets") == PAIRS_AT_HALF_SUPPORT
    assert len(read_part_lines(tmp_path / "merged" / "by_item")) == 4


def test_cli_lists_and_runs_analyses(spark, odd_tables, target, capsys):
    with pytest.raises(SystemExit):
        cli.main(["analyse", "--help"])
    assert "dataset_profile\n    The size, vocabulary" in capsys.readouterr().out
    assert cli.main(["analyse", odd_tables, target, "--name", "dataset_profile"]) == 0
    assert spark.read.parquet(target).count() == 3


@pytest.mark.usefixtures("spark")
def test_cli_returns_error_code_for_invalid_arguments(source, target):
    assert cli.main(["mine", source, target]) == 2
    assert cli.main(["mine", f"{source}/missing", target, "--min-count", "2"]) == 2
    assert not Path(target).exists()


def test_interrupted_job_resumes_from_saved_counts(spark, source, target, monkeypatch):
    def make_job(min_support=0.5):
        return ResumableMiningJob(
            spark, source, target, Threshold(min_support), max_len=4
        )

    def fail_after_partial_write(itemsets, path):
        itemsets.limit(1).selectExpr("'[stale] : \t1'").write.text(path)
        fail()

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(text, "write_itemsets", fail_after_partial_write)
        make_job().finish()
    with pytest.raises(RuntimeError, match="not finished"):
        make_job().itemsets()

    monkeypatch.setattr(resumable, "count_items", fail)
    make_job().finish()
    assert collect_supports(make_job().itemsets()) == brute.frequent(
        map(brute.tokens, LINES), 3
    )
    completed_files = snapshot(target)
    make_job().finish()
    assert snapshot(target) == completed_files

    assert not make_job(min_support=0.4).is_complete()
    (Path(source) / "more").write_text("7 8")
    assert not make_job().is_complete()


def test_each_request_writes_output_or_reports_rejection_reason(spark, target):
    requests = create_small_dataframe(
        spark,
        [
            (1, "shop", 0.5, None, 2),
            (2, "shop", 0.5, 99, 2),
            (3, "elsewhere", 0.5, 6, 2),
            (4, "shop", 2.0, 6, 2),
        ],
        "request_id long, dataset string, min_support double, data_size long, max_len int",
    )
    datasets = {"shop": make_baskets_df(spark, map(brute.tokens, LINES))}
    assert rows(
        run_requests(requests, datasets, target), "request_id", "reason", "n_itemsets"
    ) == [
        (1, None, 10),
        (2, None, 0),
        (3, "unknown dataset", None),
        (4, "min_support is not in (0, 1]", None),
    ]
    assert read_part_lines(f"{target}/shop/request_id=1") == PAIRS_AT_HALF_SUPPORT
    assert Path(f"{target}/shop/request_id=2").is_dir()


def test_pattern_lines_are_merged_and_indexed_per_run(spark, tmp_path):
    valid = [(1, 7, "[b, a] : \t2"), (2, 7, "[a, b] : \t5"), (3, 8, "[a] : \t9")]
    # Synthetic corrupt records.
    malformed = [(4, 8, "[a"), (5, 8, None)]
    lines = create_small_dataframe(
        spark, valid + malformed, "line_id long, run_id long, line string"
    )
    saved_files.merge_pattern_lines(lines, str(tmp_path / "merged"))
    saved_files.index_pattern_lines(lines, str(tmp_path / "indexed"))
    assert read_part_lines(tmp_path / "merged/itemsets/run_id=7") == ["[a, b] : \t5"]
    assert read_part_lines(tmp_path / "indexed/by_item/run_id=8") == ["a\t([a] : 9)"]
    quarantine_df = spark.read.parquet(str(tmp_path / "merged/quarantine"))
    assert rows(quarantine_df, "line_id", "reason") == [
        (4, "line is malformed"),
        (5, "line is null"),
    ]


def test_export_scans_writes_baskets_and_quarantines_invalid_rows(spark, target):
    scans = [
        (1, "b"),
        (1, "a"),
        (1, "b"),
        (2, "a"),
        (2, "b"),
        (2, "a b"),
        (3, ""),
        (None, "a"),
    ]
    export_scans(
        create_small_dataframe(spark, scans, "basket_id long, item string"), target
    )
    assert read_part_lines(f"{target}/baskets") == ["a b", "a b"]
    assert rows(spark.read.parquet(f"{target}/quarantine"), "basket_id", "reason") == [
        (None, "basket_id is null"),
        (2, "item holds white space"),
        (3, "item is null or empty"),
    ]
