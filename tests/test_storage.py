"""Tests for sinks, upsert tables and the scratch directory."""

import csv
import json
import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from shelfpulse.queries.health import baseline_health_report
from shelfpulse.runtime import filesystem, scratch
from shelfpulse.runtime.session import run_concurrently
from shelfpulse.sources import sinks
from shelfpulse.sources.stored import UpsertTable

COLUMNS = {"key": "string", "value": "int"}


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Fragments for building synthetic edge-case strings.
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "NA",
        "null",
        "\x00",
        "é",
        "😍",
        "\ufeff",
    ]
    rng = random.Random(3)

    def random_text():
        return "".join(rng.choices(tokens, k=rng.randint(0, 5))) or None

    rows = [
        (random_text(), i, rng.choice([None, 0.1 + 0.2, -1e-300, 1e22]), random_text())
        for i in range(1_500)
    ]
    df = spark.createDataFrame(
        rows, "first string, number bigint, measure double, last string"
    )
    saved_df = sinks.write_csv(df, str(tmp_path / "table"))
    assert [tuple(row) for row in saved_df.orderBy("number").collect()] == rows


def test_report_is_standard_csv_sorted_by_quality_score(spark, small_dir, tmp_path):
    stale_file = tmp_path / "baseline_report" / "part-stale.csv"
    stale_file.parent.mkdir()
    stale_file.write_text("left by an earlier run")
    report_df = baseline_health_report(spark, small_dir, str(tmp_path))
    scores = []
    for part_path in sorted(stale_file.parent.glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            scores += [
                float(record["quality_score"]) for record in csv.DictReader(csv_file)
            ]
    assert not stale_file.exists()
    assert len(scores) == report_df.count() and scores == sorted(scores, reverse=True)


def test_missing_report_raises_clear_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no health report"):
        sinks.read_report(spark, str(tmp_path / "report"))


def test_sink_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not an output")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match=r"notes\.txt"):
            sinks.write_parquet(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "not an output"


def test_json_document_is_written_as_single_file(spark, tmp_path):
    for run_id in (1, 2):
        sinks.write_json_document(
            spark.range(1).select(F.struct(F.lit(run_id).alias("n")).alias("run")),
            str(tmp_path),
        )
    (json_path,) = tmp_path.glob("*.json")
    assert json.loads(json_path.read_text()) == {"run": {"n": 2}}


def test_upserts_deletions_and_snapshots(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        COLUMNS,
        ["key"],
        keep=F.col("value") > 0,
        batches_per_snapshot=2,
    )
    batches = [
        {"a": 1, None: 1},
        {"a": 2, "b": 1},
        {"b": 0},
        {None: 3},
        {"b": 5, "a": 0},
    ]
    expected_states = [{}]
    assert table.last_batch() is None and table.read().count() == 0
    for batch_id, changes in enumerate(batches):
        table.upsert(
            spark.createDataFrame(list(changes.items()), "key string, value int"),
            batch_id,
        )
        expected_states.append(
            {
                key: value
                for key, value in (expected_states[-1] | changes).items()
                if value
            }
        )
        assert dict(table.read().collect()) == expected_states[-1]
    assert sorted(path.name for path in (tmp_path / "snapshots").iterdir()) == [
        "batch=1",
        "batch=3",
    ]
    assert dict(table.read(before=3).collect()) == expected_states[3]


def test_uncommitted_batch_is_ignored_and_can_be_rewritten(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), COLUMNS, ["key"])
    for batch_id, row in enumerate([("a", 1), ("b", 2)]):
        table.upsert(spark.createDataFrame([row], "key string, value int"), batch_id)
    (tmp_path / "changes" / "batch=1" / "_SUCCESS").unlink()
    assert dict(table.read().collect()) == {"a": 1}
    table.upsert(
        spark.createDataFrame([("c", 3)], "key string, value int"),
        table.last_batch() + 1,
    )
    assert dict(table.read().collect()) == {"a": 1, "c": 3}


def test_materialize_writes_to_shared_directory(spark):
    shared_uri = Path(spark.conf.get(scratch.CHECKPOINT_SETTING)).as_uri()
    assert all(
        file.startswith(shared_uri)
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_shared_directory_raises():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_folder(mock_spark)


def test_incomplete_report_raises_instead_of_reading_as_empty(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(FileNotFoundError, match="unfinished"):
        sinks.read_report(spark, str(tmp_path))


def test_upsert_table_lists_batch_directories_only_once(spark, tmp_path, monkeypatch):
    table = UpsertTable(spark, str(tmp_path), COLUMNS, ["key"], batches_per_snapshot=2)
    for batch_id in range(3):
        table.upsert(spark.sql(f"SELECT 'a' AS key, {batch_id} AS value"), batch_id)
        monkeypatch.setattr(filesystem, "child_names", None)
    assert table.read(before=3).collect() == [("a", 2)]


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    def list_scratch_tables():
        return set(Path(scratch.get_shared_folder(spark)).glob("shelfpulse/scratch-*"))

    def run_job():
        first_df, second_df = run_concurrently(
            spark, [lambda: scratch.materialize(spark.range(2))] * 2
        )
        return first_df.union(second_df)

    initial_tables = list_scratch_tables()
    with scratch.scratch_scope(spark):
        assert scratch.materialize_and_clean_up(spark, run_job).count() == 4
        assert len(list_scratch_tables() - initial_tables) == 1
    assert list_scratch_tables() == initial_tables
