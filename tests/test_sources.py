"""Tests for text file ingestion, keyed tables and scratch storage."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.checks import collect_sorted_rows
from tests.made_up import make_df, make_telemetry_df, write_files
from wearwatch.operators.parsing import parse_labels, parse_readings
from wearwatch.plans import ingest
from wearwatch.schema import SchemaError
from wearwatch.session import run_concurrently
from wearwatch.sources import storage, text_files
from wearwatch.sources.tables import read_table, read_telemetry, write_table
from wearwatch.sources.text_files import Delivery, DeliveryError

KEY_VALUE_SCHEMA = "k bigint, v string"


def make_failing_df(spark):
    return spark.range(0, 4, 1, 2).selectExpr(
        "id AS k", "IF(id = 3, raise_error('lost'), 'x') AS v"
    )


def test_prepare_reads_text_files_and_is_idempotent(spark, tmp_path):
    input_dir = tmp_path / "files"
    output_dir = str(tmp_path / "out")
    # Synthetic files that deliberately include a header and an unparseable label.
    contents = {
        "a/train_north001.txt": "unit cycle\n1 1 0 0 0 1  \n1 2 0 0 0 9  \r\n\n1 4 0 0 0 3  \n1 2 0 0 0 2",
        "b/test_north001.txt": "1 1 0 0 0 4  \n2 1 0 0 0 x  \n3 1 0 0 0 2  \n",
        "RUL_north001.txt": "12 \n\nsoon \n",
        "readme.txt": "1 1 this is no telemetry\n",
    }
    write_files(input_dir, contents)

    ingest.prepare_model_input(spark, str(input_dir), output_dir)
    prepared = ingest.prepare_model_input(spark, str(input_dir), output_dir)

    assert collect_sorted_rows(prepared) == [
        (1, False, 1, 1, 3, pytest.approx([-1.224745])),
        (1, False, 1, 2, 2, [0]),
        (1, False, 1, 4, 0, pytest.approx([1.224745])),
        (1, True, 1, 1, 12, pytest.approx([2.449490])),
        (1, True, 2, 1, None, [None]),
        (1, True, 3, 1, None, [0]),
    ]
    assert collect_sorted_rows(read_table(spark, f"{output_dir}/quarantine")) == [
        ("a/train_north001.txt", 1, False, "unit cycle")
    ]
    assert collect_sorted_rows(read_table(spark, f"{output_dir}/unlisted_files")) == [
        ("readme.txt",)
    ]
    assert collect_sorted_rows(
        read_table(spark, f"{output_dir}/unreadable_labels")
    ) == [(1, 2, "soon")]
    assert collect_sorted_rows(
        read_table(spark, f"{output_dir}/scaler"), "sensor", "mean"
    ) == [("sensor_1", 2)]


def test_manifest_takes_precedence_over_file_names(spark, tmp_path):
    # Synthetic files with deliberately misleading names.
    contents = {
        "site [a]/100% + é{x}.log.gz": "1 1 5\n1 2 5\n2 1\nheader\n",
        "train_9.txt": "7\nsoon\n",
        "empty": "",
        "test_9.txt": "1 1 5\n",
    }
    entries = zip(contents, (3, 3, 4), ("train", "labels", "test"))
    manifest = [
        {"path": path, "fleet_id": fleet_id, "kind": kind}
        for path, fleet_id, kind in entries
    ]
    input_dir = write_files(tmp_path / "in box", contents)
    output_dir = str(tmp_path / "out")
    assert collect_sorted_rows(
        ingest.ingest_files(spark, input_dir, output_dir, manifest)
    ) == [
        ("empty", "loaded", 4, "test", 0, 0, 0),
        (manifest[0]["path"], "loaded", 3, "train", 3, 2, 70),
        ("test_9.txt", "unlisted", None, None, None, None, None),
        ("train_9.txt", "loaded", 3, "labels", 2, 2, 1),
    ]
    assert collect_sorted_rows(read_table(spark, f"{output_dir}/quarantine")) == [
        (manifest[0]["path"], 3, False, "header")
    ]


def test_file_discovery_loads_compressed_files_and_reports_unrecognized_names(
    spark, tmp_path
):
    input_dir = write_files(
        tmp_path / "files",
        {"train_FD003.txt.gz": "1 1 5\n", "train_FD002_a.txt": "1 1 6\n"},
    )
    assert collect_sorted_rows(
        ingest.ingest_telemetry(spark, input_dir, str(tmp_path)),
        "fleet_id",
        "op_setting_1",
    ) == [(3, 5)]
    assert collect_sorted_rows(read_table(spark, f"{tmp_path}/unlisted_files")) == [
        ("train_FD002_a.txt",)
    ]


@pytest.mark.parametrize(
    ("claims", "message"),
    [
        (
            None,
            "Both train_north007.txt and train_south007.txt claim to be the train file of fleet 7",
        ),
        (
            [("train_north007.txt", "test"), ("train_south007.txt", "test")],
            "the test file of fleet 1",
        ),
        (
            [("train_north007.txt", "test"), ("train_north007.txt", "train")],
            "listed twice",
        ),
        ([("train_east007.txt", "train")], "train_east007.txt is absent"),
        ([("train_north007.txt", "RUL")], "one of the kinds"),
    ],
)
def test_rejects_invalid_delivery_before_writing_output(
    spark, tmp_path, claims, message
):
    input_dir = write_files(
        tmp_path / "files",
        {"train_north007.txt": "1 1 5\n", "train_south007.txt": "1 1 6\n"},
    )
    manifest = claims and [
        {"path": path, "fleet_id": 1, "kind": kind} for path, kind in claims
    ]
    with pytest.raises(DeliveryError, match=message):
        ingest.ingest_files(spark, input_dir, str(tmp_path / "out"), manifest)
    assert not (tmp_path / "out").exists()


def test_preserves_line_order_when_file_spans_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    (tmp_path / "RUL_1.txt").write_text("".join(f"{n} \n" for n in range(1, 1001)))
    (tmp_path / "train_1.txt").write_text(
        "".join(f"1 {n % 3} {n}\n" for n in range(600))
    )
    delivery = Delivery.survey(session, str(tmp_path))
    lines = delivery.lines(["labels"])
    assert lines.rdd.getNumPartitions() > 5
    assert collect_sorted_rows(parse_labels(lines), "unit_id", "rul") == [
        (n, n) for n in range(1, 1001)
    ]
    readings = parse_readings(delivery.lines(["train"]))
    assert collect_sorted_rows(readings, "cycles", "op_setting_1") == [
        (0, 597),
        (1, 598),
        (2, 599),
    ]


def test_large_archived_file_is_restored_in_segments(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "LINES_PER_SEGMENT", 10)
    archive = spark.range(1, 121).selectExpr(
        "-4L AS fleet_id", "id AS line_no", "string(id) AS line_text"
    )
    text_files.restore_files(archive.orderBy("line_text"), str(tmp_path))
    assert len(list(tmp_path.glob("*/segment=*/*.txt"))) == 13
    labels = parse_labels(Delivery.survey(spark, str(tmp_path)).lines(["labels"]))
    assert collect_sorted_rows(labels, "fleet_id", "unit_id", "rul") == [
        (-4, n, n) for n in range(1, 121)
    ]


def test_small_archived_files_are_restored_at_full_parallelism_without_splitting(
    spark, tmp_path
):
    archive = spark.range(60).selectExpr(
        "id % 20 AS fleet_id", "60 - id AS line_no", "string(id) AS line_text"
    )
    text_files.restore_files(archive, str(tmp_path))
    files = list(tmp_path.glob("*/segment=*/*.txt"))
    assert sorted((file.parts[-3], file.read_text()) for file in files) == sorted(
        (f"file=RUL_{fleet_id}.txt", f"{fleet_id + 40}\n{fleet_id + 20}\n{fleet_id}\n")
        for fleet_id in range(20)
    )
    partition_ids = {file.name.split("-")[1] for file in files}
    assert len(partition_ids) == spark.sparkContext.defaultParallelism


def test_schema_error_lists_each_mismatch(spark, tmp_path):
    df = make_telemetry_df(spark, sensor_1=[1]).selectExpr(
        "* EXCEPT (sensor_2, cycles)", "'1' AS cycles", "0 AS extra"
    )
    df.write.parquet(str(tmp_path / "t"))
    with pytest.raises(
        SchemaError,
        match="sensor_2 is missing; cycles is string, not bigint; extra is unexpected",
    ):
        read_telemetry(spark, str(tmp_path / "t"))


def test_reads_use_latest_successful_run_and_writes_preserve_earlier_runs(
    spark, tmp_path
):
    output_dir = str(tmp_path)
    table_path = str(tmp_path / "t")
    with pytest.raises(Exception, match="lost"):
        write_table(make_failing_df(spark), output_dir, "t")
    (tmp_path / "t/run-000001").mkdir(parents=True, exist_ok=True)
    with pytest.raises(FileNotFoundError):
        read_table(spark, table_path)
    first_run_df = write_table(
        make_df(spark, KEY_VALUE_SCHEMA, (1, "a")), output_dir, "t"
    )
    with pytest.raises(Exception, match="lost"):
        write_table(make_failing_df(spark), output_dir, "t")
    assert collect_sorted_rows(read_table(spark, table_path)) == [(1, "a")]
    write_table(make_df(spark, KEY_VALUE_SCHEMA, (2, "b")), output_dir, "t")
    assert (
        collect_sorted_rows(read_table(spark, table_path)),
        collect_sorted_rows(first_run_df),
    ) == ([(2, "b")], [(1, "a")])


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_scope_df = storage.materialize(spark.range(3))
    initial_paths = set(checkpoint_dir.iterdir())
    with storage.scratch_scope():
        run_concurrently(spark, [lambda: storage.materialize(outer_scope_df)])
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert (
        set(checkpoint_dir.iterdir()) == initial_paths and outer_scope_df.count() == 3
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
