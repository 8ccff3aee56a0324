"""Test table stores, exports, drop folder ingestion and the shared checkpoint directory."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.builders import table
from tests.support.compare import assert_same_rows, collect_rows
from tillwright import workspace
from tillwright.plans.files.notes import scan_text_query
from tillwright.plans.sales.summary import export_sales_summary
from tillwright.plans.weekly.cleaning import clean_weekly
from tillwright.plans.weekly.department_export import export_department_reports
from tillwright.sources import exports
from tillwright.sources.csv_tables import read_csv
from tillwright.sources.folders import NOTES, read_folder
from tillwright.sources.store import UNDATED, Store, by_month

JANUARY = date(2025, 1, 4)
FEBRUARY = date(2025, 2, 8)


def make_dated_df(spark, *rows):
    return spark.createDataFrame(list(rows), "day date, note string")


def test_replace_overwrites_or_clears_only_selected_partitions(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.load() as txn:
        txn.append(
            "notes",
            make_dated_df(spark, (JANUARY, "a"), (FEBRUARY, "b"), (None, "c")),
            by_month("day"),
        )
    snapshot_df = store.read("notes")
    with store.load() as txn:
        txn.replace(
            "notes",
            make_dated_df(spark, (FEBRUARY, "d")),
            by_month("day"),
            only=["2025-02-01", UNDATED],
        )
        txn.note("progress", [1, 2])

    reopened_store = Store(spark, tmp_path)
    assert reopened_store.note("progress") == [1, 2]
    assert_same_rows(reopened_store.read("notes"), [(JANUARY, "a"), (FEBRUARY, "d")])
    assert collect_rows(reopened_store.read("notes", ["2025-01-01", "1999-01-01"])) == [
        (JANUARY, "a")
    ]
    assert snapshot_df.count() == 3


def test_failed_transaction_commits_no_writes(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.load() as txn:
        txn.append("notes", make_dated_df(spark, (JANUARY, "a")))
    with pytest.raises(InterruptedError), store.load() as txn:
        txn.replace("notes", make_dated_df(spark, (JANUARY, "b")))
        txn.note("progress", 1)
        raise InterruptedError
    for reader in (store, Store(spark, tmp_path)):
        assert (reader.note("progress"), collect_rows(reader.read("notes"))) == (
            None,
            [(JANUARY, "a")],
        )


def test_unused_folders_contain_exactly_the_unreferenced_files(spark, tmp_path):
    store = Store(spark, tmp_path)
    for days in ((JANUARY, FEBRUARY), (FEBRUARY,)):
        with store.load() as txn:
            txn.replace(
                "notes",
                make_dated_df(spark, *[(day, "a") for day in days]),
                by_month("day"),
                only=["2025-02-01"],
            )
            txn.replace("numbers", spark.range(1))
    referenced_files = {
        Path(url.removeprefix("file://"))
        for name in store.tables
        for url in store.read(name).inputFiles()
    }
    unused_files = {
        file
        for folder in store.unused_folders()
        for file in Path(folder).rglob("*.parquet")
    }
    assert (
        unused_files
        and unused_files == set(tmp_path.rglob("*.parquet")) - referenced_files
    )


def test_compaction_rewrites_fragmented_partitions_and_preserves_rows(spark, tmp_path):
    store = Store(spark, tmp_path)
    rows = [(JANUARY, "a"), (JANUARY, "b"), (FEBRUARY, "c")]
    for row in rows:
        with store.load() as txn:
            txn.append("by_month", make_dated_df(spark, row), by_month("day"))
            txn.append("whole", make_dated_df(spark, row))
    store.compact(max_folders=1)
    assert [len(store.paths(name)) for name in store.tables] == [2, 1]
    for name in store.tables:
        assert_same_rows(store.read(name), rows)


def test_store_rejects_stale_writer_and_schema_mismatch(spark, tmp_path):
    store = Store(spark, tmp_path)
    stale_store = Store(spark, tmp_path)
    with store.load() as txn:
        txn.append("notes", make_dated_df(spark, (JANUARY, "a")))
    with pytest.raises(FileExistsError), stale_store.load():
        pass
    with pytest.raises(ValueError, match="don't fit"), store.load() as txn:
        txn.append("notes", spark.range(1))


def test_partial_sums_are_merged_when_limit_is_exceeded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillwright.sources.store.MAX_PARTIAL_SUMS", 2)
    store, snapshots = Store(spark, tmp_path), []
    for _ in range(4):
        with store.load() as txn:
            txn.accumulate(
                "sums", spark.range(3), lambda df: df.agg(F.sum("id").alias("id"))
            )
        snapshots.append(sorted(row.id for row in store.read("sums").collect()))
    assert snapshots == [[3], [3, 3], [9], [3, 9]]


def test_multi_file_export_sets_version_pointer_and_preserves_order(
    spark, as_if_large, tmp_path
):
    lines_df = table(
        spark,
        "till_lines",
        [{"product": "x" * (200 - n), "price": n} for n in range(200)],
    )
    exported_df = export_sales_summary(lines_df, str(tmp_path))
    assert [row.Revenue for row in exported_df.collect()] == list(range(199, -1, -1))
    assert (
        len(list((tmp_path / (tmp_path / "CURRENT").read_text().strip()).glob("*.csv")))
        > 1
    )


def test_summary_export_writes_single_sorted_csv(spark, tmp_path):
    (tmp_path / "lines.csv").write_text(
        "product,price,quantity\nChair,50,4\nTable,150,2\nLamp,30,5"
    )
    export_sales_summary(
        read_csv(spark, str(tmp_path / "lines.csv")), str(tmp_path / "out")
    )
    (part_file,) = Path(
        exports.get_current_version_path(spark, str(tmp_path / "out"))
    ).glob("*.csv")
    assert (
        part_file.read_bytes()
        == b"product,Revenue,Units Sold\nTable,300,2\nChair,200,4\nLamp,150,5\n"
    )


def test_csv_export_round_trips_arbitrary_text(spark, tmp_path):
    texts = [None, "", " ", " a ", '"', '""', 'a,"b"', "back\\slash\\", '\\"']
    texts += ["a\nb", "a\r\nb", "a\rb", "\n", "#a", "NA", "\t"]
    texts += ["\N{BYTE ORDER MARK}a", "\N{HERB}", "a\0b", "x" * 100_000]
    df = spark.createDataFrame(
        [(text, n, text) for n, text in enumerate(texts)], "a string, n int, b string"
    )
    exports.export_csv(df, str(tmp_path))
    assert_same_rows(exports.read_csv_export(spark, str(tmp_path), df.schema), df)


def test_export_is_partitioned_by_department_and_sorted_by_unrounded_net_sales(
    spark, as_if_large, tmp_path
):
    rows = [
        {"dept": "A/B", "subclass": str(n), "netsales": f"{n * 37 % 100 * 20}.1"}
        for n in range(100)
    ]
    rows += [
        {"dept": "", "subclass": "low", "netsales": "5.1"},
        {"dept": "", "subclass": "top", "netsales": "5.2"},
    ]
    export_department_reports(
        clean_weekly(table(spark, "weekly_revenue", rows)), str(tmp_path)
    )

    records_by_dept = {}
    for folder in Path(exports.get_current_version_path(spark, str(tmp_path))).glob(
        "dept_folder=*"
    ):
        lines_per_file = [
            part_file.read_text().splitlines()
            for part_file in sorted(folder.glob("*.csv"))
        ]
        records = [
            record for lines in lines_per_file for record in csv.DictReader(lines)
        ]
        (dept,) = {record["dept"] for record in records}
        records_by_dept[dept] = records
    assert [record["dtc_netsales"] for record in records_by_dept["A/B"]] == [
        f"{n * 20:,}" for n in range(99, -1, -1)
    ]
    assert [record["subclass"] for record in records_by_dept[""]] == ["top", "low"]


def test_rerun_replaces_export_only_on_success(spark, tmp_path):
    def run_export(text_col):
        exports.export_lines(
            spark.range(1, numPartitions=1).select(text_col.alias("text")),
            "text",
            str(tmp_path),
        )

    run_export(F.lit("first"))
    run_export(F.lit("second\r\nrun"))
    with pytest.raises(Exception, match="stopped"):
        run_export(F.raise_error("stopped").cast("string"))
    assert collect_rows(exports.read_line_export(spark, str(tmp_path))) == [
        ("second  run",)
    ]
    run_export(F.lit("third"))
    (part_file,) = Path(exports.get_current_version_path(spark, str(tmp_path))).glob(
        "*.txt"
    )
    assert part_file.read_bytes() == b"third\n"


def test_version_pointer_is_updated_on_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.exports.link./mounted", tmp_path.as_uri()
    )
    for text in ("first", "second"):
        exports.export_lines(
            spark.range(1).withColumn("text", F.lit(text)),
            "text",
            "viewfs://exports/mounted/out",
        )
    assert collect_rows(
        exports.read_line_export(spark, "viewfs://exports/mounted/out")
    ) == [("second",)]


def test_read_folder_reads_whole_files_with_special_characters_in_names(
    spark, tmp_path
):
    texts = {"plain.txt": "Revenue: 1200\nRevenue: 900", "a b+c%20.txt": "x\r\n"}
    texts |= {"empty 100%+.txt": "", "old/plain.txt": "\n"}
    (tmp_path / "revenue_notes" / "old").mkdir(parents=True)
    for name, text in texts.items():
        (tmp_path / "revenue_notes" / name).write_bytes(text.encode())
    # Synthetic bytes that are not valid UTF-8.
    (tmp_path / "revenue_notes" / "binary.txt").write_bytes(b"\xff\xfe")

    expected = [
        ("Revenue: 1200\nRevenue: 900", 26, 2),
        ("x\r\n", 3, 1),
        ("", 0, 0),
        ("\n", 1, 1),
    ]
    assert_same_rows(scan_text_query(spark, str(tmp_path)).drop("note_id"), expected)
    first_read, second_read = (
        collect_rows(
            read_folder(spark, str(tmp_path), NOTES).select("note_id", "file_name")
        )
        for _ in range(2)
    )
    assert len(dict(first_read)) == 5 and sorted(first_read) == sorted(second_read)
    assert {name for _, name in first_read} == {
        "binary.txt",
        *(Path(name).name for name in texts),
    }


def test_read_folder_includes_hidden_files_without_calling_input_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.range(0)), "inputFiles", None)
    names = [
        "a.txt",
        "_b.txt",
        ".c.txt",
        "_old/d.txt",
        "week 1%/.late/e.txt",
        "_week=2/f.txt",
        "_g=1.txt",
    ]
    for name in (*names, "_temporary/0/unfinished.txt", "_other.md"):
        (tmp_path / "a drop%" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "a drop%" / name).write_text(name)

    def read_contents(path: str) -> list[str]:
        return sorted(
            row.content
            for row in read_folder(
                spark, str(tmp_path / "a drop%" / path), NOTES
            ).collect()
        )

    assert read_contents("") == sorted(names)
    assert list(map(read_contents, ["a.txt", "_b.txt", "_old"])) == [
        ["a.txt"],
        ["_b.txt"],
        ["_old/d.txt"],
    ]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_DIR_KEY)
    df = workspace.materialize(spark.range(3))
    assert df.count() == 3 and all(checkpoint_dir in path for path in df.inputFiles())


def test_temporary_table_cleanup_preserves_tables_outside_scope(spark):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.short_lived_tables():
        temp_files = [
            Path(url.removeprefix("file://"))
            for url in workspace.materialize(outer_df).inputFiles()
        ]
        assert temp_files and all(file.exists() for file in temp_files)
    assert outer_df.count() == 3 and not any(file.exists() for file in temp_files)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_shared_folder(cluster_session)
