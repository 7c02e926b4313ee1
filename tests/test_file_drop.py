"""Tests for one-off file drop reconciliation. The corrupted files are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

from feedloom.cli import main
from feedloom.operators.inventory.changes import (
    detect_source_changes,
    file_fingerprints,
)
from feedloom.plans.file_drop import FileDropJob
from feedloom.queries import files
from tests.builders import (
    at_hour,
    make_catalog_xml,
    make_feed_file,
    make_table_df,
    make_catalog_record,
    make_feed_row,
    make_zip,
)


def test_reconcile_drop_writes_reports_and_blocks_export_on_duplicate_ids(
    spark, tmp_path, caplog
):
    drop_dir = tmp_path / "drop"
    home_dir = str(tmp_path / "home")
    accented_feed = make_feed_file(
        "source_b", [make_feed_row(1), make_feed_row(2, description="è")]
    )
    contents = {
        "source_a/_one.csv": make_feed_file(
            "source_a", [make_feed_row(1, qty=-2), make_feed_row(None)]
        ).encode(),
        "source_a/two 2.csv": make_feed_file(
            "source_a", [make_feed_row(2), make_feed_row(None)]
        ).encode("utf-16"),
        "source_b/all.txt": accented_feed.encode("latin-1"),
        "source_b/empty.txt": b"",
        "catalog/good.zip": make_zip(
            make_catalog_xml([make_catalog_record(2), make_catalog_record(3)])
        ),
        "catalog/cut.zip": make_zip(make_catalog_xml([make_catalog_record(4)])[:-1]),
    }
    for name, content in contents.items():
        (drop_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (drop_dir / name).write_bytes(content)
    command = ["reconcile-drop", str(drop_dir), "--home", home_dir]
    job = FileDropJob(spark, home_dir)

    assert main(command, spark) == 0
    export_df = job.export().select("description", "availability_status")
    assert export_df.collect() == [
        (None, "unknown"),
        ("è", "in_stock"),
        (None, "low_stock"),
    ]
    assert ("Source A", 4, 1, 2, 1) in job.report("quality_summary").collect()
    assert [row.status for row in job.report("unreadable_archives").collect()] == [
        "malformed_xml"
    ]
    assert (
        job.report("coverage_summary").count()
        == job.report("availability_summary").count()
        == 3
    )

    (drop_dir / "source_b/again.txt").write_text(
        make_feed_file("source_b", [make_feed_row(2)])
    )
    assert main(command, spark) == 1
    assert "Source B failed" in caplog.text
    assert ("Source B", 3, 1, 0, 0) in job.report("quality_summary").collect()
    assert job.export().inputFiles() == export_df.inputFiles()


def test_detects_changes_between_consecutive_listings(spark):
    listings = {
        2: {"a": (b"1", 0), "b": (b"22", 0)},
        5: {"a": (b"1", 0.0001), "b": (b"22", 0), "c": (None, 0)},
        6: {"a": (b"1", 1), "b": (b"3", 0)},
        9: {"a": (None, 1)},
    }
    rows = [
        {
            "listing_no": listing_no,
            "file_path": path,
            "file_bytes": content,
            "modified_at": at_hour(hour),
        }
        for listing_no, entries in listings.items()
        for path, (content, hour) in entries.items()
    ]
    landed_df = make_table_df(
        spark, "landed_files", [row | {"file_id": n} for n, row in enumerate(rows)]
    )
    assert sorted(detect_source_changes(file_fingerprints(landed_df)).collect()) == [
        (2, "a", "added", 1, True),
        (2, "b", "added", 2, True),
        (5, "a", "unchanged", 0, False),
        (5, "b", "unchanged", 0, False),
        (6, "a", "touched", 0, True),
        (6, "b", "changed", -1, True),
        (9, "a", "removed", -1, True),
        (9, "b", "removed", -1, True),
    ]
