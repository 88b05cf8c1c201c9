"""Tests that large files split across tasks match whole-file reads. All files are synthetic."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from tests.awkward import TRACKING_HEADER
from tests.compare import assert_same_rows
from tests.file_makers import build_workbook
from tests.plain_files import ReferenceFile
from tests.tables import LARGE_INPUT_CONF, create_df, settings
from waybill.cli import main
from waybill.plans.ingest import ingest
from waybill.settings import WHOLE_FILE_BYTES
from waybill.sources import audits, large_csv, scans
from waybill.sources.folders import read_deliveries
from waybill.sources.specs import CSV_SOURCES, EVENTS, INVOICES, ORDERS, TRACKING
from waybill.sources.validation import validate_drops

# Raw CSV fields, including quoting. Several look like the start or end of another field when a
# line is parsed in isolation.
FIELDS = (
    "",
    "007",
    "運賃😀",
    '12" pipe',
    '""',
    '"a,b"',
    '"two\r\nlines"',
    '"\n"',
    '"ends in a comma,\n,"',
    '"""\n""\n\n"""',
    '"' + "longer than a chunk\n" * 12 + '"',
)
SMALL_BLOCK_CONF = {
    WHOLE_FILE_BYTES.name: "1000",
    "spark.sql.files.maxPartitionBytes": "9000",
}


def export(source, num_records, seed=0):
    rng = random.Random(seed)
    text = ",".join(source.required_headers) + '\r\n"a description\nof two lines"\n'
    for _ in range(num_records):
        text += ",".join(rng.choices(FIELDS, k=3)) + rng.choice(["\n", "\r\n", "\n\n"])
    return (text + "no,line,end").encode("utf-8-sig")


def parse_reference_records(source, content):
    return ReferenceFile(0, 0, None, content, source).records


@pytest.mark.parametrize("source", [ORDERS, EVENTS], ids=lambda source: source.name)
def test_large_file_scan_is_parallel_and_preserves_record_numbers(
    spark, source, monkeypatch
):
    monkeypatch.setattr(scans, "PAGE_RECORDS", 7)
    contents = [export(source, 400), export(source, 2)]
    files = [
        (n, n, source.file_name, None, content) for n, content in enumerate(contents)
    ]
    expected = [
        (file_id, file_id, record_number, *record)
        for file_id, content in enumerate(contents)
        for record_number, record in enumerate(
            parse_reference_records(source, content), start=1
        )
    ]
    with settings(spark, LARGE_INPUT_CONF):
        scanned_df = scans.scan(create_df(spark, files, "landing_files"), source)
        rows = scanned_df.withColumn("task", spark_partition_id()).collect()
    assert_same_rows([row[:-1] for row in rows], expected)
    assert len({row.task for row in rows if row.file_id == 0}) == 8


def write_inbox(inbox_dir, contents):
    for (drop_dir, name), content in contents.items():
        Path(inbox_dir, drop_dir).mkdir(parents=True, exist_ok=True)
        Path(inbox_dir, drop_dir, name).write_bytes(content)
    return str(inbox_dir)


def test_chunked_read_matches_whole_file_validation_scan_and_ingest(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(large_csv, "CHUNK_LINES", 3)
    valid_csv = export(EVENTS, 600, seed=1)
    bom_lines = "\n\N{BYTE ORDER MARK}1,NA".encode() * 9
    accepted = {
        ORDERS.file_name: export(ORDERS, 300) + b"\r",
        EVENTS.file_name: b"\n" * 7 + valid_csv[3:] + bom_lines + b"\n",
        INVOICES.file_name: export(INVOICES, 1)
        + b'\n"never closed\n'
        + b'1,"",3\n' * 500,
        TRACKING.file_name: build_workbook(
            {"Shipments": [TRACKING_HEADER], "Notes": []}
        ),
    }
    contents = {("drop + 1", name): content for name, content in accepted.items()} | {
        ("2", EVENTS.file_name): valid_csv[3:20_000] + b"\xff" + valid_csv[20_000:],
        ("2", ORDERS.file_name): export(ORDERS, 200).replace(b"\r\n", b"\n\n", 1),
        ("2", INVOICES.file_name): valid_csv,
    }
    inbox = write_inbox(tmp_path / "in box", contents)
    whole_df = read_deliveries(spark, inbox)
    with settings(spark, SMALL_BLOCK_CONF):
        chunked_df = read_deliveries(spark, inbox)

    assert chunked_df.agg(F.max(length("content"))).first()[0] < 2000
    for audit in (
        audits.manifest,
        validate_drops,
        audits.header_spellings,
        audits.null_tokens,
    ):
        assert_same_rows(audit(chunked_df), audit(whole_df))
    for source in CSV_SOURCES:
        assert_same_rows(scans.scan(chunked_df, source), scans.scan(whole_df, source))
    assert_same_rows(
        ingest(chunked_df, store).select("files_loaded", "bytes_landed"),
        [(1, len(content)) for content in accepted.values()],
    )
    expected_events = parse_reference_records(EVENTS, accepted[EVENTS.file_name])
    assert_same_rows(store.read("raw", EVENTS.name), expected_events)
    for _ in range(2):
        assert main(["restore", store.root, f"{tmp_path}/out box"]) == 0
    assert {
        file.name: file.read_bytes() for file in tmp_path.glob("out box/1/*")
    } == accepted


def test_similar_directories_get_distinct_drop_ids_or_raise(spark, tmp_path):
    drop_ids = {
        "2025-1-11": 20250111,
        "2025-11-1": 20251101,
        "2024/03": 202403,
        "2025/03": 202503,
    }
    inbox = write_inbox(
        tmp_path, {(drop_dir, "a b.csv"): b"x" for drop_dir in drop_ids}
    )
    write_inbox(tmp_path, {("drop-7", "empty file"): b""})
    files = read_deliveries(spark, inbox).collect()
    assert {file.drop_id for file in files} == {*drop_ids.values(), 7}
    assert len({file.file_id for file in files}) == 5
    write_inbox(tmp_path, {("delivery 07", "notes"): b"x"})
    with pytest.raises(ValueError, match="would both be drop 7"):
        read_deliveries(spark, inbox)
