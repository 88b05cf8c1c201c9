"""Tests for source file validation and scans. The malformed files are synthetic."""

from collections import Counter
from datetime import datetime
from itertools import pairwise

import pytest

from tests.awkward import TRACKING_HEADER, generate_edge_case_tables
from tests.compare import assert_same_rows
from tests.file_makers import (
    build_csv,
    build_rows_xml,
    build_workbook,
    build_workbook_from_xml,
)
from tests.plain_files import filter_accepted_files, read_reference_files, standard_name
from tests.tables import LARGE_INPUT_CONF, create_df, read_rows, settings, write_tables
from waybill.functions.delimited import NULL_TOKENS
from waybill.sources import queries
from waybill.sources.scans import scan
from waybill.sources.specs import EVENTS, INVOICES, ORDERS, SOURCES, TRACKING
from waybill.sources.validation import validate_files

SCANS = {
    ORDERS: queries.scan_order_exports,
    EVENTS: queries.scan_event_exports,
    TRACKING: queries.scan_tracking_workbooks,
    INVOICES: queries.scan_invoice_exports,
}
EVENT_HEADER = ",".join(EVENTS.required_headers)
ORDER_HEADER = ",".join(ORDERS.required_headers)
BOM = "\N{BYTE ORDER MARK}"
EDGE_CASE_TEXTS = {
    EVENTS: [
        "",
        BOM,
        "\n\n",
        EVENT_HEADER,
        EVENT_HEADER.lower(),
        f" {EVENT_HEADER}\n1",
        f'{BOM}\r\n\n{EVENT_HEADER}\r\n\r\n1,2\n\n \n,,,,,\n""\n{EVENT_HEADER}\n{BOM}3',
        f'{EVENT_HEADER}\n"a\n\nb","c,""d""\r\n",""," NA","NA",""""\n12" pipe,3" pipe,x"\n007',
        f" vbeln ,,{EVENT_HEADER},TANUM,(Vorga),größe\nleft,x,1,2,3,4,5,6,7,8,9\n",
    ],
    ORDERS: [
        ORDER_HEADER,
        f"{ORDER_HEADER}\r\n",
        f"{ORDER_HEADER}\r\n\r\n1\n2\n",
        f"{ORDER_HEADER}\n \t\N{IDEOGRAPHIC SPACE}\n1\n2\n",
        f"{ORDER_HEADER}\n,,,",
        f'{ORDER_HEADER}\n"Order\nnumber",Day\n\n1\nOrder number,Day\n',
        f"{ORDER_HEADER}\n1,01.03.2024\n2,02.03.2024\n",
    ],
}
EDGE_CASE_WORKBOOKS = [
    {"Shipments": [TRACKING_HEADER]},
    {"shipments": [], "Remarks": []},
    {"Shipments": [], "Notes": []},
    {"Shipments": [[], TRACKING_HEADER, ["1"]], "Notes": []},
    {"Shipments": [TRACKING_HEADER], "Notes": []},
    {
        "Notes": [TRACKING_HEADER, ["not a shipment"]],
        "Shipments": [
            [None, "status", *TRACKING.required_headers, "Remark"],
            [
                "no header",
                "leftmost",
                17,
                " Heron\r\n",
                45463.25,
                None,
                "",
                "N/A",
                "hidden",
            ],
            [],
            [*[None] * 9, "only a remark"],
            ["", ""],
        ],
    },
]


def make_landing_files(contents, first_id=0):
    """Build a landing_files row for each (source, bytes) pair, each with its own drop ID."""
    return [
        (file_id, file_id, source.file_name, datetime(2025, 1, 1), content)
        for file_id, (source, content) in enumerate(contents, start=first_id)
    ]


@pytest.fixture(scope="module")
def edge_dir(tmp_path_factory):
    contents = [
        (source, text.encode())
        for source, texts in EDGE_CASE_TEXTS.items()
        for text in texts
    ]
    for inline in (True, False):
        contents += [
            (TRACKING, build_workbook(sheets, inline)) for sheets in EDGE_CASE_WORKBOOKS
        ]
    files = generate_edge_case_tables()["landing_files"] + make_landing_files(
        [*contents, (TRACKING, b"")], 100
    )
    return write_tables(tmp_path_factory.mktemp("edges"), {"landing_files": files})


@pytest.fixture(scope="module", params=["medium_dir", "edge_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def files(data_dir):
    return read_reference_files(data_dir)


def test_validation(spark, data_dir, files):
    results = {
        (file.drop_id, file.source): (file.outcome, file.missing) for file in files
    }
    accepted = {file.drop_id for file in filter_accepted_files(files)}
    expected = [
        (
            drop,
            source.name,
            *results.get((drop, source), ("missing_file", [])),
            drop in accepted,
        )
        for drop in {row[1] for row in read_rows(data_dir, "landing_files")}
        for source in SOURCES
    ]
    assert_same_rows(queries.validate_source_files(spark, data_dir), expected)


@pytest.mark.parametrize("source", SCANS, ids=lambda source: source.name)
def test_scan(spark, data_dir, files, source):
    expected = [
        (file.file_id, record_no, *record)
        for file in files
        if file.source is source
        for record_no, record in enumerate(file.records, start=1)
    ]
    scanned_df = SCANS[source](spark, data_dir)
    assert scanned_df.columns == ["file_id", "record_no", *source.columns]
    assert_same_rows(scanned_df, expected)


def test_header_normalization(spark, data_dir, files):
    file_counts = Counter()
    collision_counts = Counter()
    for file in filter(lambda file: file.outcome == "ok", files):
        names = [standard_name(header) for header in file.header if header]
        for header in set(filter(None, file.header)):
            name = standard_name(header)
            key = (
                file.source.name,
                header,
                name,
                header in file.source.required_headers,
            )
            file_counts[key] += 1
            collision_counts[key] += names.count(name) > 1
    expected = [
        (*key, count, collision_counts[key]) for key, count in file_counts.items()
    ]
    assert_same_rows(queries.normalize_headers(spark, data_dir), expected)


def test_header_changes(spark, data_dir, files):
    expected = []
    for source in SOURCES:
        drop_headers = sorted(
            (file.drop_id, list(dict.fromkeys(filter(None, file.header))))
            for file in files
            if file.source is source and any(file.header)
        )
        for (previous_drop, old), (drop, new) in pairwise(drop_headers):
            added = sorted(set(new) - set(old))
            removed = sorted(set(old) - set(new))
            common_columns = [name for name in old if name in new]
            is_reordered = common_columns != sorted(common_columns, key=new.index)
            if added or removed or is_reordered:
                expected.append(
                    (source.name, drop, previous_drop, added, removed, is_reordered)
                )
    with settings(spark, LARGE_INPUT_CONF):
        assert_same_rows(queries.header_changes(spark, data_dir), expected)


def test_null_tokens(spark, data_dir, files):
    file_ids = {}
    for file in files:
        for column, value in (
            cell for row in file.written for cell in zip(file.source.columns, row)
        ):
            if value in NULL_TOKENS:
                file_ids.setdefault((file.source.name, column, value), []).append(
                    file.file_id
                )
    expected = [(*key, len(ids), len(set(ids))) for key, ids in file_ids.items()]
    assert_same_rows(queries.null_token_audit(spark, data_dir), expected)


def test_million_character_field_is_not_truncated(spark):
    text = 'a,"b"\r\n' * 150_000
    content = build_csv([EVENTS.required_headers, ["1", text, "after"]])
    row = scan(
        create_df(spark, make_landing_files([(EVENTS, content)]), "landing_files"),
        EVENTS,
    ).first()
    assert (row.vbeln == text, row.lgnum) == (True, "after")


def test_workbook_row_numbers_are_preserved_across_pages(spark):
    rows = [[f"SH-{record_no}", record_no] for record_no in range(1, 25_001)]
    content = build_workbook({"Shipments": [TRACKING_HEADER, *rows], "Notes": []})
    scanned_df = scan(
        create_df(spark, make_landing_files([(TRACKING, content)]), "landing_files"),
        TRACKING,
    )
    assert_same_rows(scanned_df.select("shipment_ref", "record_no"), rows)


def test_rich_text_runs_are_concatenated_without_phonetic_guides(spark):
    shared_xml = (
        "<si><r><t>鳶</t></r><r><t>便_x000D_</t></r><rPh><t>トビビン</t></rPh></si>"
    )
    unnumbered_row = '<row><c><v>7</v></c><c/><c t="s"><v>0</v></c></row>'
    sheets = {
        "Shipments": build_rows_xml([TRACKING_HEADER]) + unnumbered_row,
        "Notes": "",
    }
    files_df = create_df(
        spark,
        make_landing_files([(TRACKING, build_workbook_from_xml(sheets, shared_xml))]),
        "landing_files",
    )
    scanned_df = scan(files_df, TRACKING).select(
        "record_no", "shipment_ref", "order_ref", "carrier"
    )
    assert_same_rows(scanned_df, [(1, "7", None, "鳶便\r")])


def test_sheet_with_malformed_last_row_is_unreadable_and_yields_no_rows(spark):
    rows_xml = (
        build_rows_xml([TRACKING_HEADER, *[["SH-1"]] * 30_000]) + "<row><c></row>"
    )
    content = build_workbook_from_xml({"Shipments": rows_xml, "Notes": ""})
    files_df = create_df(
        spark, make_landing_files([(TRACKING, content)]), "landing_files"
    )
    assert validate_files(files_df).first().outcome == "unreadable"
    assert scan(files_df, TRACKING).isEmpty()
