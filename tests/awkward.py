"""Small edge-case tables. All values, including the corrupt files, are synthetic test data.

Every column contains nulls and malformed text, and some rows are duplicated. Keys are skewed: one
order, one shipment reference and one customer each account for about a third of their table's rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tests.file_makers import build_csv, build_workbook
from waybill.models.intermediate import STEPS
from waybill.sources.specs import EVENTS, INVOICES, ORDERS, TRACKING

SKEWED_ORDER_ID = "0099000001"
TRACKING_HEADER = (
    "Shipment Ref",
    "Order Ref",
    "Carrier",
    "Ship Date",
    "Planned Delivery Date",
    "Actual Delivery Date",
    "Freight Cost (JPY)",
    "Status",
    " destination city",
    "Service Level",
    "Tracking Number",
)
CARRIERS = [
    ("Heron", "HRN", "Heron Freight", "Y"),
    ("HERON", "HRN", "Heron Freight", "N"),
    ("Kite Lines", "KTL", None, None),
    ("トビ便", "TOB", "Tobi", "Y"),
    ("Pickup", None, None, "Y"),
    ('Wren, "Ltd."\r\n', "", "", " "),
]
WAREHOUSES = [
    ("0100", "W1", "North", "North / Hub"),
    ("100", "W2", None, None),
    ("0200", "W3", "South B", ""),
    ("0250", "W3", "South A", "South /\nDepot"),
    ("0300", None, "Closed", None),
]
CARRIER_CSV_LINES = [
    "Carrier spellings",
    "raw_carrier_name,standard_carrier_code,standard_carrier_name,active_flag",
    "Heron,AAA,Heron Freight,Y",
    "Heron,HRN,Heron Freight,N",
    "Heron,HRN,Heron Freight,Y",
    "heron,HRN,Heron Freight,",
    "Kite Lines,KTZ,,Y",
    "Kite Lines,KTA,Kite,Y",
    '"Kite, ""K""",KTZ,"",Y',
    "Pickup,,,Y",
    "Tie,B,Two,Y",
    "Tie,A,One,Y",
    "too,many,fields,in,here",
    "",
    ",X,No spelling,Y",
]


class _RowGenerator(random.Random):
    def mostly(self, typical: object, *edge_cases: object) -> object:
        return self.choice((None, *edge_cases)) if self.random() < 0.15 else typical

    def day(self) -> date:
        return date(2024, 10, 20) + timedelta(self.randrange(110))

    def order_id(self) -> str | None:
        typical = f"010{self.randrange(3)}0000{self.randrange(40):02}"
        if self.random() < 0.33:
            return SKEWED_ORDER_ID
        return self.mostly(typical, "", typical[1:], "7", "é", "😀")

    def reference(self) -> str | None:
        number = (
            7
            if self.random() < 0.33
            else self.randrange(3) * 100_000 + self.randrange(40)
        )
        return self.mostly(
            f"{self.choice(['SH-', 'SH', ''])}{number}", "TBD", "", "SH-007", "１２"
        )

    def dotted(self, day: date) -> str | None:
        short_date = f" {day.day}.{day.month}.{day.year} "
        return self.mostly(
            f"{day:%d.%m.%Y}", short_date, "31.02.2024", "00.00.0000", str(day), ""
        )

    def number(self, value: int) -> str | None:
        return self.mostly(
            str(value), f" {value}.000 ", "2.5", "-2.5", "0", "1,200", "5-", "1E+2"
        )

    def sheet_day(self, day: date) -> str | None:
        excel_serial = (day - date(1899, 12, 30)).days
        typical = self.choice(
            [
                f"{day:%m/%d/%Y}",
                f"{day.year}/{day.month}/{day.day}",
                f"{excel_serial}.25",
            ]
        )
        kanji_date = f"{day.year}年{day.month}月{day.day}日"
        rare_formats = (
            str(day),
            f"{day} 00:00:00",
            f"{day:%d-%b-%Y}",
            f"{day:%Y%m%d}",
            kanji_date,
        )
        return self.mostly(
            typical, f" {typical} ", *rare_formats, "2/30/2024", "0", "3-Foo-2024"
        )

    def order(self) -> tuple:
        day = self.day()
        return (
            self.order_id(),
            self.dotted(day),
            self.mostly(
                self.choice(["chain", "C1", f"C{self.randrange(9)}"]), "", "ｚ", "😀"
            ),
            self.mostly(f"M{self.randrange(14)}"),
            self.number(self.randrange(3, 7)),
            self.mostly(self.choice(WAREHOUSES)[0], "0100 ", "9999"),
            self.dotted(day + timedelta(self.randrange(9))),
            self.dotted(day + timedelta(self.randrange(4))),
            self.mostly(self.choice(["10", "20"])),
            self.mostly("02"),
            self.mostly("OPEN", "N/A"),
        )

    def event(self) -> tuple:
        timestamp = (
            f"{self.day():%d.%m.%Y} {self.randrange(24)}:{self.randrange(0, 60, 3)}:00"
        )
        # DST transitions in New York: the first local time is nonexistent, the second ambiguous.
        dst_timestamps = ("10.03.2024 02:30:00", "03.11.2024 01:30:00")
        return (
            self.mostly(f"{self.randrange(30):012}"),
            self.order_id(),
            self.mostly(self.choice(["K1", "K2"]), "", "ｚ", "😀"),
            self.mostly(
                self.choice([*STEPS, "PICK_CONFIRM"]), "RELABEL", "load", "LOAD "
            ),
            self.mostly(
                timestamp,
                *dst_timestamps,
                *dst_timestamps,
                "1.1.2025 24:00:00",
                "1.1.2025 9:30",
            ),
            self.number(self.randrange(2, 6)),
        )

    def shipment(self) -> tuple:
        day, cost = self.day(), self.randrange(1000, 1010)
        return (
            self.reference(),
            self.order_id(),
            self.mostly(
                self.choice(CARRIERS)[0],
                "heron",
                "Herno",
                "kite line",
                "トビ　便",
                " ",
                "X",
            ),
            self.sheet_day(day),
            self.sheet_day(day + timedelta(2)),
            self.mostly(self.sheet_day(day + timedelta(self.randrange(-1, 6)))),
            self.mostly(
                f"¥{cost:,}",
                f"-{cost}",
                f"{cost}0",
                f"{cost}000",
                "0",
                f"￥{cost}",
                "¥ 0.5",
            ),
            self.mostly(
                self.choice(["Delivered", "In Transit"]), "delivered", "Delayed ", ""
            ),
            self.mostly(self.choice(["Ao", "Be", "Ce"]), "ao"),
            self.mostly("Express", "EXP"),
            self.mostly("T1", "T2\nleft at gate", "NULL"),
        )

    def invoice(self) -> tuple:
        day = self.day()
        return (
            self.mostly(f"{self.randrange(150):010}"),
            self.mostly(self.choice(["V1", "V2"]), ""),
            self.reference(),
            self.dotted(day + timedelta(self.randrange(70))),
            self.dotted(day),
            self.number(self.randrange(1000, 1004)),
            self.mostly("JPY", "USD"),
            *("2100", "2024", "KR", "U", "V1"),
            self.mostly(
                "Haulage", 'Run "A", late\r\n\r\nsee mail', "運賃", "nan", "N/A ", "-"
            ),
        )

    def rows(self, row_factory, count: int) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        rows += self.choices(rows, k=count // 8)
        return self.sample(rows, len(rows))

    def export(self, source, row_factory) -> bytes:
        header = [name.upper() for name in source.columns]
        description = [f"What {name} means" for name in source.columns]
        rows = [header, description][: source.opening_records] + self.rows(
            row_factory, 16
        )
        column_order = self.sample(range(len(source.columns)), len(source.columns))
        shuffled = [[*(row[i] for i in column_order), "extra"] for row in rows]
        format_flags = [self.random() < 0.5 for _ in range(2)]
        return build_csv(shuffled, self.choice(["\n", "\r\n"]), *format_flags)

    def drop(self) -> dict[str, bytes]:
        sheets = {
            "Notes": [["Note"]],
            "Shipments": [TRACKING_HEADER, *self.rows(self.shipment, 24)],
        }
        return {
            ORDERS.file_name: self.export(ORDERS, self.order),
            EVENTS.file_name: self.export(EVENTS, self.event),
            TRACKING.file_name: build_workbook(sheets, inline=self.random() < 0.5),
            INVOICES.file_name: self.export(INVOICES, self.invoice),
        }

    def landing_files(self) -> list[tuple]:
        drops = {drop_id: self.drop() for drop_id in (*range(1, 13), 5000)}
        del drops[2][INVOICES.file_name]
        drops[4][TRACKING.file_name] = drops[4][TRACKING.file_name][:-40]
        drops[6][EVENTS.file_name] += b"\x94\xf5"
        drops[7][ORDERS.file_name] = drops[1][ORDERS.file_name]
        drops[8]["carrier_invoices (1).csv"] = drops[8][INVOICES.file_name]
        drops[13] = {"handover.txt": b""}
        files = [
            (drop_id, *file) for drop_id, drop in drops.items() for file in drop.items()
        ]
        return [
            (
                file_id,
                drop_id,
                name,
                datetime(2025, 1, 1) + timedelta(self.randrange(9)),
                content,
            )
            for file_id, (drop_id, name, content) in enumerate(
                self.sample(files, len(files))
            )
        ]

    def user_event(self) -> tuple:
        return (
            self.mostly(self.randrange(12)),
            self.mostly(
                self.choice(["signup", "view", "click", "purchase", "error"]), "View"
            ),
            self.mostly(datetime(2024, 3, 10, 2, 30, 0, self.randrange(10**6))),
            self.mostly(self.random(), float("nan"), float("-inf")),
        )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    generator = _RowGenerator(seed)
    return {
        ORDERS.name: generator.rows(generator.order, 320),
        EVENTS.name: generator.rows(generator.event, 1200),
        TRACKING.name: generator.rows(generator.shipment, 320),
        INVOICES.name: generator.rows(generator.invoice, 200),
        "carrier_mapping": CARRIERS,
        "warehouse_mapping": WAREHOUSES,
        "carrier_mapping_sheet": list(enumerate(CARRIER_CSV_LINES, start=1)),
        "landing_files": generator.landing_files(),
        "events": generator.rows(generator.user_event, 160),
    }
