"""Names, layouts and columns of a delivery's four source files and the two lookup tables."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Source:
    """Specification of a source file. `name` is also the name of its target raw table."""

    name: str
    extension: str
    # Headers that must be present, matched exactly.
    required_headers: tuple[str, ...]
    # Raw table columns. Columns missing from a file are loaded as null.
    columns: tuple[str, ...]
    has_description_row: bool = False
    # Required workbook sheets. The first contains the records.
    sheets: tuple[str, ...] = ()

    @property
    def file_name(self) -> str:
        return f"{self.name}.{self.extension}"

    @property
    def opening_records(self) -> int:
        """Return the number of header and description rows before the data."""
        return 2 if self.has_description_row else 1


def _names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


ORDERS = Source(
    "sap_sales_orders",
    "csv",
    _names("VBELN ERDAT KUNNR MATNR KWMENG WERKS VDATU EDATU VSBED LPRIO AUFT_STATUS"),
    _names("vbeln erdat kunnr matnr kwmeng werks vdatu edatu vsbed lprio auft_status"),
    has_description_row=True,
)
EVENTS = Source(
    "sap_ewm_warehouse_events",
    "csv",
    _names("TANUM VBELN LGNUM VORGA CONFIRM_TS MENGE_CONF"),
    _names("tanum vbeln lgnum vorga confirm_ts menge_conf"),
)
TRACKING = Source(
    "transportation_tracking",
    "xlsx",
    (
        "Shipment Ref",
        "Carrier",
        "Ship Date",
        "Planned Delivery Date",
        "Actual Delivery Date",
        "Freight Cost (JPY)",
        "Status",
    ),
    _names(
        "shipment_ref order_ref carrier ship_date planned_delivery_date actual_delivery_date "
        "freight_cost_jpy status destination_city service_level tracking_number"
    ),
    sheets=("Shipments", "Notes"),
)
INVOICES = Source(
    "carrier_invoices",
    "csv",
    _names("BELNR LIFNR VBELN_REF BUDAT RECHNUNGSDATUM WRBTR WAERS"),
    _names(
        "belnr lifnr vbeln_ref budat rechnungsdatum wrbtr waers bukrs gjahr blart zlsch mwskz sgtxt"
    ),
)
SOURCES = (ORDERS, EVENTS, TRACKING, INVOICES)
CSV_SOURCES = tuple(source for source in SOURCES if not source.sheets)

# Lookup table columns. The first column is the join key.
LOOKUPS = {
    "carrier_mapping": _names(
        "raw_carrier_name standard_carrier_code standard_carrier_name active_flag"
    ),
    "warehouse_mapping": _names(
        "raw_warehouse_code standard_warehouse_id warehouse_name region_site_type"
    ),
}
