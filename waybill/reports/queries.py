"""Named report entry points, each computed from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.models.catalog import Models
from waybill.reports import finance, flow, kpis, lanes, service, sketches
from waybill.storage import Store


def kpi_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on-time rates, SLA compliance and late shipments per warehouse and order month."""
    return kpis.delivery(Models.open(spark, data_dir).deliveries)


def kpi_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pick, pack and processing time, productivity and order accuracy per warehouse."""
    models = Models.open(spark, data_dir)
    return kpis.warehouse(models.warehouse_work, models.dim_warehouse)


def kpi_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders and units issued per warehouse and day."""
    return kpis.throughput(Models.open(spark, data_dir).warehouse_work)


def kpi_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transit, total lead, order cycle and fulfillment time by warehouse and order month."""
    return kpis.lead_time(Models.open(spark, data_dir).journeys)


def kpi_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume and age of the unshipped backlog per warehouse."""
    return kpis.backlog(Models.open(spark, data_dir).deliveries)


def kpi_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report freight spend and shipping cost per order, by warehouse and order month."""
    return kpis.cost(Models.open(spark, data_dir).deliveries)


def kpi_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, on-time rate, transit time and freight cost per carrier."""
    return kpis.carrier(Models.open(spark, data_dir).deliveries)


def kpi_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipping performance per dispatch month and shipment status."""
    return kpis.shipping_performance(Models.open(spark, data_dir).deliveries)


def kpi_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the headline KPIs for every combination of warehouse, carrier and month."""
    cube = kpis.cube(Models.open(spark, data_dir).fact)
    return Store.at(spark, output_dir).write("marts", "kpi_cube", cube)


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each warehouse's backlog and its changes for every calendar day."""
    return flow.backlog_by_day(Models.open(spark, data_dir).deliveries)


def peak_work_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent orders per warehouse and day, for floor capacity planning."""
    return flow.work_in_progress(Models.open(spark, data_dir).warehouse_work)


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly order funnel, from entry through delivery and invoicing."""
    return flow.funnel(Models.open(spark, data_dir).fact)


def step_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transitions between consecutive scans to show wait times, rework and skipped steps."""
    return flow.transitions(Models.open(spark, data_dir).stg_warehouse_events)


def short_picked_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten materials by units short-picked in each warehouse."""
    return flow.top_short_picked_materials(Models.open(spark, data_dir).warehouse_work)


def rolling_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each carrier's rolling 28-day on-time rate alongside that of the prior 28 days."""
    return service.rolling_on_time_rate(Models.open(spark, data_dir).deliveries)


def customer_service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on-time in-full (OTIF) orders and total days late per customer."""
    return service.service_level_by_customer(Models.open(spark, data_dir).journeys)


def late_delivery_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute late deliveries to late dispatch, carrier delay or both."""
    return service.classify_late_deliveries(Models.open(spark, data_dir).deliveries)


def overdue_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List shipments past their planned date with no recorded delivery, for dispatch follow-up."""
    models = Models.open(spark, data_dir)
    return service.find_overdue_shipments(models.deliveries, models.orders)


def lane_carrier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by transit time on each warehouse-to-city lane."""
    return lanes.rank_carriers(Models.open(spark, data_dir).deliveries)


def adjusted_carrier_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report carrier transit times adjusted for lane mix."""
    return lanes.adjusted_transit(Models.open(spark, data_dir).deliveries)


def invoice_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shipment's invoiced amount with the freight cost on the tracking sheet."""
    models = Models.open(spark, data_dir)
    return finance.variance_by_shipment(
        models.stg_shipments, models.stg_carrier_invoices
    )


def uninvoiced_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-end accruals per carrier for shipped freight with no invoice posted yet."""
    models = Models.open(spark, data_dir).afresh()
    return finance.monthly_accruals(
        models.deliveries, models.stg_carrier_invoices, models.hot_references
    )


def invoice_lag_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each carrier's delivery-to-invoice lag curve, accounting for uninvoiced shipments."""
    models = Models.open(spark, data_dir)
    return finance.billing_lags(
        models.stg_shipments, models.stg_carrier_invoices, models.carrier_mapping
    )


def allocated_order_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each shipment's invoices across its orders so that order costs are additive."""
    models = Models.open(spark, data_dir)
    return finance.allocate_costs_by_order(models.stg_shipments, models.invoice_totals)


def consignment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders connected by split or shared shipments, counting freight and invoices once."""
    models = Models.open(spark, data_dir)
    return finance.group_consignments(models.stg_shipments, models.invoice_totals)


def freight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List freight cost outliers per carrier and warehouse."""
    return finance.find_freight_outliers(Models.open(spark, data_dir).deliveries)


def approx_lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 total lead time, per carrier and overall."""
    return sketches.lead_time_percentiles(Models.open(spark, data_dir).deliveries)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and material counts per warehouse."""
    return sketches.distinct_customers_and_materials(
        Models.open(spark, data_dir).orders
    )
