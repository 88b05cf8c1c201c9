"""Tests for the published staging views."""

import re

from tests.compare import assert_same_rows
from waybill.models.catalog import Models
from waybill.models.staging import render_staging_sql
from waybill.sources.specs import ORDERS


def test_orders_view_count_reads_only_id_column(spark, awkward_dir, capsys):
    view_df = spark.sql(
        render_staging_sql(
            spark, ORDERS, f"parquet.`{awkward_dir}/{ORDERS.name}.parquet`"
        )
    )
    view_df.groupBy().count().explain()
    assert re.findall(r"ReadSchema: (.*)", capsys.readouterr().out) == [
        "struct<vbeln:string>"
    ]
    staged_df = Models.open(spark, awkward_dir).stg_sales_orders
    assert view_df.dtypes == staged_df.dtypes
    assert_same_rows(view_df, staged_df)
