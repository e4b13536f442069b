"""Table browsing jobs over the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.jobs.warehouse import landing
from tripmart.operators import tables
from tripmart.sources.tables import LANDING_KEY, TRIP_TABLES, read_table
from tripmart.sources.warehouse import Warehouse

# Ties in landing-table pages and previews are broken by the key, then the
# load and row ids, so every page is stable.
LANDING_ORDER = [LANDING_KEY, "_dlt_load_id", "_dlt_id"]

# A question over the warehouse tables: revenue and trips per payment
# category, with the vendor's name.
REVENUE_BY_CATEGORY_QUERY = """
SELECT p.payment_category,
       v.vendor_name,
       count(*) AS trips,
       CAST(sum(CAST(t.total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM landed_trips t
LEFT JOIN payment_codes p ON t.payment_type = p.payment_type_code
LEFT JOIN vendor_codes v ON t.vendor_id = v.vendor_id
WHERE t.total_amount > :min_total
GROUP BY p.payment_category, v.vendor_name
"""


def table_page(spark: SparkSession, data_dir: str, order_by: str = "total_amount", descending: bool = True,
               limit: int = 100, offset: int = 1000) -> DataFrame:
    """One page of the landing table by total amount, highest first."""
    return tables.page(landing(spark, data_dir), order_by, descending, limit, offset, LANDING_ORDER)


def table_filter(spark: SparkSession, data_dir: str, filters: dict | None = None) -> DataFrame:
    """Landing rows of pickup zone 132 paid by card (code 1)."""
    chosen = filters if filters is not None else {"pu_location_id": 132, "payment_type": 1}
    return tables.equals_filters(landing(spark, data_dir), chosen)


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table of the data set with its column and row counts."""
    return tables.inventory({name: read_table(spark, data_dir, name) for name in TRIP_TABLES})


def table_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The landing table's columns with types and row count; its first n
    rows in key order are written beside them."""
    result = tables.preview(landing(spark, data_dir), LANDING_ORDER, n)
    Warehouse.for_run(spark, "table_preview").write(result.rows, "preview_rows")
    return result.columns


def adhoc_sql(spark: SparkSession, data_dir: str, query: str = REVENUE_BY_CATEGORY_QUERY,
              args: dict | None = None) -> DataFrame:
    """A read-only query over the landing table and the code lists."""
    views = {name: read_table(spark, data_dir, name)
             for name in ["landed_trips", "payment_codes", "rate_codes", "vendor_codes"]}
    return tables.run_read_only_sql(spark, query, views, args if args is not None else {"min_total": 0})
