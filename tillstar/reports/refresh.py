"""The end-to-end run: from the raw extracts to a published star and the nine standard reports."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.retail import line_revenue
from tillstar.operators.rows import union_by_name
from tillstar.plans.build import STAR_TABLES, publish_star, read_extracts
from tillstar.plans.runs import JobRun
from tillstar.plans.star import PublishedStar
from tillstar.reports import channels, months, pace, stores
from tillstar.session import run_in_parallel
from tillstar.sources.warehouse import Warehouse

# Each standard report, with the column whose sum serves as its control total.
STANDARD_REPORTS: dict[Callable[..., DataFrame], str | None] = {
    stores.stores_by_country: "total_no_stores",
    stores.top_localities: "total_no_stores",
    months.sales_by_month: "total_sales",
    channels.online_vs_offline: "number_of_sales",
    channels.sales_share_by_store_type: "total_sales",
    months.best_month_per_year: "total_sales",
    stores.staff_by_country: "staff_headcount",
    channels.country_sales_by_store_type: "total_sales",
    pace.time_between_sales: None,
}


class _SharedTotalsStar(PublishedStar):
    """The published star, on which both reports by type of store start from the same totals."""

    @cached_property
    def store_type_totals(self) -> DataFrame:
        """Each type's revenue in all and in the default country, and whether it sold there.

        That country gets a sum of its own, since grouping by country would multiply the groups.
        """
        at_home = F.col("country_code") == channels.DEFAULT_COUNTRY
        sales = self.product_sales(
            self.with_store(self.orders, "store_type", "country_code"),
            "store_type",
            home_units=F.sum(F.when(at_home, F.col("product_quantity"))),
            sold_at_home=F.bool_or(at_home),
        )
        return sales.groupBy("store_type").agg(
            F.sum("revenue").alias("revenue"),
            F.sum(line_revenue(F.col("home_units"), F.col("product_price"))).alias(
                "home_revenue"
            ),
            F.bool_or("sold_at_home").alias("sold_at_home"),
        )

    def revenue_by(self, store_column: str) -> DataFrame:
        if store_column != "store_type":
            return super().revenue_by(store_column)
        return self.store_type_totals.select("store_type", "revenue")

    def revenue_in(self, country: str) -> DataFrame:
        if country != channels.DEFAULT_COUNTRY:
            return super().revenue_in(country)
        return self.store_type_totals.where("sold_at_home").select(
            F.lit(country).alias("country_code"),
            "store_type",
            F.col("home_revenue").alias("revenue"),
        )


def refresh_warehouse_and_reports(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the star, register its tables as views, and store each report under its name.

    Returns every report's row count and control total. After a stop, calling it again redoes only
    what had not finished.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run = JobRun(warehouse, "refresh_warehouse_and_reports", data_dir)
    resumed = run.is_done("star")
    if not resumed:
        publish_star(
            warehouse, read_extracts(spark, data_dir), strict, run.mark("star")
        )
    warehouse.register_views(STAR_TABLES)
    star = _SharedTotalsStar(warehouse)

    def store(report: Callable[..., DataFrame]) -> None:
        name = report.__name__
        if not (resumed and run.is_done(name)):
            warehouse.commit(
                warehouse.stage(name, report(spark, star)), marks=run.mark(name)
            )

    # Each of these has few rows, takes a pass over all orders, and serves two reports.
    shared = [months.monthly_revenue(star).persist(), star.store_type_totals.persist()]
    try:
        run_in_parallel(spark, [partial(store, report) for report in STANDARD_REPORTS])
    finally:
        for totals in shared:
            totals.unpersist()
    run.finish()
    return union_by_name(
        _control_totals(warehouse, report.__name__, column)
        for report, column in STANDARD_REPORTS.items()
    )


def _control_totals(warehouse: Warehouse, report: str, column: str | None) -> DataFrame:
    values = F.col(column) if column else F.lit(None)
    return warehouse.read(report).agg(
        F.lit(report).alias("report"),
        F.count("*").alias("row_count"),
        F.sum(values.cast("decimal(38,2)")).cast("double").alias("total"),
    )
