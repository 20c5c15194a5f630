"""Materialize reports from a published warehouse as tables for dashboard tools."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from marketmart.gold.star import Star
from marketmart.measures.cube import sales_cube
from marketmart.plans.warehouse import Warehouse
from marketmart.reports import customers, executive, logistics, sales, sellers
from marketmart.session import map_concurrently
from marketmart.sources.tables import LoadRecord

DASHBOARDS: dict[str, list[Callable[[Star], DataFrame]]] = {
    "executive": [
        executive.executive_kpis,
        executive.revenue_trend,
        executive.revenue_seasonality,
        executive.revenue_spike_days,
    ],
    "sales": [
        sales.category_revenue_vs_volume,
        sales.category_average_price,
        sales.top_products_with_ties,
        sellers.seller_revenue_by_place,
        sales_cube,
    ],
    "logistics": [
        logistics.delivery_time_by_state,
        logistics.punctuality_trend,
        logistics.estimate_accuracy,
        logistics.top_category_lateness,
        logistics.freight_by_distance_and_weight,
    ],
    "customers": [
        customers.review_distribution,
        customers.satisfaction_trend,
        customers.satisfaction_by_delivery_time,
        customers.satisfaction_by_state,
        customers.customer_cohort_retention,
    ],
}


def refresh_dashboards(
    warehouse: Warehouse, dashboards: Sequence[str] = ()
) -> dict[str, LoadRecord]:
    """Overwrite the tables in ``warehouse.reports`` for the given dashboards (all four by default).

    All reports read the same published snapshot, even if a rebuild publishes a new one during the refresh.
    """
    star = warehouse.star()
    reports = {
        report.__name__: report
        for name in dashboards or DASHBOARDS
        for report in DASHBOARDS[name]
    }
    folder = warehouse.reports
    return map_concurrently(
        warehouse.spark,
        lambda name: folder.overwrite(name, reports[name](star)),
        reports,
    )
