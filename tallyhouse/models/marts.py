"""The three governed monthly marts.

Each is built in two steps: aggregate a fact into additive monthly totals, then derive ratios and
balances from them. Incremental and streaming jobs maintain the totals and reuse the second step.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import metrics
from tallyhouse.functions.dates import (
    Calendar,
    fiscal_quarter_label,
    date_key_to_month_start,
)
from tallyhouse.functions.money import to_money, money_sum, sum_money
from tallyhouse.models.facts import claim_fact, with_amounts, with_date_id
from tallyhouse.models.staging import Staging
from tallyhouse.operators.frames import drill_across, union_by_name
from tallyhouse.operators.periods import (
    fill_missing_periods,
    growth_pct,
    period_window,
    opening_balance,
    running_balance,
)
from tallyhouse.session import materialize

REVENUE_MART = "mart_revenue_summary"
SUBSCRIPTION_MART = "mart_subscription_metrics"
WARRANTY_MART = "mart_warranty_rate"
MARTS = (REVENUE_MART, SUBSCRIPTION_MART, WARRANTY_MART)


def aggregate_by_month(fact: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate a fact by the month of its ``date_id``, excluding rows outside the calendar."""
    return (
        fact.groupBy(F.expr("date_id div 100").alias("_month"))
        .agg(
            date_key_to_month_start(F.min("date_id")).alias("month_start"), *aggregates
        )
        .filter("month_start IS NOT NULL")
        .drop("_month")
    )


def sales_aggregates(units: str = "quantity") -> list[Column]:
    """Return aggregate expressions for revenue, cogs and units_sold.

    Unknown totals stay null so that data quality controls can detect them.
    """
    return [
        money_sum("revenue").alias("revenue"),
        money_sum("cogs").alias("cogs"),
        F.sum(units).alias("units_sold"),
    ]


def monthly_sales(order_fact: DataFrame) -> DataFrame:
    return aggregate_by_month(order_fact, *sales_aggregates())


def build_revenue_mart(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute gross profit, margin and growth for each month in ``sales``.

    Growth uses lags of 1 and 12 rows. Months without sales have no row, so a lag that spans a gap
    compares against an older month than the column name implies.
    """
    window = period_window(by=by)
    return sales.select(
        *by,
        "month_start",
        fiscal_quarter_label("month_start").alias("fiscal_period"),
        "revenue",
        "cogs",
        to_money(F.expr("revenue - cogs")).alias("gross_profit"),
        metrics.gross_margin_pct().alias("gross_margin_pct"),
        "units_sold",
        growth_pct("revenue", 1, window).alias("revenue_mom_pct"),
        growth_pct("revenue", 12, window).alias("revenue_yoy_pct"),
    )


def subscription_movement_aggregates() -> list[Column]:
    """Return aggregate expressions for new_subscribers, churned_subscribers and mrr_change.

    The counts are of events, not distinct customers.
    """
    return [
        F.count_if(metrics.is_signup()).alias("new_subscribers"),
        F.count_if(metrics.is_cancel()).alias("churned_subscribers"),
        sum_money("mrr_delta").alias("mrr_change"),
    ]


def aggregate_monthly_movements(subscription_fact: DataFrame) -> DataFrame:
    return aggregate_by_month(subscription_fact, *subscription_movement_aggregates())


def build_subscription_mart(
    movements: DataFrame, calendar: Calendar, by: Sequence[str] = ()
) -> DataFrame:
    """Compute monthly subscribers, recurring revenue and churn, including months without events.

    Balances start at 0 on the calendar's first day. MRR is an operating metric, not recognized
    revenue.
    """
    window = period_window(by=by)
    net_new = F.expr("new_subscribers - churned_subscribers")
    balances = fill_missing_periods(movements, calendar.months(), by=by).select(
        *by,
        "month_start",
        "new_subscribers",
        "churned_subscribers",
        opening_balance(net_new, window).alias("active_subscribers_bom"),
        running_balance(net_new, window).alias("active_subscribers_eom"),
        to_money(running_balance("mrr_change", window)).alias("mrr"),
    )
    return balances.withColumns(
        {
            "arr": metrics.annual_recurring_revenue(),
            "churn_rate_pct": metrics.churn_rate_pct(),
        }
    )


def claim_count_aggregates() -> list[Column]:
    """Return aggregate expressions for warranty_claims and return_claims.

    Claims that reference unknown orders are included.
    """
    return [
        F.count_if(metrics.is_warranty()).alias("warranty_claims"),
        F.count_if(metrics.is_return()).alias("return_claims"),
    ]


def build_warranty_mart(sales: DataFrame, claim_fact: DataFrame) -> DataFrame:
    """Compare claims filed with units sold for each month in ``sales``."""
    return with_claims(sales.select("month_start", "units_sold"), claim_fact)


def with_claims(sales: DataFrame, claim_fact: DataFrame) -> DataFrame:
    """Add claim counts by filing month and the warranty rate to monthly ``sales``."""
    return with_monthly_claims(sales, aggregate_monthly_claims(claim_fact))


def aggregate_monthly_claims(claim_fact: DataFrame) -> DataFrame:
    return aggregate_by_month(claim_fact, *claim_count_aggregates())


def with_monthly_claims(sales: DataFrame, claims: DataFrame) -> DataFrame:
    """Like ``with_claims``, but for claims that are already aggregated by month."""
    flagged_sales = sales.withColumn("has_sales", F.lit(True))
    return (
        drill_across([flagged_sales, claims], ["month_start"])
        .filter("has_sales")
        .drop("has_sales")
        .fillna(0, ["warranty_claims", "return_claims"])
        .withColumn("warranty_rate_pct", metrics.warranty_rate_pct())
    )


class Marts:
    """Builds the marts directly from staging, skipping the customer key join they don't need.

    The marts are lazy and read only rows within the calendar. With ``read_orders_once``, a single
    scan of all orders instead materializes both monthly sales and the ``order_total`` for controls.
    """

    def __init__(
        self, staging: Staging, calendar: Calendar, read_orders_once: bool = False
    ) -> None:
        self._staging = staging
        self._calendar = calendar
        self._read_orders_once = read_orders_once

    @cached_property
    def order_total(self) -> DataFrame:
        """One row with total ``revenue`` of all order lines, including any outside the calendar."""
        return self._order_sums.filter("is_total").select("revenue")

    @cached_property
    def sales(self) -> DataFrame:
        if self._read_orders_once:
            return self._order_sums.filter("is_total IS NULL").drop("is_total")
        return monthly_sales(self._order_lines(self._calendar))

    def revenue(self) -> DataFrame:
        return build_revenue_mart(self.sales)

    def subscriptions(self) -> DataFrame:
        events = with_date_id(
            self._staging.events(self._calendar), "event_date", self._calendar
        )
        return build_subscription_mart(
            aggregate_monthly_movements(events), self._calendar
        )

    def warranty(self) -> DataFrame:
        return build_warranty_mart(self.sales, self._claims())

    def revenue_and_warranty(self) -> DataFrame:
        """Combine the revenue and warranty marts in a plan that aggregates orders only once."""
        return with_claims(self.revenue(), self._claims())

    def by_name(self, names: Sequence[str] = MARTS) -> dict[str, DataFrame]:
        builders = dict(zip(MARTS, (self.revenue, self.subscriptions, self.warranty)))
        return {name: builders[name]() for name in names}

    @cached_property
    def _order_sums(self) -> DataFrame:
        """Materialized monthly sales and grand total revenue.

        Each is aggregated independently from the order lines, so an error in one can't cancel out
        during reconciliation. They share only the deduplication shuffle.
        """
        lines = self._order_lines()
        total = lines.agg(
            money_sum("revenue").alias("revenue"), F.lit(True).alias("is_total")
        )
        return materialize(union_by_name([monthly_sales(lines), total]))

    def _claims(self) -> DataFrame:
        return claim_fact(self._staging.claims(self._calendar), self._calendar)

    def _order_lines(self, date_range: Calendar | None = None) -> DataFrame:
        lines = self._staging.orders(date_range)
        return with_amounts(with_date_id(lines, "order_date", self._calendar))
