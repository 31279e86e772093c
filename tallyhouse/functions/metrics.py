"""Governed metric definitions shared by every mart, report and stream."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column, total
from tallyhouse.functions.money import multiply_money, sum_money, safe_pct

# Event and claim types. Matching is case- and whitespace-sensitive.
SIGNUP = "signup"
CANCEL = "cancel"
WARRANTY = "warranty"
RETURN = "return"

# Order lines with a zero or negative quantity or price are flagged but still included in totals.
INVALID_VALUE_CONDITION = "quantity <= 0 OR unit_price <= 0"


def line_revenue() -> Column:
    """Return quantity times unit price. The unit price is already net of discount."""
    return multiply_money("quantity", "unit_price")


def line_cogs() -> Column:
    """Return COGS using the unit cost at the time of sale, not the current standard cost."""
    return multiply_money("quantity", "unit_cost")


def sales_totals() -> list[Column]:
    """Return the order_lines, units_sold, revenue and cogs aggregates over order lines."""
    return [
        F.count("*").alias("order_lines"),
        total("quantity").alias("units_sold"),
        sum_money(line_revenue()).alias("revenue"),
        sum_money(line_cogs()).alias("cogs"),
    ]


def gross_margin_pct(
    revenue: ColumnOrName = "revenue", cogs: ColumnOrName = "cogs"
) -> Column:
    """Return hardware gross margin by order date. Apply to totals, as margins can't be averaged."""
    return safe_pct(as_column(revenue) - as_column(cogs), revenue)


def is_signup() -> Column:
    return F.col("event_type") == SIGNUP


def is_cancel() -> Column:
    return F.col("event_type") == CANCEL


def annual_recurring_revenue(mrr: ColumnOrName = "mrr") -> Column:
    return multiply_money(F.lit(12), mrr)


def churn_rate_pct() -> Column:
    """Return cancellations as a percentage of opening subscribers.

    The rate can exceed 100 if enough subscribers sign up and cancel within the same month.
    """
    return safe_pct("churned_subscribers", "active_subscribers_bom")


def is_warranty() -> Column:
    return F.col("claim_type") == WARRANTY


def is_return() -> Column:
    return F.col("claim_type") == RETURN


def warranty_rate_pct() -> Column:
    """Return warranty claims filed in a period as a percentage of units sold in that period."""
    return safe_pct("warranty_claims", "units_sold")
