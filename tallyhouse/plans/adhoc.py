"""Read-only SQL for analysts over any layer of the warehouse."""

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.controls.rules import Relations
from tallyhouse.functions.dates import Calendar
from tallyhouse.models.lineage import build_lazy_relations
from tallyhouse.models.staging import Staging
from tallyhouse.plans.warehouse import register_temp_views
from tallyhouse.policy import REPORTING_CALENDAR

# Aggregate order lines before joining so that large accounts don't skew the joins.
TOP_CUSTOMERS_SQL = """
    WITH spend AS (
        SELECT customer_id,
               count(*) AS order_lines,
               CAST(coalesce(sum(revenue), 0) AS decimal(18, 2)) AS revenue
        FROM fct_orders
        GROUP BY customer_id
    ),
    leaders AS (
        SELECT spend.*, dim_customer.geo_id
        FROM spend JOIN dim_customer USING (customer_id)
        WHERE is_current
        ORDER BY revenue DESC, customer_id
        LIMIT 20
    )
    SELECT row_number() OVER (ORDER BY revenue DESC, customer_id) AS place,
           customer_id, country, order_lines, revenue
    FROM leaders LEFT JOIN dim_geo USING (geo_id)
    ORDER BY place
"""


class NotAQuery(ValueError):
    """Raised when the SQL text is not a single, well-formed query."""


def run_query(spark: SparkSession, relations: Relations, sql: str) -> DataFrame:
    """Register ``relations`` as temp views and run the query ``sql`` against them.

    Spark's grammar allows only a query inside parentheses, so parenthesizing the text rejects any
    data-modifying statement at parse time. This prevents accidental writes; only storage
    permissions can stop a malicious user.
    """
    register_temp_views(relations)
    try:
        return spark.sql(f"(\n{sql.strip().rstrip(';')}\n)")
    except ParseException as error:
        raise NotAQuery(
            f"only a single, well-formed query is allowed: {error}"
        ) from error


def adhoc_query(
    spark: SparkSession,
    data_dir: str,
    sql: str = TOP_CUSTOMERS_SQL,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Query the warehouse's relations without building it. Defaults to the top customers query."""
    return run_query(
        spark, build_lazy_relations(Staging(spark, data_dir), calendar), sql
    )
