"""Sales credited to employees. Self-service sales and unknown employees are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, when

from spinledger.functions.numbers import as_double, or_zero, sum_columns
from spinledger.operators.graphs import ancestors
from spinledger.operators.ranking import dense_rank_small
from spinledger.plans.sales import (
    get_line_load,
    aggregate_per_invoice,
    priced_lines,
    revenue_by,
)
from spinledger.sources.store import Source, Store, open_store


def employee_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all employees by credited revenue, with their invoice and distinct buyer counts."""
    store = open_store(spark, source)
    # The distinct count keeps state for every (employee, buyer) pair, so partition by both keys.
    credited_invoices = get_line_load(store).deal(
        _credited_invoices(store), "employee_id", "customer_id"
    )
    employee_totals = credited_invoices.groupBy("employee_id").agg(
        *sum_columns("revenue"),
        count("*").alias("n_invoices"),
        count_distinct("customer_id").alias("n_buyers"),
    )
    return (
        store["employee"]
        .select("employee_id", "name")
        .join(employee_totals, "employee_id", "left")
        .withColumns({name: or_zero(name) for name in employee_totals.columns[1:]})
        .withColumn("rnk", dense_rank_small("revenue"))
        .withColumn("revenue", as_double("revenue"))
    )


def employee_team_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Roll revenue up the reporting hierarchy to give each manager's team total.

    A team is the employee plus all direct and indirect reports. Each member is counted once, even
    if the hierarchy contains a cycle.
    """
    store = open_store(spark, source)
    employees = store["employee"]
    employee_revenue = revenue_by(
        _credited_invoices(store), col("employee_id").alias("node")
    )
    own_revenue = when(col("node") == col("ancestor"), col("revenue"))
    team_totals = (
        ancestors(employees, "employee_id", "reports_to")
        .join(employee_revenue, "node", "left")
        .groupBy(col("ancestor").alias("employee_id"))
        .agg(
            count("*").alias("team_size"),
            or_zero(F.sum(own_revenue)).cast("double").alias("own_revenue"),
            or_zero(F.sum("revenue")).cast("double").alias("team_revenue"),
        )
    )
    return employees.select("employee_id", "name").join(team_totals, "employee_id")


def _credited_invoices(store: Store) -> DataFrame:
    """Return ``revenue`` per employee and invoice, with the invoice's ``customer_id``."""
    credited_lines = priced_lines(store).filter(isnotnull("employee_id"))
    invoice_customers = store["invoice"].select("invoice_id", "customer_id")
    invoice_revenue = aggregate_per_invoice(
        credited_lines, store, *sum_columns("revenue"), by=["employee_id"]
    )
    return invoice_revenue.join(
        get_line_load(store).deal(invoice_customers, "invoice_id"), "invoice_id"
    )
