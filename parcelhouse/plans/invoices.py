"""Monthly invoices for corporate billing, with contradictory shipments held back for review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.operators.facts import hot_ids, spread_join

CORPORATE = "Corporate Billing"


def _one_value(column: str) -> str:
    return f"(count({column}) = count(*) and min({column}) = max({column}))"


def billing_lines(shipments: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per shipment that touches corporate billing; ``reason`` tells why it can't be billed, NULL if it can.

    The versions of a shipment are its rows on its latest transaction date. They are reduced to their distinct
    values before any join, and frequent payment and customer ids are spread over many tasks.
    """
    versions = shipments.where("shipment_id is not null and transaction_date is not null").groupBy(
        "shipment_id", "transaction_date", "customer_id", "payment_id", "total_amount").agg(
        F.max("is_cancelled").alias("cancelled"))
    paid = payments.groupBy(F.col("payment_id").alias("__bk")).agg(
        F.expr(f"bool_or(payment_method <=> '{CORPORATE}')").alias("corporate"),
        F.expr(f"bool_and(payment_method <=> '{CORPORATE}')").alias("only_corporate"),
        F.expr(f"{_one_value('payment_status')} or count(payment_status) = 0").alias("one_status"),
        F.min("payment_status").alias("payment_status"))
    hot = hot_ids(versions, ["payment_id", "customer_id"])
    known = spread_join(versions, paid, "payment_id", hot["payment_id"])
    days = known.groupBy("shipment_id", "transaction_date").agg(
        F.max("corporate").alias("corporate"), F.min("customer_id").alias("customer_id"),
        F.min("total_amount").alias("total_amount"), F.min("payment_status").alias("payment_status"),
        F.expr(f"""case when not {_one_value('customer_id')} then 'several_customers'
                        when not {_one_value('payment_id')} then 'several_payments'
                        when not {_one_value('total_amount')} then 'several_amounts'
                        when bool_or(cancelled) then 'cancelled'
                        when not bool_and(only_corporate) then 'other_payment_method'
                        when not bool_and(one_status) then 'several_payment_statuses' end""").alias("reason"))
    others = [c for c in days.columns if c != "shipment_id"]
    latest = days.groupBy("shipment_id").agg(F.max(F.struct(*others)).alias("v")).select("shipment_id", "v.*")
    masters = customers.select(F.col("customer_id").alias("__bk"), F.lit(True).alias("known_customer")).distinct()
    return spread_join(latest.where("corporate"), masters, "customer_id", hot["customer_id"]).select(
        "shipment_id", "customer_id", F.trunc("transaction_date", "month").alias("invoice_month"), "total_amount",
        "payment_status", F.expr("coalesce(reason, if(known_customer, null, 'unknown_customer'))").alias("reason"))


def invoices(lines: DataFrame) -> DataFrame:
    """One invoice per customer and month over billable lines; what is not 'Paid' counts as unpaid."""
    unpaid = F.expr("if(payment_status <=> 'Paid', 0, total_amount)")
    return lines.groupBy("customer_id", "invoice_month").agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"),
        F.sum(unpaid).cast("decimal(28,2)").alias("unpaid_amount"))
