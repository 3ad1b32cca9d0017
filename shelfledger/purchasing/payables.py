"""Accounts payable ageing."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    datediff,
    explode,
    expr,
    greatest,
    last_day,
    least,
    lit,
    sequence,
    when,
)

from shelfledger.functions.money import exact_sum, reported
from shelfledger.functions.periods import Period, month_start


def aged_payables(invoices: DataFrame, period: Period) -> DataFrame:
    """Return each vendor's outstanding balance at every month end in the period, by ageing bucket.

    Each invoice is exploded only to the month ends at which it was open, avoiding a calendar join.
    """
    first_month = month_start(greatest("invoice_date", lit(period.first_day)))
    cutoff_date = least("pay_date", lit(period.last_day + timedelta(days=1)))
    last_month = add_months(month_start(cutoff_date), -1)
    open_months = when(
        first_month <= last_month,
        sequence(first_month, last_month, expr("INTERVAL 1 MONTH")),
    )
    open_invoices = invoices.filter("invoice_date IS NOT NULL").withColumn(
        "month", explode(open_months)
    )
    age_days = datediff(last_day("month"), "invoice_date")

    def sum_dollars_if(condition: Column) -> Column:
        return reported(exact_sum(when(condition, col("dollars"))))

    return open_invoices.groupBy(
        "vendor_number", last_day("month").alias("month_end")
    ).agg(
        count("*").alias("open_invoices"),
        F.max(age_days).alias("oldest_days"),
        reported(exact_sum("dollars")).alias("open_dollars"),
        sum_dollars_if(age_days <= 30).alias("dollars_0_30"),
        sum_dollars_if(age_days.between(31, 60)).alias("dollars_31_60"),
        sum_dollars_if(age_days > 60).alias("dollars_over_60"),
    )
