"""Claim lag: the time between the service date and receipt of a claim."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.dates import (
    start_of_day,
    month_label,
    month_start,
    calendar_month_diff,
)
from careframe.functions.numbers import MONEY_TOTAL, percent, sum_or_zero
from careframe.operators.percentiles import histogram_percentiles
from careframe.operators.subtotals import ROLLED_UP
from careframe.plans.definitions import (
    claim_lag_days,
    deduplicate_claims,
    default_run_date,
)
from careframe.sources.extracts import read_extract


def claim_lag_triangle(spark: SparkSession, source: str) -> DataFrame:
    """Build the claim lag triangle by payer, service month and lag in calendar months."""
    month_window = Window.partitionBy("payer", "month")
    cumulative_window = month_window.orderBy("lag_months")
    claim_count = F.sum("claim_count")
    return aggregate_claims_by_lag(read_extract(spark, source, "claims")).select(
        "payer",
        month_label("month").alias("service_month"),
        "lag_months",
        "claim_count",
        "amount",
        F.sum("amount")
        .over(cumulative_window)
        .cast(MONEY_TOTAL)
        .alias("cumulative_amount"),
        percent(
            claim_count.over(cumulative_window), claim_count.over(month_window)
        ).alias("complete_pct"),
    )


def approx_claim_lag_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute the 50th, 90th and 99th percentiles of claim lag in days by payer and procedure.

    Subtotal rows have a null procedure; the grand total also has a null payer. Percentiles come
    from a histogram of lag days, which is exact and smaller than a quantile sketch.
    """
    dimensions = ["payer", "procedure_code"]
    claims = read_extract(spark, source, "claims").where(
        filled("service_date", "procedure_code")
    )
    lags = deduplicate_claims(
        claims.withColumn("lag", claim_lag_days()), *dimensions, "lag"
    )
    report = histogram_percentiles(lags, dimensions, "lag", (50, 90, 99))
    return report.drop(ROLLED_UP).withColumnRenamed("value_count", "claim_count")


def outstanding_claims_estimate(
    spark: SparkSession, source: str, *, run_date: dt.date | None = None
) -> DataFrame:
    """Estimate the incurred but not reported (IBNR) claim amount per payer and service month.

    Applies the chain-ladder method to the lag triangle: each month is assumed to develop as the
    payer's earlier months did at the same age. Only calendar months that ended before
    ``run_date`` are used, and claims received before their service date count at age 0.
    """
    cutoff = (run_date or default_run_date()).replace(day=1)
    claims = read_extract(spark, source, "claims").where(
        (F.col("received_at") < start_of_day(cutoff)) & (F.col("service_date") < cutoff)
    )
    age, lag = F.col("age"), F.col("lag_months")
    current_age = calendar_month_diff(F.lit(cutoff), "month") - 1

    def sum_amount_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("amount")))

    # For each age, aggregate the single month currently at that age and the development of older months.
    development = (
        aggregate_claims_by_lag(claims)
        .withColumn("age", F.explode(F.sequence(F.lit(0), current_age)))
        .groupBy("payer", "age")
        .agg(
            F.max(F.when(age == current_age, F.col("month"))).alias("month"),
            sum_amount_if(age == current_age)
            .cast(MONEY_TOTAL)
            .alias("received_amount"),
            sum_amount_if((age < current_age) & (lag <= age)).alias("before"),
            sum_amount_if((age < current_age) & (lag <= age + 1)).alias("after"),
        )
    )
    # The log difference is null unless both amounts are positive; treat null as no growth.
    log_growth = F.coalesce(F.log("after") - F.log("before"), F.lit(0.0))
    age_desc_window = Window.partitionBy("payer").orderBy(F.desc("age"))
    return (
        development.withColumn(
            "growth_factor", F.exp(F.sum(log_growth).over(age_desc_window))
        )
        .where(filled("month"))
        .select(
            "payer",
            month_label("month").alias("service_month"),
            "received_amount",
            "growth_factor",
            (F.col("received_amount") * (F.col("growth_factor") - 1))
            .cast(MONEY_TOTAL)
            .alias("outstanding_amount"),
        )
    )


def aggregate_claims_by_lag(claims: DataFrame) -> DataFrame:
    """Aggregate claim_count and amount by payer, service month start date and lag in months."""
    claims_with_lag = claims.where(filled("service_date")).withColumns(
        {
            "month": month_start("service_date"),
            "lag_months": calendar_month_diff("received_at", "service_date"),
        }
    )
    group_keys = ["payer", "month", "lag_months"]
    return (
        deduplicate_claims(claims_with_lag, *group_keys, "amount")
        .groupBy(*group_keys)
        .agg(F.count("*").alias("claim_count"), sum_or_zero("amount").alias("amount"))
    )
