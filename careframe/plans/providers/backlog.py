"""Monthly trend of the provider onboarding backlog."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careframe.functions.columns import alias_columns, filled
from careframe.functions.dates import month_start
from careframe.functions.numbers import mean
from careframe.operators.reconcile import Systems, union_systems
from careframe.plans.definitions import default_run_date
from careframe.plans.providers.systems import PROVIDER_SYSTEMS, read_systems
from careframe.sources.extracts import Relocated
from careframe.sources.storage import child_path, output_folder, publish


def onboarding_backlog_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    eligibility: str | None = None,
    reference: str | None = None,
    crm: str | None = None,
    claims: str | None = None,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Publish monthly counts of providers awaiting onboarding, up to ``run_date``.

    To read a system from outside ``source``, pass its path or a table such as
    ``catalog:crm.providers``. Overwrites ``<output>/run_date=<date>/onboarding_backlog``.
    """
    run_date = run_date or default_run_date()
    overrides = dict(
        zip(
            PROVIDER_SYSTEMS.values(),
            (eligibility, reference, crm, claims),
            strict=True,
        )
    )
    backlog = monthly_backlog(
        read_systems(spark, Relocated(source, overrides)), run_date
    )
    run_path = child_path(
        output_folder(spark, output), f"run_date={run_date.isoformat()}"
    )
    return publish(backlog, run_path, "onboarding_backlog")


def monthly_backlog(systems: Systems, run_date: dt.date) -> DataFrame:
    """Compute the backlog as of each month end, or as of ``run_date`` for the final month.

    A provider enters the backlog when first seen in eligibility and exits when added to the
    reference list. Entries and exits become positive and negative monthly deltas, so the backlog
    is their cumulative sum.
    """
    run_date_col = F.lit(run_date)
    metrics = {
        "waiting": F.lit(1),
        "waiting_members": F.zeroifnull("members"),
        "missing_crm": ~F.col("in_crm"),
        "missing_claims": ~F.col("in_claims"),
        "seen_days": F.datediff("seen", run_date_col),
    }
    sign = F.when(F.col("leaves") == 0, 1).otherwise(-1)
    monthly_deltas = (
        _build_provider_wait_periods(systems)
        .where(F.col("seen") <= run_date)
        .select("*", F.posexplode(F.array("seen", "served")).alias("leaves", "day"))
        .where(F.col("day") <= run_date)
        .groupBy(month_start("day").alias("changed"))
        .agg(
            F.count_if(F.col("leaves") == 0).alias("newly_seen"),
            *(
                F.sum(sign * metric.cast("long")).alias(name)
                for name, metric in metrics.items()
            ),
        )
    )
    month_window = Window.orderBy("changed")
    fill_through = F.coalesce(
        F.add_months(F.lead("changed").over(month_window), -1), run_date_col
    )
    as_of = F.least(F.last_day("month"), run_date_col)
    total_wait_days = F.col("waiting") * F.datediff(as_of, run_date_col) - F.col(
        "seen_days"
    )
    return (
        monthly_deltas.withColumns(
            {name: F.sum(name).over(month_window) for name in metrics}
        )
        .withColumn(
            "months", F.sequence("changed", fill_through, F.expr("INTERVAL 1 MONTH"))
        )
        .withColumn("month", F.explode("months"))
        .select(
            as_of.alias("as_of_date"),
            F.expr("if(month = changed, newly_seen, 0)").alias("newly_seen"),
            *list(metrics)[:-1],
            mean(total_wait_days, "waiting", places=1)
            .cast("double")
            .alias("avg_days_waiting"),
        )
    )


def _build_provider_wait_periods(systems: Systems) -> DataFrame:
    """Return each NPI's wait period (``seen`` to ``served``), member count and presence flags."""

    def get_system_column(system: str, column: str) -> Column:
        return F.when(F.col("system") == system, F.col(column))

    aggregations = {
        "seen": F.min(get_system_column("eligibility", "first_seen_date")),
        "members": F.max(get_system_column("eligibility", "member_count")),
        "added": F.min(get_system_column("reference", "added_date")),
        **{f"in_{system}": F.bool_or(F.col("system") == system) for system in systems},
    }
    return (
        union_systems(
            systems, "system", "npi", "first_seen_date", "member_count", "added_date"
        )
        .where(filled("npi"))
        .groupBy("npi")
        .agg(*alias_columns(aggregations))
        # If added_date is null or precedes first_seen_date, the wait ends on first_seen_date.
        .withColumn(
            "served", F.when(F.col("in_reference"), F.greatest("added", "seen"))
        )
    )
