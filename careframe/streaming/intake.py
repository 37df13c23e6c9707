"""Streaming claim intake under a timely filing limit, with bounded state.

The state store tracks recent claims, to detect redeliveries, and the accepted claim for each
service that is still billable. A watermark one filing limit behind the latest arrival evicts both.
Spark drops rows that arrive behind the watermark, so the claims also bypass the stateful
aggregation, and late-arriving claims are checked against the stored tables instead.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import ColumnOrName, as_column, filled
from careframe.functions.dates import month_number
from careframe.functions.labels import first_matching_label
from careframe.operators.skew import anti_join, lookup
from careframe.plans.definitions import PATIENT, claim_lag_days
from careframe.sources.merged_table import MergedTable
from careframe.sources.schemas import SCHEMAS
from careframe.sources.storage import materialize
from careframe.streaming.event_time import day_to_instant
from careframe.streaming.runner import StreamJob, get_affected_partitions

SERVICE_KEY = ["payer", PATIENT, "service_date", "npi", "procedure_code"]

_CLAIM_COLUMNS = [*SCHEMAS["claims"], "lag_days"]
_OUTCOME_COLUMNS = ["outcome", "original_claim_id"]


def stream_claim_intake(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    filing_days: int = 90,
    sort_backlog: bool = False,
    interval: str | None = None,
) -> DataFrame:
    """Append each incoming claim exactly once to either accepted_claims or quarantined_claims.

    A claim is incomplete if it does not identify its service, premature if received before the
    service date, late if received more than ``filing_days`` days after it, and rebilled if another
    claim was already accepted for the service. Within a batch, claims are ordered by arrival time
    and then by ID; set ``sort_backlog`` if the source folder's files are not in arrival order.
    Returns the outcome of every claim, with the original accepted claim ID for rebilled claims.
    """
    if filing_days < 0:
        raise ValueError("filing_days must not be negative")
    job = StreamJob(spark, source, output, "accepted_claims", interval)
    received_month = month_number("received_at")
    sink = _ClaimIntakeSink(
        accepted=job.table("accepted_claims", part=received_month),
        quarantine=job.table("quarantined_claims", part=received_month),
        filing_days=filing_days,
    )
    (feed,) = job.feeds_in_order(sort_backlog, claims="received_at")
    claims = validate_claims(feed, filing_days)
    state_updates = track_first_claims(claims, filing_days)
    combined_df = claims.unionByName(state_updates, allowMissingColumns=True)
    job.for_each_batch(
        combined_df, lambda df, batch_id: sink.take_in(job.stored(df), batch_id)
    )
    return sink.outcomes()


def validate_claims(claims: DataFrame, filing_days: int) -> DataFrame:
    """Add lag_days and ``defect``, the first row-level validation rule the claim fails, if any."""
    lag = F.col("lag_days")
    defect_rules = {
        "incomplete": ~filled(*SERVICE_KEY, "received_at"),
        "premature": lag < 0,
        "late": lag > filing_days,
    }
    claims_with_lag = claims.withColumn("lag_days", claim_lag_days())
    return claims_with_lag.withColumn("defect", first_matching_label(defect_rules))


def track_first_claims(claims: DataFrame, filing_days: int) -> DataFrame:
    """Return a stream of state updates for the claims and services in each batch.

    Each row has either a known_claim_id or a service, plus first_claim_id and ``is_first``, which
    is true if the key was first seen in this batch. Unlike ``dropDuplicates``, an aggregation
    collapses hot keys before the shuffle.

    A new claim with no defect is recorded in state but emits no row. It cannot have arrived before
    its service date, so the row for its service already shows that it is not behind the watermark.
    """
    is_service = F.col("is_service")
    should_emit = is_service | filled("defect")
    # In a streaming query this is the time the batch was planned, which is unchanged on replay.
    batch_time = F.current_timestamp()
    keyed_df = (
        claims.withColumn("is_service", F.explode(F.lit([False, True])))
        .where(~is_service | F.col("defect").isNull())
        .select(
            F.when(~is_service, F.col("claim_id")).alias("known_claim_id"),
            F.when(is_service, F.struct(*SERVICE_KEY)).alias("service"),
            day_to_instant(
                F.expr("if(is_service, service_date, date(received_at))")
            ).alias("day"),
            _arrival_sort_key(batch_time, F.when(should_emit, F.col("claim_id"))).alias(
                "place"
            ),
        )
    )
    return (
        keyed_df.withWatermark("day", f"{filing_days + 1} days")
        .groupBy("known_claim_id", "service", "day")
        .agg(F.min("place").alias("first"))
        .select(
            "known_claim_id",
            "service",
            F.col("first.claim_id").alias("first_claim_id"),
            (F.col("first.batch") == batch_time).alias("is_first"),
        )
        .where(filled("first_claim_id") | ~F.col("is_first"))
    )


@dataclass(frozen=True)
class _ClaimIntakeSink:
    """Classifies each batch of claims and routes them to the accepted and quarantine tables."""

    accepted: MergedTable
    quarantine: MergedTable
    filing_days: int

    def take_in(self, claims_and_state: DataFrame, batch_id: int) -> None:
        """Classify and write the claims in a batch, skipping redeliveries."""
        if self.quarantine.exists() and claims_and_state.isEmpty():
            return
        claims = materialize(self._recalled(claims_and_state))
        late_arrivals = claims.where("is_straggler")
        if months := get_affected_partitions(late_arrivals, self._months_to_search()):
            resolved_df = materialize(self._looked_up(late_arrivals, months))
            claims = claims.where("NOT is_straggler").unionByName(resolved_df)
        original_claim_id = F.when(
            ~filled("defect"), F.nullif("first_claim_id", "claim_id")
        )
        outcome = F.coalesce(
            "defect", F.when(original_claim_id.isNotNull(), "rebilled")
        )
        classified_df = claims.withColumns(
            {"outcome": outcome, "original_claim_id": original_claim_id}
        )
        self.accepted.merge(
            classified_df.where(~filled("outcome")).select(_CLAIM_COLUMNS), batch_id
        )
        self.quarantine.merge(
            classified_df.where(filled("outcome")).select(
                *_CLAIM_COLUMNS, *_OUTCOME_COLUMNS
            ),
            batch_id,
        )

    def outcomes(self) -> DataFrame:
        """Return all accepted and quarantined claims with their outcomes."""
        accepted = self.accepted.read().withColumn("outcome", F.lit("accepted"))
        claims = accepted.unionByName(self.quarantine.read(), allowMissingColumns=True)
        return claims.select(
            "claim_id", "payer", "service_date", "amount", "lag_days", *_OUTCOME_COLUMNS
        )

    @staticmethod
    def _recalled(df: DataFrame) -> DataFrame:
        """Join claims to their state updates, dropping those the state saw in an earlier batch.

        Parquet predicate pushdown works on plain columns, but not on structs or expressions, so
        services are filtered on a single field and ``is_straggler`` is added as a column.
        """
        claims = (
            df.where(filled("claim_id")).select(*_CLAIM_COLUMNS, "defect").distinct()
        )
        claim_state = df.select(F.col("known_claim_id").alias("claim_id"), "is_first")
        service_state = df.where(filled("service.payer")).select(
            "service.*", "first_claim_id"
        )
        new_claims = claims.join(claim_state, "claim_id", "left").where(
            "is_first IS NOT FALSE"
        )
        in_state = F.when(filled("defect"), filled("is_first")).otherwise(
            filled("first_claim_id")
        )
        enriched_df = lookup(new_claims, service_state, SERVICE_KEY)
        return enriched_df.withColumn("is_straggler", ~in_state).drop("is_first")

    def _months_to_search(self) -> Column:
        """Return the month partitions that may hold a duplicate or a claim for the same service."""
        deadline = F.date_add("service_date", self.filing_days)
        billable_months = F.sequence(
            month_number("service_date"), month_number(deadline)
        )
        received_month = F.array(month_number("received_at"))
        return F.explode(
            F.when(filled("defect"), received_month).otherwise(billable_months)
        )

    def _looked_up(self, late_arrivals: DataFrame, months: list[int]) -> DataFrame:
        """Return late-arriving claims not yet stored, with the first claim ID for their service."""
        for table in (self.accepted, self.quarantine):
            if table.exists():
                late_arrivals = anti_join(
                    late_arrivals, table.read(parts=months), ["claim_id"]
                )
        candidates = late_arrivals.where(~filled("defect")).withColumn(
            "place", _arrival_sort_key(F.lit(1))
        )
        if self.accepted.exists():
            accepted = self.accepted.read(parts=months).withColumn(
                "place", _arrival_sort_key(F.lit(0))
            )
            candidates = candidates.unionByName(accepted, allowMissingColumns=True)
        first_claims = candidates.groupBy(SERVICE_KEY).agg(
            F.min("place")["claim_id"].alias("first_claim_id")
        )
        return lookup(late_arrivals.drop("first_claim_id"), first_claims, SERVICE_KEY)


def _arrival_sort_key(
    batch_order: Column, claim_id: ColumnOrName = "claim_id"
) -> Column:
    return F.struct(
        batch_order.alias("batch"), "received_at", as_column(claim_id).alias("claim_id")
    )
