"""A persisted ledger of the quality rules that each document fails, stored as a bitmask.

Texts are read only once, to build the ledger. Policies are then evaluated with bitwise checks, and
the impact of each rule and policy is computed from the counts of distinct bitmasks.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.numbers import sum_or_zero
from careframe.llm.quality_rules import RULES, Policy
from careframe.llm.text_measures import measure_texts
from careframe.operators.skew import broadcast_if_small, lookup
from careframe.sources.storage import child_path, materialize, publish

LEDGER_TABLE = "quality_ledger"
MAX_RULES = 63

_FAILURE_BITS_COLUMN = "failure_bits"
_DOCUMENT_COLUMNS = ["doc_id", "text_hash"]
_STRATA_COLUMN = "strata"


@dataclass(frozen=True)
class QualityLedger:
    """One row per document: doc_id, text_hash, the text metrics and failure_bits.

    Rule names are stored in the bitmask column's metadata, so an old ledger stays readable when the
    rules change. The optional ``strata`` struct holds columns copied from the documents.
    """

    rows: DataFrame

    @classmethod
    def record(
        cls,
        documents: DataFrame,
        rules: Mapping[str, str] = RULES,
        output: str | None = None,
        strata: Sequence[str] = (),
    ) -> "QualityLedger":
        """Compute metrics on ``text``, evaluate the rules, and write ``<output>/quality_ledger``.

        Null and empty texts have no words, and long texts are not truncated. Every row gets an
        entry, including duplicates and rows with a null doc_id. Other columns are ignored, whatever
        their names, and empty input yields an empty ledger. A rule that evaluates to null passes.
        ``strata`` lists columns to retain, such as the language, for use in rules and ablations.
        """
        return cls(
            _store_ledger(
                _measure_documents(_select_ledger_inputs(documents, strata)),
                rules,
                output,
            )
        )

    def updated(
        self,
        documents: DataFrame,
        rules: Mapping[str, str] = RULES,
        output: str | None = None,
    ) -> "QualityLedger":
        """Incrementally compute the result of :meth:`record`, measuring only new or changed texts.

        Rows matching an entry on doc_id and text reuse its metrics, and entries with no matching
        row are dropped. An existing ledger in ``output``, which may be this one, is moved aside.
        """
        inputs = _select_ledger_inputs(documents, self.strata)
        current = materialize(inputs.drop("text"))
        existing = self.rows.drop(_FAILURE_BITS_COLUMN, _STRATA_COLUMN).dropDuplicates(
            _DOCUMENT_COLUMNS
        )
        new_keys = lookup(
            current.select(_DOCUMENT_COLUMNS).distinct(),
            existing,
            _DOCUMENT_COLUMNS,
            "left_anti",
        )
        new_metrics = _measure_documents(
            lookup(inputs, broadcast_if_small(new_keys), _DOCUMENT_COLUMNS, "left_semi")
        )
        metrics = new_metrics.unionByName(
            lookup(current, existing, _DOCUMENT_COLUMNS, "inner")
        )
        return QualityLedger(_store_ledger(metrics, rules, output))

    @classmethod
    def open(cls, spark: SparkSession, output: str) -> "QualityLedger":
        """Load the ledger stored in ``output``."""
        return cls(spark.read.parquet(child_path(output, LEDGER_TABLE)))

    @property
    def rules(self) -> list[str]:
        """The rule names in bit order, least significant first."""
        return self.rows.schema[_FAILURE_BITS_COLUMN].metadata["rules"]

    @property
    def strata(self) -> list[str]:
        """The names of the document columns stored in the ``strata`` struct."""
        return (
            self.rows.schema[_STRATA_COLUMN].dataType.names
            if _STRATA_COLUMN in self.rows.columns
            else []
        )

    def under_rules(self, rules: Mapping[str, str]) -> "QualityLedger":
        """Re-evaluate the stored metrics with other rules or thresholds, without reading texts."""
        return QualityLedger(
            _with_failure_bits(self.rows.drop(_FAILURE_BITS_COLUMN), rules)
        )

    def passes(self, policy: Policy, bits: Column | None = None) -> Column:
        """Return whether ``bits``, by default the entry's failure_bits, passes the policy."""
        bits = F.col(_FAILURE_BITS_COLUMN) if bits is None else bits
        fatal, minor = (
            bits.bitwiseAND(self._mask(r)) for r in (policy.fatal, policy.minor)
        )
        return (fatal == 0) & (F.bit_count(minor) <= policy.tolerated)

    def verdicts(self, policy: Policy) -> DataFrame:
        """Return the entries with policy_version, kept and failed_rules columns added."""
        rule_names = F.lit(self.rules).cast("array<string>")
        return self.rows.withColumns(
            {
                "policy_version": F.lit(policy.version),
                "kept": self.passes(policy),
                "failed_rules": F.filter(
                    rule_names, lambda _, bit: F.bit_get(_FAILURE_BITS_COLUMN, bit) == 1
                ),
            }
        )

    def keep(self, documents: DataFrame, policy: Policy) -> DataFrame:
        """Drop the rows whose doc_id and text the policy rejects; all others stay unchanged."""
        keyed = documents.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            F.struct("*").alias("document"),
        )
        rejected = (
            self.rows.where(~self.passes(policy)).select(_DOCUMENT_COLUMNS).distinct()
        )
        return lookup(keyed, rejected, _DOCUMENT_COLUMNS, "left_anti").select(
            "document.*"
        )

    def ablations(self, policy: Policy, by: str | None = None) -> DataFrame:
        """Count the documents and words that fail each rule, and report its impact on the policy.

        *Regained* counts those that would be kept without the rule, and *lost* those that are kept
        but would be rejected if the rule were fatal. *Removed* counts those dropped at this rule
        when rules are applied in order, and sums to the policy's total rejections. fails_with is
        the bitmask of the rules that fail whenever this one does, making it redundant.

        Set ``by`` to a strata column to group by its values, including null, as ``stratum``. This
        reveals rules that over-filter one language or source. An empty ledger yields no rows.
        """
        bits = F.col(_FAILURE_BITS_COLUMN)
        rule_names = F.lit(self.rules).cast("array<string>")
        rule_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
        fails = bits.bitwiseAND(rule_bit) != 0
        other_bits = bits.bitwiseAND(F.bitwise_not(rule_bit))
        lower_bits = bits.bitwiseAND(rule_bit - 1)
        is_decisive = self.passes(policy, lower_bits) & ~self.passes(
            policy, lower_bits + rule_bit
        )
        stratum_cols = [F.col(_STRATA_COLUMN)[by].alias("stratum")] if by else []
        effects = {
            "failed": fails,
            "regained": ~self.passes(policy) & self.passes(policy, other_bits),
            "lost": self.passes(policy) & fails,
            "removed": fails & is_decisive,
        }
        return (
            self._patterns(*stratum_cols)
            .select("*", F.posexplode(rule_names).alias("bit", "rule"))
            .groupBy(["stratum", "bit", "rule"] if by else ["bit", "rule"])
            .agg(
                *_build_conditional_sums(effects),
                F.bit_and(F.when(fails, other_bits)).alias("fails_with"),
            )
        )

    def compare(self, policies: Sequence[Policy]) -> DataFrame:
        """Count the documents and words each policy keeps, and gains or loses over the previous one."""
        outcomes = (
            F.struct(
                F.lit(policy.version).alias("policy_version"),
                self.passes(policy).alias("now"),
                self.passes(previous).alias("before"),
            )
            for previous, policy in zip([policies[0], *policies], policies)
        )
        is_kept, was_kept = F.col("now"), F.col("before")
        return (
            self._patterns()
            .select("*", F.inline(F.array(*outcomes)))
            .groupBy("policy_version")
            .agg(
                *_build_conditional_sums(
                    {
                        "kept": is_kept,
                        "gained": is_kept & ~was_kept,
                        "lost": was_kept & ~is_kept,
                    }
                )
            )
        )

    def _patterns(self, *group_cols: Column) -> DataFrame:
        return self.rows.groupBy(*group_cols, _FAILURE_BITS_COLUMN).agg(
            F.count("*").alias("docs"), F.sum("n_words").alias("words")
        )

    def _mask(self, rules: Iterable[str]) -> int:
        if unknown := set(rules) - set(self.rules):
            raise ValueError(f"The ledger has no bits for the rules {sorted(unknown)}")
        return sum(1 << self.rules.index(rule) for rule in set(rules))


def _select_ledger_inputs(documents: DataFrame, strata: Sequence[str]) -> DataFrame:
    strata_cols = [F.struct(*strata).alias(_STRATA_COLUMN)] if strata else []
    return documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), *strata_cols, "text"
    )


def _measure_documents(inputs: DataFrame) -> DataFrame:
    return measure_texts(inputs, *inputs.drop("text").columns)


def _store_ledger(
    metrics: DataFrame, rules: Mapping[str, str], output: str | None
) -> DataFrame:
    ledger = _with_failure_bits(metrics, rules)
    return publish(ledger, output, LEDGER_TABLE) if output else materialize(ledger)


def _with_failure_bits(metrics: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    if len(rules) > MAX_RULES:
        raise ValueError(f"A ledger has room for {MAX_RULES} rules")
    bits = F.lit(0).cast("long")
    for bit, failure_expr in enumerate(rules.values()):
        bits = bits.bitwiseOR(F.when(F.expr(failure_expr), 1 << bit).otherwise(0))
    return metrics.select(
        "*", bits.alias(_FAILURE_BITS_COLUMN, metadata={"rules": list(rules)})
    )


def _build_conditional_sums(conditions: Mapping[str, Column]) -> list[Column]:
    return [
        sum_or_zero(F.when(condition, F.col(unit))).alias(f"{unit}_{name}")
        for name, condition in conditions.items()
        for unit in ("docs", "words")
    ]
