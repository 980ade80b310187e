"""Validation of a hand-typed key crosswalk (old key -> new key).

Each old key gets a verdict: ``ok`` when its rows name exactly one distinct
non-null new key, ``no_target`` when they name none and ``conflict`` when
they name several.  Only ``ok`` rows are applied, one hop only; the others
form the quarantine.  A new key shared by two or more ``ok`` old keys is a
merge target; an ``ok`` new key that is itself an old key is a chain.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.sizing import DEFAULT_MAX_BROADCAST_ROWS, is_small, side
from tidemark.sources.sinks import checkpoint_root


def validate_crosswalk(xwalk: DataFrame, old: str = "old_key", new: str = "new_key") -> DataFrame:
    """One row per distinct old key: old_key, new_key, verdict, n_rows, merge_target, chained."""
    per_key = xwalk.groupBy(F.col(old).alias("old_key")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.col(new)).alias("_with_target"),
        F.min(F.col(new)).alias("_lo"),
        F.max(F.col(new)).alias("_hi"),
    )
    # One distinct non-null target exactly when the smallest equals the largest.
    single = F.col("_lo") == F.col("_hi")
    verdict = F.when(F.col("_with_target") == 0, "no_target").when(single, "ok").otherwise("conflict")
    per_key = per_key.select(
        "old_key",
        F.when(F.col("_with_target") > 0, F.when(single, F.col("_lo"))).alias("new_key"),
        verdict.alias("verdict"),
        "n_rows",
    )
    is_ok = F.col("verdict") == "ok"
    ok_per_target = F.sum(F.when(is_ok, 1).otherwise(0)).over(Window.partitionBy("new_key"))
    old_keys = xwalk.select(F.col(old).alias("_chain_key")).where(F.col("_chain_key").isNotNull()).distinct()
    return (
        per_key.withColumn("merge_target", is_ok & (ok_per_target >= 2))
        .join(old_keys, F.col("new_key") == F.col("_chain_key"), "left")
        .select(
            "old_key",
            "new_key",
            "verdict",
            "n_rows",
            "merge_target",
            (is_ok & F.col("_chain_key").isNotNull()).alias("chained"),
        )
    )


@dataclass
class Crosswalk:
    """Validated crosswalk, with the broadcast decision made once."""

    verdicts: DataFrame
    small: bool

    @classmethod
    def from_table(cls, xwalk: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> "Crosswalk":
        """Validate once and checkpoint the verdicts; every join of the job then
        reads that small table, broadcast when it has at most ``max_rows`` rows."""
        checkpoint_root(xwalk.sparkSession)
        verdicts = validate_crosswalk(xwalk).checkpoint()
        return cls(verdicts, is_small(verdicts, max_rows))

    def mappings(self) -> DataFrame:
        """Valid one-hop mappings: old_key, new_key, merge_target."""
        ok = self.verdicts.filter(F.col("verdict") == "ok").select("old_key", "new_key", "merge_target")
        return side(ok, self.small)

    def merge_sources(self) -> DataFrame:
        """Old keys that feed a merge target: old_key, target."""
        m = self.verdicts.filter((F.col("verdict") == "ok") & F.col("merge_target"))
        return side(m.select("old_key", F.col("new_key").alias("target")), self.small)

    def quarantine(self) -> DataFrame:
        return self.verdicts.filter(F.col("verdict") != "ok")
