"""Count the rows remaining after each cleaning stage, in a single pass over the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsignal.operators.joins import join_with_lookup


@dataclass(frozen=True)
class FilterFunnel:
    """Track row counts through a sequence of named filter stages.

    Counting after every stage would recompute all upstream work. Instead, rejected rows are flagged
    rather than dropped, and each row has one counter per stage. Merging rows sums their counters.
    """

    rows: DataFrame
    stages: tuple[str, ...] = ()

    @classmethod
    def start(cls, stage: str, df: DataFrame) -> FilterFunnel:
        """Create a funnel whose first stage keeps all of ``df``, which must have a unique ``line_no``."""
        return cls(df.withColumn("_alive", F.lit(True)))._tally(stage)

    def keep(self, stage: str, condition: Column) -> FilterFunnel:
        """Add a stage that keeps the rows for which ``condition`` is true."""
        is_kept = F.col("_alive") & F.coalesce(condition, F.lit(False))
        return FilterFunnel(
            self.rows.withColumn("_alive", is_kept), self.stages
        )._tally(stage)

    def keep_known(self, stage: str, keys_df: DataFrame) -> FilterFunnel:
        """Add a stage that keeps the rows whose key is in ``keys_df``, which must have no duplicates."""
        flagged_df = join_with_lookup(
            self.rows, keys_df.withColumn("_known", F.lit(True)), keys_df.columns
        )
        funnel = FilterFunnel(flagged_df, self.stages).keep(stage, F.col("_known"))
        return FilterFunnel(funnel.rows.drop("_known"), funnel.stages)

    def keep_first(self, stage: str, keys: Sequence[str]) -> FilterFunnel:
        """Add a stage that deduplicates on ``keys``, keeping the first row. Nulls compare equal."""
        agg_exprs = [
            (F.sum(name) if name in self._tallies else F.min_by(name, "line_no")).alias(
                name
            )
            for name in self.rows.columns
            if name != "_alive"
        ]
        dedup_key = F.when(F.col("_alive"), F.struct(*keys)).alias("_key")
        deduplicated_df = (
            self.rows.groupBy(dedup_key, "_alive").agg(*agg_exprs).drop("_key")
        )
        return FilterFunnel(deduplicated_df, self.stages)._tally(stage)

    def counts(self) -> DataFrame:
        """Return one row per stage with its 1-based ``step``, ``rows_kept`` and ``rows_removed``."""
        totals = [F.zeroifnull(F.sum(name)) for name in self._tallies]
        stage_structs = [
            F.struct(
                F.lit(step).alias("step"),
                F.lit(stage).alias("stage"),
                after.alias("rows_kept"),
                (before - after).alias("rows_removed"),
            )
            for step, (stage, before, after) in enumerate(
                zip(self.stages, [totals[0], *totals], totals), 1
            )
        ]
        return self.rows.agg(F.array(*stage_structs).alias("lines")).select(
            F.inline("lines")
        )

    @property
    def _tallies(self) -> list[str]:
        return [f"_kept_{stage}" for stage in self.stages]

    def _tally(self, stage: str) -> FilterFunnel:
        with_counter_df = self.rows.withColumn(
            f"_kept_{stage}", F.col("_alive").cast("long")
        )
        return FilterFunnel(with_counter_df, (*self.stages, stage))
