"""Analyses kept current while their fact table arrives as a stream.

Every micro-batch is reduced to *mergeable* partial aggregates (sums, counts,
minima and maxima per key) and written under its batch id.  Structured
Streaming replays an unfinished batch with the same id after a failure, and
the replay overwrites the same folder, so no input is counted twice or lost.
The current state is the merge of all partials; every ``compact_every``
batches it is also written as a snapshot, so a long-running stream re-reads at
most one snapshot and ``compact_every`` partials.  After each batch the
analysis is recomputed from the state and the result table is replaced.

Late rows need no special handling: they add to their key's partials whatever
their event date, so there are no watermarks and nothing is dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.functions.exact import MONEY_SUM, WHOLE, cents, pct
from acqlens.functions.plan_helpers import bounded_broadcast, date_windows_predicate
from acqlens.operators.cohorts import COHORT, cohort_ltv_from_sums, cohort_members
from acqlens.operators.experiments import holdout_incrementality_from_days
from acqlens.operators.order_summary import customer_rows, kept_order_days
from acqlens.operators.prepare import daily_spend_grid_from_sums, daily_spend_sums
from acqlens.operators.quality import PROSPECT_ID_FLOOR

#: A day before all others, for customers without a kept order.
NEVER = -(10**6)


@dataclass
class IncrementalState:
    """Per-batch partial aggregates and periodic snapshots under ``state_dir``."""

    spark: SparkSession
    state_dir: str
    merge: Callable[[DataFrame], DataFrame]
    compact_every: int = 20

    def _partials(self) -> str:
        return f"{self.state_dir}/partials"

    def _snapshot(self, batch_id: int) -> str:
        return f"{self.state_dir}/snapshots/upto={batch_id}"

    def _read_snapshot(self, batch_id: int) -> DataFrame | None:
        """The snapshot after ``batch_id``, or None when there is none (say, after ``compact_every`` changed)."""
        try:
            return self.spark.read.parquet(self._snapshot(batch_id))
        except AnalysisException:
            return None

    def write_partial(self, partial: DataFrame, batch_id: int) -> None:
        partial.write.mode("overwrite").parquet(f"{self._partials()}/batch_id={batch_id}")

    def state(self, batch_id: int) -> DataFrame:
        """The merged state after ``batch_id``, writing a snapshot on compaction boundaries."""
        k = self.compact_every
        base = ((batch_id + 1) // k) * k - 1
        if base == batch_id:
            base -= k
        snapshot = self._read_snapshot(base) if base >= 0 else None
        if snapshot is None:
            base = -1
        parts = (
            self.spark.read.parquet(self._partials())
            .where(F.col("batch_id").between(base + 1, batch_id))
            .drop("batch_id")
        )
        if snapshot is not None:
            parts = snapshot.unionByName(parts)
        merged = self.merge(parts)
        if (batch_id + 1) % k == 0:
            merged.write.mode("overwrite").parquet(self._snapshot(batch_id))
            return self.spark.read.parquet(self._snapshot(batch_id))
        return merged


def run_incremental(
    stream: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    publish: Callable[[DataFrame], DataFrame],
    state_dir: str,
    result_path: str,
    checkpoint: str,
    compact_every: int = 20,
    available_now: bool = True,
):
    """Run ``stream`` through ``summarize`` → partials → ``merge`` → ``publish`` → ``result_path``.

    Returns the started query; with ``available_now`` it processes what has
    arrived and stops, so it can be rerun on a schedule with the same checkpoint.
    ``summarize`` reads its batch once: a second reading would update the state of streams that keep their own.
    """
    spark = stream.sparkSession
    store = IncrementalState(spark, state_dir, merge, compact_every)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        store.write_partial(summarize(batch), batch_id)
        publish(store.state(batch_id)).write.mode("overwrite").parquet(result_path)

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# Mergeable summaries ------------------------------------------------------


def merge_order_days(parts: DataFrame) -> DataFrame:
    """Combine partial ``kept_order_days`` rows per customer and day."""
    return parts.groupBy("customer_id", "order_date").agg(
        F.sum("kept_orders").alias("kept_orders"),
        F.sum("kept_revenue").cast(MONEY_SUM).alias("kept_revenue"),
        F.sum("kept_margin").cast(MONEY_SUM).alias("kept_margin"),
        F.min("first_order_id").alias("first_order_id"),
    )


def merge_spend_sums(parts: DataFrame) -> DataFrame:
    return parts.groupBy("spend_date", "campaign_type").agg(F.sum("spend").cast(MONEY_SUM).alias("spend"))


# Streaming analyses --------------------------------------------------------


def customer_changes(orders_stream: DataFrame, first_orders: DataFrame) -> DataFrame:
    """What arriving orders change about their customers, with first events remembered in Spark's state store.

    Columns: customer_id, kept_orders, kept_cents, is_new (1 once, with the customer's first order of any kind) and
    became_rebuyer (1 once, with the first kept order after ``earliest_first_order`` of ``first_orders``).  The store is asked
    about the batch's customers only.  Orders are summed within their task first, so joins and shuffles carry
    few rows of an account that places a large share of all orders.
    """
    is_kept = F.col("is_size_exchange") == 0
    rows = orders_stream.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.when(is_kept, 1).otherwise(0).cast("long").alias("kept_orders"),
        F.when(is_kept, F.coalesce(cents("gross_revenue"), F.lit(0))).otherwise(0).cast("long").alias("kept_cents"),
        F.when(is_kept, F.unix_date("order_date")).otherwise(NEVER).cast("long").alias("last_kept"),
    )

    def within_task(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part.groupby("customer_id", as_index=False).agg({"kept_orders": "sum", "kept_cents": "sum", "last_kept": "max"})

    combined = rows.mapInPandas(within_task, rows.schema)
    rebought = F.when(F.col("last_kept") > F.unix_date("earliest_first_order"), "rebuyer")
    events = combined.join(first_orders, "customer_id").select(
        "customer_id", F.explode(F.array_compact(F.array(F.lit("new"), rebought))).alias("event")
    )
    once = events.dropDuplicates(["customer_id", "event"])
    none = F.lit(0).cast("long")
    flag = lambda event: (F.col("event") == event).cast("long")
    sums = combined.select("customer_id", "kept_orders", "kept_cents", none.alias("is_new"), none.alias("became_rebuyer"))
    return sums.union(once.select("customer_id", none, none, flag("new"), flag("rebuyer")))


COHORT_SUMS = ["with_orders", "ltv_cents", "orders", "rebuyers"]


def cohort_changes(changes: DataFrame, members: DataFrame) -> DataFrame:
    """What a batch of :func:`customer_changes` adds to the sums of each acquisition cohort.

    ``members`` are those of :func:`cohort_members` with ``id_rows``, how many customers rows their id has.
    """
    m, pairs = F.col("member_rows"), F.col("member_rows") * F.col("id_rows")
    return (
        changes.join(members, "customer_id")
        .groupBy(*COHORT)
        .agg(
            F.sum(F.col("is_new") * m).cast(WHOLE).alias("with_orders"),
            F.sum(F.col("kept_cents").cast(WHOLE) * pairs).cast(WHOLE).alias("ltv_cents"),
            F.sum(F.col("kept_orders").cast(WHOLE) * pairs).cast(WHOLE).alias("orders"),
            F.sum(F.col("became_rebuyer") * m).cast(WHOLE).alias("rebuyers"),
        )
    )


def streaming_cohort_ltv(
    orders_stream: DataFrame,
    months: DataFrame,
    channels: DataFrame,
    customers: DataFrame,
    state_dir: str,
    result_path: str,
    checkpoint: str,
    compact_every: int = 20,
):
    """Keep cohort LTV current as orders stream in; the final result equals ``cohort_ltv`` over all orders.

    The stream remembers of each customer only whether they have ordered and rebought.  Each batch becomes additions to the
    few cohorts' sums, so the state that it reads follows the batch and not the number of customers.
    """
    reliable = bool(customers.sparkSession.sparkContext.getCheckpointDir())
    # Customers are grouped and matched with their cohorts once for all batches.
    per_id = customer_rows(customers)
    per_id = per_id.checkpoint() if reliable else per_id
    members = cohort_members(months, channels, customers).join(per_id.select("customer_id", "id_rows"), "customer_id", "left")
    members = members.checkpoint() if reliable else members
    sizes = members.groupBy(*COHORT).agg(F.sum("member_rows").alias("customers"))
    sizes = sizes.checkpoint() if reliable else sizes
    so_far = [F.coalesce(F.col(c), F.lit(0)).cast(WHOLE).alias(c) for c in COHORT_SUMS]
    return run_incremental(
        customer_changes(orders_stream, per_id.select("customer_id", "earliest_first_order")),
        lambda changes: cohort_changes(changes, members),
        lambda parts: parts.groupBy(*COHORT).agg(*[F.sum(c).cast(WHOLE).alias(c) for c in COHORT_SUMS]),
        lambda sums: cohort_ltv_from_sums(sizes.join(sums, COHORT, "left").select(*COHORT, "customers", *so_far)),
        state_dir,
        result_path,
        checkpoint,
        compact_every,
    )


def streaming_holdout_conversions(
    orders_stream: DataFrame,
    assignments: DataFrame,
    state_dir: str,
    result_path: str,
    checkpoint: str,
    window_days: int = 45,
    compact_every: int = 20,
):
    """Keep holdout lift current as orders stream in; the final result equals ``holdout_incrementality``.

    Only orders of people in the assignment file, dated inside some drop's
    window, can matter, so each batch is first cut to those dates (a literal
    range filter) and ids (a semi join against the distinct assigned ids).
    """
    people = assignments.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    in_windows = date_windows_predicate(assignments, "drop_date", F.col("order_date"), window_days)
    rows = 2 * assignments.count()  # the days kept are those of assigned people within a window

    def summarize(batch: DataFrame) -> DataFrame:
        return kept_order_days(batch.where(in_windows)).join(people, "customer_id", "left_semi")

    return run_incremental(
        orders_stream,
        summarize,
        merge_order_days,
        lambda days: holdout_incrementality_from_days(assignments, days, window_days, rows),
        state_dir,
        result_path,
        checkpoint,
        compact_every,
    )


def streaming_daily_spend(
    spend_stream: DataFrame,
    state_dir: str,
    result_path: str,
    checkpoint: str,
    start: str = "2022-01-01",
    end: str = "2025-12-31",
    types: tuple[str, ...] = ("buyer_file", "acquisition"),
    compact_every: int = 20,
):
    """Keep the daily Paid Social spend grid current as platform rows stream in; restatements add up."""
    return run_incremental(
        spend_stream,
        lambda batch: daily_spend_sums(batch, start, end, types),
        merge_spend_sums,
        lambda sums: daily_spend_grid_from_sums(sums, start, end, types),
        state_dir,
        result_path,
        checkpoint,
        compact_every,
    )


def _order_quality_partial(batch: DataFrame, channels: DataFrame) -> DataFrame:
    """Per customer id (NULL included): order rows, rows with an unknown channel, flag sum and flag count."""
    dims = channels.select(F.col("channel_id").alias("order_channel_id")).distinct().withColumn("_known", F.lit(True))
    flagged = batch.join(bounded_broadcast(dims), "order_channel_id", "left")
    return flagged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_known").isNull()).alias("unknown_channel"),
        F.sum("is_size_exchange").alias("flag_sum"),
        F.count("is_size_exchange").alias("flag_count"),
    )


def _merge_order_quality(parts: DataFrame) -> DataFrame:
    return parts.groupBy("customer_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("unknown_channel").alias("unknown_channel"),
        F.sum("flag_sum").alias("flag_sum"),
        F.sum("flag_count").alias("flag_count"),
    )


def order_quality_counts(
    state: DataFrame, customers: DataFrame, prospect_id_floor: int = PROSPECT_ID_FLOOR
) -> DataFrame:
    """Orphan orders, orders with unknown channels and the exchange share from per-customer quality partials."""
    known_ids = customers.select("customer_id").distinct()
    candidates = state.where(F.col("customer_id").isNotNull() & (F.col("customer_id") < prospect_id_floor))
    orphans = candidates.join(known_ids, "customer_id", "left_anti").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("double").alias("issue_count")
    )
    totals = state.agg(
        F.coalesce(F.sum("unknown_channel"), F.lit(0)).cast("double").alias("unknown"),
        F.sum("flag_sum").alias("fs"),
        F.coalesce(F.sum("flag_count"), F.lit(0)).alias("fc"),
    )
    rows = [
        orphans.select(F.lit("orphan_orders").alias("check_name"), "issue_count"),
        totals.select(F.lit("size_exchange_order_share_pct").alias("check_name"), pct("fs", "fc", 2).alias("issue_count")),
        totals.select(F.lit("orders_missing_channel_dim").alias("check_name"), F.col("unknown").alias("issue_count")),
    ]
    return reduce(lambda a, b: a.unionByName(b), rows)


def streaming_quality_counts(
    orders_stream: DataFrame,
    customers: DataFrame,
    channels: DataFrame,
    state_dir: str,
    result_path: str,
    checkpoint: str,
    prospect_id_floor: int = PROSPECT_ID_FLOOR,
    compact_every: int = 20,
):
    """Keep the order-side hygiene counts current as orders stream in.

    The final rows equal those of ``data_quality_report`` for orphan orders,
    orders with unknown channels and the size-exchange share.
    """
    return run_incremental(
        orders_stream,
        lambda batch: _order_quality_partial(batch, channels),
        _merge_order_quality,
        lambda state: order_quality_counts(state, customers, prospect_id_floor),
        state_dir,
        result_path,
        checkpoint,
        compact_every,
    )
