"""Streaming pipelines for exports and invoice lines.

Rows may arrive out of order and arbitrarily late.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.files import join_path
from shelfcast.operators.cleaning import clean_lines, with_rejection_reason
from shelfcast.operators.loads import label_export_lines, loaded_lines, with_outcome
from shelfcast.operators.sales import (
    DAILY_SCHEMA,
    DAY_KEYS,
    MIN_SALE_DAYS,
    SALE_COLUMNS,
    compute_quantity_caps,
    sum_by_day,
    count_lines_by_quantity,
)
from shelfcast.scaling.scratch import materialize, materialize_with_metrics
from shelfcast.sources.exports import parse_files, parse_payloads
from shelfcast.sources.versioned import BucketSpec, VersionedTable
from shelfcast.streaming.copies import deduplicate_stream
from shelfcast.streaming.tables import LiveTable, on_each_batch, table_like, upserted

_DAY_BUCKETS = BucketSpec("sale_date", 8)
_RECENCY_SCHEMA = "sku string, sale_days array<date>, last_sale date, last_price double"


def live_clean_lines(
    files: DataFrame, folder: str, day_first: bool = True
) -> LiveTable:
    """Parse incoming exports with the batch readers, clean them and quarantine rejected lines.

    ``files`` comes from ``read_export_stream``, or is a stream of ``file_name`` and ``payload``.
    """
    parse = parse_payloads if "payload" in files.columns else parse_files

    def parse_and_label(batch_df: DataFrame) -> DataFrame:
        return with_outcome(label_export_lines(parse(batch_df), day_first))

    table = table_like(
        parse_and_label(files.sparkSession.createDataFrame([], files.schema)), folder
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.version != batch_id:
            table.upsert(parse_and_label(batch_df), batch_id)

    return LiveTable(on_each_batch(files, folder, upsert_batch), table.read).viewed_as(
        loaded_lines
    )


def live_daily_sales(
    feed: DataFrame, folder: str, history_lines: DataFrame
) -> LiveTable:
    """Aggregate sales per SKU and day, using quantity caps from the cleaned ``history_lines``.

    The feed never updates the caps, and SKUs without history are not capped. Each micro-batch is
    pre-aggregated before joining the caps, which avoids skew even for newly hot SKUs. Its totals
    are added to the previous batch's table version, so replays are idempotent.
    """
    caps = materialize(compute_quantity_caps(history_lines))
    daily_table = VersionedTable(
        feed.sparkSession,
        join_path(folder, "table"),
        DAILY_SCHEMA,
        DAY_KEYS,
        _DAY_BUCKETS,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        line_counts, metrics = materialize_with_metrics(
            count_lines_by_quantity(batch_df),
            buckets=F.collect_set(_DAY_BUCKETS.number()),
        )
        previous_totals = daily_table.within(list(metrics["buckets"])).read(
            batch_id - 1
        )
        daily_table.upsert(
            _accumulate_daily_totals(
                materialize(sum_by_day(line_counts, caps)), previous_totals
            ),
            batch_id,
        )

    new_lines = deduplicate_stream(
        clean_lines(feed).select("line_id", *SALE_COLUMNS), ["line_id"]
    )
    return LiveTable(on_each_batch(new_lines, folder, upsert_batch), daily_table.read)


def live_feed_quality(feed: DataFrame, folder: str) -> LiveTable:
    """Compute rejection and late-arrival metrics per wall-clock hour of ``sent_at``."""
    sent_at = F.col("sent_at")
    # Avoid ``date_trunc``: it converts through the session time zone, which may have DST gaps.
    hour_start = F.make_timestamp_ntz(
        F.year(sent_at),
        F.month(sent_at),
        F.day(sent_at),
        F.hour(sent_at),
        F.lit(0),
        F.lit(0),
    )
    is_clean = F.col("reason").isNull()
    delay_days = F.when(is_clean, F.datediff(sent_at.cast("date"), "sale_date"))
    labelled_lines = with_rejection_reason(feed).select(
        "line_id", "sent_at", "sale_date", "reason"
    )
    hourly_metrics = (
        deduplicate_stream(labelled_lines, ["line_id"])
        .groupBy(hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("raw_lines"),
            F.count_if(is_clean).alias("clean_lines"),
            (F.count("reason") / F.count("*")).alias("removed_rate"),
            F.count_if(delay_days > 0).alias("late_lines"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
    return upserted(hourly_metrics, folder, ["hour_start"])


def live_sku_recency(
    raw_lines: DataFrame, folder: str, min_sale_days: int = MIN_SALE_DAYS
) -> LiveTable:
    """Maintain each SKU's sale days, eligibility, last price and zero-sales streak.

    State is keyed by SKU and day to distribute hot SKUs across tasks. The zero-sales streak is
    computed on read, because storing it would require updating every row daily.
    """
    recency_table = VersionedTable(
        raw_lines.sparkSession, join_path(folder, "table"), _RECENCY_SCHEMA, ["sku"]
    )
    daily_prices = (
        clean_lines(raw_lines)
        .groupBy("sku", F.col("sale_date").alias("last_sale"))
        .agg(F.avg("unit_price").alias("last_price"))
        .withColumn("sale_days", F.array("last_sale"))
    )

    def upsert_batch(changed_days: DataFrame, _: int) -> None:
        changed_days.persist()
        try:
            recency_table.upsert(_merge_sale_days(recency_table.read(), changed_days))
        finally:
            changed_days.unpersist()

    live_table = LiveTable(
        on_each_batch(daily_prices, folder, upsert_batch), recency_table.read
    )
    return live_table.viewed_as(partial(_compute_recency, min_sale_days=min_sale_days))


def _accumulate_daily_totals(
    batch_totals: DataFrame, stored_totals: DataFrame
) -> DataFrame:
    """Return updated totals for each SKU and day present in the batch."""
    partial_totals = batch_totals.unionByName(
        stored_totals.join(batch_totals, DAY_KEYS, "left_semi")
    )
    return partial_totals.groupBy(*DAY_KEYS).agg(
        F.sum("sales").alias("sales"),
        (F.sum(F.col("unit_price") * F.col("n_lines")) / F.sum("n_lines")).alias(
            "unit_price"
        ),
        F.sum("n_lines").alias("n_lines"),
    )


def _merge_sale_days(skus: DataFrame, changed_days: DataFrame) -> DataFrame:
    """Merge changed sale days into the affected SKU rows. The merge is idempotent."""
    existing_rows = skus.join(changed_days.select("sku").distinct(), "sku", "left_semi")
    return (
        existing_rows.withColumn("is_fresh", F.lit(False))
        .unionByName(changed_days.withColumn("is_fresh", F.lit(True)))
        .groupBy("sku")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("sale_days"))).alias("sale_days"),
            F.max("last_sale").alias("last_sale"),
            F.max_by("last_price", F.struct("last_sale", "is_fresh")).alias(
                "last_price"
            ),
        )
    )


def _compute_recency(skus: DataFrame, min_sale_days: int) -> DataFrame:
    active_days = F.array_size("sale_days").cast("long")
    latest_sale = skus.agg(F.max("last_sale")).scalar()
    return skus.select(
        "sku",
        active_days.alias("active_days"),
        (active_days >= min_sale_days).alias("is_eligible"),
        F.array_min("sale_days").alias("first_sale"),
        "last_sale",
        "last_price",
        F.datediff(latest_sale, "last_sale").alias("zero_streak"),
    )
