"""Anomaly scores that prioritise silver rows for review.

Each tick has five *deviations*, all near 0 for normal data: its price and volume changes relative to
neighbouring ticks, its message's implied exchange rate relative to the market rate, its ingestion delay, and
its excursion. Changes are divided by the square root of the elapsed minutes, since prices drift further over
longer gaps. An excursion is a transient spike away from the prices on both sides, and is not scaled by the gap.

The model is the scale of each deviation per series, so a jump that is normal for a small token is an
outlier for a pegged one. Scales are estimated with quantiles, which are robust to the anomalous ticks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstrata.analytics.ticks import (
    SERIES_KEYS,
    EVENT_TIME_COLUMN,
    is_valid_tick,
    filter_valid_ticks,
    valid_volume,
)
from tickstrata.feed import Feed
from tickstrata.functions.clock import MINUTE, to_local_time, ntz_to_micros
from tickstrata.monitoring.quotes import with_market_rate, with_neighbour_medians
from tickstrata.operators.matching import Lookup
from tickstrata.sources.scratch import materialize
from tickstrata.sources.warehouse import Warehouse

# Minimum scale for each deviation, so that scoring is not oversensitive on a flat series.
MIN_DEVIATION_SCALES = {
    "price_move": 0.0002,
    "volume": 0.005,
    "exchange_rate": 0.0005,
    "delay": 0.1,
    "excursion": 0.01,
}
# These use only the market-wide scale. All assets share one exchange rate, so a stale series must not learn
# its offset as normal. Likewise, excursions distort a sparse series' daily highs and lows as much as any other's.
MARKET_WIDE_DEVIATIONS = ("exchange_rate", "excursion")
NEIGHBOURS_EACH_SIDE = 5
SCALE_QUANTILE = 0.8
# Prior strength: at this many ticks, a series' own scale and the market scale have equal weight.
PRIOR_TICKS = 20
# A tick whose scaled deviations have this Euclidean norm scores 0.5. Anything higher is flagged.
REVIEW_DISTANCE = 10.0
NORMAL_DELAY = 10 * MINUTE
_BINS_PER_DOUBLING = 8


def compute_deviations(ticks: DataFrame, feed: Feed) -> DataFrame:
    """Return each tick with its five deviations, which are null where they cannot be computed."""

    def time_scaled_change(column: str) -> Callable[[Column], Column]:
        def change_from(neighbour: Column) -> Column:
            minutes = 1 + F.abs(F.col("minute") - neighbour["minute"])
            return (F.col(column) - neighbour[column]) / F.sqrt(minutes)

        return change_from

    # The primary key without its currency suffix identifies a message, which has at most one row per currency.
    primary_key = F.col("primary_key")
    currency_code = F.col("currency")
    message_key = F.when(
        primary_key.endswith(currency_code),
        F.left(primary_key, F.length(primary_key) - F.length(currency_code)),
    ).otherwise(primary_key)

    def message_price(currency: str) -> Column:
        return F.max(F.when(currency_code == currency, F.col("price"))).over(
            Window.partitionBy("message")
        )

    latency_micros = ntz_to_micros(
        to_local_time("_ingested_at_utc", feed.zone)
    ) - ntz_to_micros(EVENT_TIME_COLUMN)
    # Long delays are common, so they are log-scaled. Future-dated quotes are penalised linearly per minute.
    delay = F.when(
        latency_micros >= 0, F.log1p(latency_micros / NORMAL_DELAY)
    ).otherwise(latency_micros / MINUTE * REVIEW_DISTANCE)
    features = {
        "minute": ntz_to_micros(EVENT_TIME_COLUMN) / MINUTE,
        "log_price": F.log("price"),
        "log_volume": F.log(valid_volume()),
    }
    deviation_fns = {
        "price_move": time_scaled_change("log_price"),
        "volume": time_scaled_change("log_volume"),
    }
    deviation_fns["excursion"] = (
        lambda neighbour: F.col("log_price") - neighbour["log_price"]
    )
    prepared = ticks.withColumns({**features, "delay": delay})
    with_medians = with_neighbour_medians(
        prepared, NEIGHBOURS_EACH_SIDE, F.struct(*features), deviation_fns
    )
    deviations = with_medians.withColumn("message", message_key).select(
        "primary_key",
        *SERIES_KEYS,
        EVENT_TIME_COLUMN,
        "price",
        *deviation_fns,
        (
            message_price(feed.counter_currency) / message_price(feed.base_currency)
        ).alias("implied_rate"),
        "delay",
    )
    with_rates = with_market_rate(
        deviations, F.col("currency") == feed.base_currency, "primary_key"
    )
    rate_deviation = F.log(F.col("implied_rate") / F.col("market_rate"))
    return with_rates.withColumn("exchange_rate", rate_deviation).drop(
        "implied_rate", "market_rate"
    )


def estimate_deviation_scales(deviations: DataFrame) -> DataFrame:
    """Estimate ``usual_<deviation>`` per series: a quantile of its magnitude, shrunk towards the market quantile.

    Quantiles come from histograms with logarithmic bins, which are small and do not depend on row order.
    """
    magnitudes = {
        name: F.abs(name) + min_scale
        for name, min_scale in MIN_DEVIATION_SCALES.items()
    }
    histograms = materialize(
        deviations.withColumns(
            {
                name: F.ceil(F.log2(magnitude) * _BINS_PER_DOUBLING)
                for name, magnitude in magnitudes.items()
            }
        )
        .unpivot(SERIES_KEYS, list(magnitudes), "deviation", "bin")
        .filter(F.isnotnull("bin"))
        .groupBy(*SERIES_KEYS, "deviation", "bin")
        .agg(F.count("*").alias("ticks"))
    )
    series_bins = _find_quantile_bins(histograms, [*SERIES_KEYS, "deviation"])
    market_histograms = histograms.groupBy("deviation", "bin").agg(
        F.sum("ticks").alias("ticks")
    )
    market_bins = _find_quantile_bins(market_histograms, ["deviation"]).select(
        "deviation", F.col("bin").alias("market_bin")
    )
    series_weight = F.when(
        F.col("deviation").isin(*MARKET_WIDE_DEVIATIONS), 0
    ).otherwise(F.col("total"))
    blended_bin = (F.col("bin") * series_weight + F.col("market_bin") * PRIOR_TICKS) / (
        series_weight + PRIOR_TICKS
    )
    scale = F.pow(2.0, blended_bin / _BINS_PER_DOUBLING)
    scale_columns = [
        F.max(F.when(F.col("deviation") == name, scale)).alias(f"usual_{name}")
        for name in MIN_DEVIATION_SCALES
    ]
    return (
        series_bins.join(market_bins, "deviation")
        .groupBy(*SERIES_KEYS)
        .agg(*scale_columns)
    )


def _find_quantile_bins(histograms: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys)
    cumulative_counts = histograms.withColumns(
        {
            "through": F.sum("ticks").over(window.orderBy("bin")),
            "total": F.sum("ticks").over(window),
        }
    )
    target_rank = F.col("total") * SCALE_QUANTILE
    return cumulative_counts.filter(
        (F.col("through") >= target_rank)
        & (F.col("through") - F.col("ticks") < target_rank)
    )


def score_ticks(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Score every silver row from 0 to 1, returning its scaled deviations and naming the largest in ``reason``.

    A row without an asset, an event time or a plausible price scores 1 with reason ``unusable``. The model is
    stored in ``models.usual_deviations``.
    """
    feed = warehouse.feed
    deviations = compute_deviations(filter_valid_ticks(silver, feed), feed)
    model = Lookup(
        warehouse.store(
            "models", "usual_deviations", estimate_deviation_scales(deviations)
        ),
        SERIES_KEYS,
    )
    scaled_deviations = {
        name: F.abs(name) / F.col(f"usual_{name}") for name in MIN_DEVIATION_SCALES
    }
    distance = F.sqrt(
        sum(
            F.coalesce(value * value, F.lit(0.0))
            for value in scaled_deviations.values()
        )
    )
    largest = F.greatest(
        *[
            F.struct(value.alias("size"), F.lit(name).alias("name"))
            for name, value in scaled_deviations.items()
        ]
    )

    def build_output_columns(score: Column, reason: Column) -> list[Column | str]:
        score_columns = [
            score.alias("score"),
            (score > 0.5).alias("needs_review"),
            reason.alias("reason"),
        ]
        return ["primary_key", *SERIES_KEYS, EVENT_TIME_COLUMN, "price", *score_columns]

    scored_ticks = model.join_to(deviations, "primary_key").select(
        *build_output_columns(
            1 - REVIEW_DISTANCE / (distance + REVIEW_DISTANCE), largest["name"]
        ),
        *[
            value.alias(f"{name}_deviation")
            for name, value in scaled_deviations.items()
        ],
    )
    invalid_ticks = silver.filter(
        ~is_valid_tick(EVENT_TIME_COLUMN, feed).eqNullSafe(True)
    ).select(*build_output_columns(F.lit(1.0), F.lit("unusable")))
    return scored_ticks.unionByName(invalid_ticks, allowMissingColumns=True)
