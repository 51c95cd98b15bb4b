"""Gold layer: monthly volumes, costs and economics per well."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.functions.calendar import month_start
from welltally.functions.numeric import round_half_away
from welltally.operators.dedupe import (
    delivery_sort_key,
    group_deliveries,
    extract_measures,
)
from welltally.operators.expectations import Rule
from welltally.operators.month_sums import deduplicate_for_monthly_sums
from welltally.operators.placement import BalancedPartitioner
from welltally.plans.silver import (
    drop_extra_columns,
    read_silver_rows,
    read_valid_lines,
    estimate_dedup_partitions,
)
from welltally.sources.feeds import COSTS, OIL, OPEX, PRICES, PRODUCTION, Feed
from welltally.tables import SILVER

# Maps each daily measure to the name of its monthly sum column.
MONTHLY_SUMS = {
    "aceite_bbl": "oil_bbl",
    "gas_m3": "gas_m3",
    "agua_bbl": "agua_bbl",
    "opex_usd": "opex_usd",
    "capex_usd": "capex_usd",
}

REVENUE_EXPR = "(precio_usd_bbl * oil_bbl)"
MARGIN_EXPR = f"({REVENUE_EXPR} - opex_usd)"
CUMULATIVE_WINDOW = "OVER (PARTITION BY pozo_id ORDER BY mes ROWS UNBOUNDED PRECEDING)"


@dataclass(frozen=True)
class Kpi:
    """Definition of a column in the KPI table.

    ``formula`` is a SQL expression over the month's unrounded sums and price; if omitted, the sum
    or price called ``name`` is used directly. ``needs`` names a required sum column that not every
    caller provides. For a subtraction, ``magnitude`` is the size of its operands; see
    :func:`round_half_away`.
    """

    name: str
    formula: str | None = None
    decimals: int = 2
    needs: str = "oil_bbl"
    magnitude: str | None = None

    def exact(self) -> str:
        """Return the SQL expression for the unrounded value, aliased as ``exact_<name>``."""
        return f"{self.formula or self.name} AS exact_{self.name}"

    def stored(self) -> Column:
        """Return the :meth:`exact` value rounded for storage."""
        return round_half_away(
            f"exact_{self.name}", self.decimals, self.magnitude
        ).alias(self.name)


MONTHLY_OIL = Kpi("oil_bbl")
KPI_COLUMNS = (
    MONTHLY_OIL,
    Kpi("gas_m3", needs="gas_m3"),
    Kpi("agua_bbl", needs="agua_bbl"),
    Kpi("opex_usd"),
    Kpi("capex_usd", needs="capex_usd"),
    Kpi("precio_usd_bbl"),
    Kpi(
        "lifting_cost_usd_bbl", "if(oil_bbl > 0, opex_usd / oil_bbl, NULL)", decimals=4
    ),
    Kpi("ingreso_usd", REVENUE_EXPR),
    Kpi("margen_usd", MARGIN_EXPR, magnitude=f"abs({REVENUE_EXPR}) + abs(opex_usd)"),
    Kpi("gor", "if(oil_bbl > 0, gas_m3 / oil_bbl, NULL)", decimals=4, needs="gas_m3"),
    Kpi(
        "rentabilidad_pct",
        f"100 * try_divide({MARGIN_EXPR}, {REVENUE_EXPR})",
        magnitude="100 + abs(exact_rentabilidad_pct)",
    ),
    Kpi("oil_bbl_cum", f"sum(oil_bbl) {CUMULATIVE_WINDOW}"),
    Kpi("capex_cum", f"sum(capex_usd) {CUMULATIVE_WINDOW}", needs="capex_usd"),
)
CUMULATIVE_COLUMNS = ("oil_bbl_cum", "capex_cum")

KPI_RULES = (
    Rule("oil_non_negative", "oil_bbl >= 0"),
    Rule("opex_non_negative", "opex_usd >= 0"),
    Rule("precio_positive_or_null", "precio_usd_bbl IS NULL OR precio_usd_bbl > 0"),
    Rule("gor_reasonable", "gor IS NULL OR gor BETWEEN 100 AND 5000"),
    Rule(
        "rentabilidad_range",
        "rentabilidad_pct IS NULL OR rentabilidad_pct BETWEEN -200 AND 200",
    ),
)


def sum_by_well_month(daily_rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum the daily measures by well and month without rounding, alongside any ``extra_aggs``."""
    sums = [
        F.expr(f"sum({daily_col}) AS {monthly_col}")
        for daily_col, monthly_col in MONTHLY_SUMS.items()
        if daily_col in daily_rows.columns
    ]
    return daily_rows.groupBy("pozo_id", month_start("fecha").alias("mes")).agg(
        *extra_aggs, *sums
    )


def get_monthly_prices(prices: DataFrame) -> DataFrame:
    """Return the earliest price quote of each month, even if that quote is null."""
    dated = prices.filter("fecha IS NOT NULL")
    return dated.groupBy(month_start("fecha").alias("mes")).agg(
        F.expr("min_by(precio_usd_bbl, fecha) AS precio_usd_bbl")
    )


def join_monthly_price(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Left-join the monthly price on ``mes``. The broadcast side has one row per calendar month."""
    return rows.join(F.broadcast(get_monthly_prices(prices)), "mes", "left")


def union_daily_records(
    production: DataFrame, costs: DataFrame, *passthrough: str
) -> DataFrame:
    """Union the production and cost tables so that one aggregation sums both without a join."""
    readings = drop_extra_columns(production, PRODUCTION, *passthrough).withColumn(
        "is_reading", F.lit(True)
    )
    return readings.unionByName(
        drop_extra_columns(costs, COSTS, *passthrough), allowMissingColumns=True
    )


def deduplicate_and_join_daily(
    rows_by_feed: Mapping[Feed, DataFrame], whole_months: bool = False
) -> DataFrame:
    """Return one row per well-day with its first delivered reading and cost line.

    A single shuffle deduplicates and joins both feeds. As the feeds grow, it spreads each
    well-month over more partitions, until the monthly aggregation reshuffles every daily row.
    ``whole_months`` keeps each well-month in one partition of bounded size, at the cost of an eager
    row count.
    """

    def deduplicate(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        first_per_feed = (
            F.expr(f"min({feed.name}) AS {feed.name}") for feed in rows_by_feed
        )
        return group_deliveries(rows, keys).agg(*first_per_feed).select(*rows.columns)

    readings, costs = (
        rows.selectExpr(
            *feed.keys, f"{delivery_sort_key(feed.measures)} AS {feed.name}"
        )
        for feed, rows in rows_by_feed.items()
    )
    combined = readings.unionByName(costs, allowMissingColumns=True)
    if whole_months:
        deduplicated = BalancedPartitioner(combined, SILVER[PRODUCTION]).reduce(
            combined, deduplicate
        )
    else:
        deduplicated = deduplicate(combined, PRODUCTION.keys)
    measures = (
        column
        for feed in rows_by_feed
        for column in extract_measures(feed.name, feed.measures)
    )
    is_reading = f"{PRODUCTION.name} IS NOT NULL AS is_reading"
    return deduplicated.selectExpr(*PRODUCTION.keys, is_reading, *measures)


def aggregate_monthly_totals(daily_rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum the daily measures for each well-month that has production readings.

    ``daily_rows`` comes from :func:`union_daily_records` or :func:`deduplicate_and_join_daily`.
    Readings with a null date are grouped under a null month; costs with a null date are excluded.
    """
    totals = sum_by_well_month(
        daily_rows, F.expr("bool_or(is_reading) AS produced"), *extra_aggs
    )
    cost_cols = (name for name in COSTS.measures if name in daily_rows.columns)
    dated_costs = {name: F.expr(f"if(mes IS NULL, NULL, {name})") for name in cost_cols}
    return totals.filter("produced").drop("produced").withColumns(dated_costs)


def derive_kpis(
    totals: DataFrame, prices: DataFrame, passthrough: Sequence[str] = ()
) -> DataFrame:
    """Compute KPIs from :func:`aggregate_monthly_totals`, followed by the ``passthrough`` columns.

    Margin is revenue minus opex; capex is only accumulated. Rounding is applied last. ``totals``
    must hold each well's full history, unless ``passthrough`` includes the ``CUMULATIVE_COLUMNS``,
    in which case individual months can be passed and no shuffle is needed.
    """
    kpis = [
        kpi
        for kpi in KPI_COLUMNS
        if kpi.needs in totals.columns and kpi.name not in passthrough
    ]
    unrounded = join_monthly_price(totals, prices).selectExpr(
        "*", *(kpi.exact() for kpi in kpis)
    )
    return unrounded.select(
        "pozo_id", "mes", *(kpi.stored() for kpi in kpis), *passthrough
    )


def compute_monthly_kpis(
    production: DataFrame, costs: DataFrame, prices: DataFrame
) -> DataFrame:
    """Build the KPI table from the three silver tables, one row per well-month with production."""
    return derive_kpis(
        aggregate_monthly_totals(union_daily_records(production, costs)), prices
    )


def compute_monthly_oil(production: DataFrame) -> DataFrame:
    """Compute only the KPI table's ``oil_bbl``, which needs neither costs nor prices."""
    unrounded = sum_by_well_month(production).selectExpr(
        "pozo_id", "mes", MONTHLY_OIL.exact()
    )
    return unrounded.select("pozo_id", "mes", MONTHLY_OIL.stored())


def read_kpis(
    spark: SparkSession,
    data_dir: str,
    production: Feed = PRODUCTION,
    costs: Feed = COSTS,
    whole_months: bool = False,
) -> DataFrame:
    """Compute KPIs from the archive, limited to those the given feeds' measures support.

    Every measure is part of the deduplication sort key, so Spark cannot prune unused ones itself.
    For ``whole_months``, see :func:`deduplicate_and_join_daily`. When it is set and a feed needs
    multiple partitions, :func:`deduplicate_for_monthly_sums` is worth its extra stages, because it
    sorts only the days that have duplicates.
    """
    rows_by_feed = {
        feed: read_valid_lines(spark, data_dir, feed) for feed in (production, costs)
    }
    if whole_months and any(
        estimate_dedup_partitions(spark, data_dir, feed) > 1 for feed in rows_by_feed
    ):
        daily_rows = union_daily_records(
            *(
                deduplicate_for_monthly_sums(rows, feed.measures)
                for feed, rows in rows_by_feed.items()
            )
        )
    else:
        daily_rows = deduplicate_and_join_daily(rows_by_feed, whole_months)
    return derive_kpis(
        aggregate_monthly_totals(daily_rows), read_silver_rows(spark, data_dir, PRICES)
    )


def read_month_economics(
    spark: SparkSession, data_dir: str, month: Column
) -> DataFrame:
    """Compute oil, costs and margins for one ``month``, filtering out other months before the shuffle."""
    in_month = month_start("fecha") == month
    rows_by_feed = {
        feed: read_valid_lines(spark, data_dir, feed).filter(in_month)
        for feed in (OIL, OPEX)
    }
    kpis = derive_kpis(
        aggregate_monthly_totals(deduplicate_and_join_daily(rows_by_feed)),
        read_silver_rows(spark, data_dir, PRICES),
    )
    return kpis.drop(*CUMULATIVE_COLUMNS)


def read_economics(
    spark: SparkSession, data_dir: str, with_capex: bool = False
) -> DataFrame:
    """Return the oil and financial columns of :func:`read_kpis`, without reading gas or water."""
    return read_kpis(spark, data_dir, OIL, COSTS if with_capex else OPEX)


def read_monthly_oil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply :func:`compute_monthly_oil` to the archived production feed."""
    return compute_monthly_oil(read_silver_rows(spark, data_dir, OIL))
