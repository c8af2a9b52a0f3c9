"""The monthly berthing report and its variants."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    grouping,
    lag,
    lit,
    row_number,
    upper,
    when,
)

from quayside.functions.aggregates import safe_divide, sum_where
from quayside.functions.calendar import (
    timestamp_ntz_literal,
    month_number,
    month_sort_keys,
)
from quayside.operators.joins import union_by_name
from quayside.plans.facts.berthing import TIME_AT_BERTH, WAITING_TIME
from quayside.plans.facts.totals import (
    roll_up_totals,
    as_totals,
    berthing_totals,
    mean_duration,
    with_duration_totals,
)
from quayside.plans.reports.scopes import (
    DEFAULT_SCOPES,
    Scope,
    join_scope_table,
    with_scope,
)
from quayside.schemas import BERTHING_FACT, BERTHINGS, DURATIONS
from quayside.sources.tables import read_table, read_typed
from quayside.years import LOAD_YEARS, REPORT_YEARS, YEAR_END_CUTOFF, YearRange

REPORT_KEY = ("localizacao", "ano", "mes")

# Report columns in output order, mapped to their display headers.
REPORT_HEADERS = {
    "localizacao": "Localização",
    "numero_atracacoes": "Número de Atracações",
    "tempo_espera_medio": "Tempo de espera médio",
    "tempo_atracado_medio": "Tempo atracado médio",
    "mes": "Mes",
    "ano": "Ano",
}


def report_measures() -> list[Column]:
    """Return expressions that aggregate totals into a berthing count and two mean durations."""
    return [
        F.sum("berthings").alias("numero_atracacoes"),
        mean_duration(WAITING_TIME).alias("tempo_espera_medio"),
        mean_duration(TIME_AT_BERTH).alias("tempo_atracado_medio"),
    ]


def summarise_totals(
    totals: DataFrame,
    scopes: Sequence[Scope],
    report_years: YearRange,
    **further: Column,
) -> DataFrame:
    """Aggregate additive totals of the berthing fact by scope, year and month string."""
    scoped = with_scope(totals.where(report_years.holds("ano")), scopes)
    extra_measures = [measure.alias(name) for name, measure in further.items()]
    monthly = scoped.groupBy(*REPORT_KEY).agg(*report_measures(), *extra_measures)
    return monthly.select(*REPORT_HEADERS, *further)


def summarise_months(
    fact: DataFrame,
    scopes: Sequence[Scope] = DEFAULT_SCOPES,
    report_years: YearRange = REPORT_YEARS,
    **further: Column,
) -> DataFrame:
    """Aggregate berthing fact rows by scope, year and month string."""
    return summarise_totals(as_totals(fact), scopes, report_years, **further)


def sort_report(report: DataFrame) -> DataFrame:
    """Sort by year, month, count and label, and number the rows as ``row_no``.

    The unpartitioned window is safe because the report has only one row per scope and month.
    """
    window = Window.orderBy(
        "ano", *month_sort_keys(col("mes")), "numero_atracacoes", "localizacao"
    )
    return report.withColumn(
        "row_no", row_number().over(window).cast("bigint")
    ).orderBy("row_no")


def monthly_berthing_report(
    spark: SparkSession,
    data_dir: str,
    scopes: Sequence[Scope] = DEFAULT_SCOPES,
    report_years: YearRange = REPORT_YEARS,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Compute the monthly berthing count, mean waiting time and mean time at berth per scope.

    ``years`` selects the source years to read and ``report_years`` the berthing years to report.
    They differ because a berthing may appear in another year's source file.
    """
    totals = berthing_totals(spark, data_dir, years)
    return sort_report(summarise_totals(totals, scopes, report_years))


def report_from_store(
    spark: SparkSession,
    store_dir: str,
    scopes: Sequence[Scope] = DEFAULT_SCOPES,
    report_years: YearRange = REPORT_YEARS,
) -> DataFrame:
    """Build the monthly report from the berthing fact table that a load wrote to ``store_dir``."""
    fact = spark.read.parquet(f"{store_dir}/{BERTHING_FACT}")
    return sort_report(summarise_months(fact, scopes, report_years))


def report_by_scopes(
    spark: SparkSession,
    data_dir: str,
    report_years: YearRange = REPORT_YEARS,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Build the monthly report for every scope in the ``report_scopes`` table.

    Scopes that share a label are aggregated separately, and identical output rows are deduplicated.
    """
    scope_columns = ["localizacao", "sguf_like", "regiao_like"]
    scopes = (
        read_table(spark, data_dir, "report_scopes").select(*scope_columns).distinct()
    )
    totals = berthing_totals(spark, data_dir, years).where(report_years.holds("ano"))
    pre_aggregated = roll_up_totals(totals, "sguf", "regiao_geografica", "ano", "mes")
    return (
        join_scope_table(pre_aggregated, scopes)
        .groupBy(*scope_columns, "ano", "mes")
        .agg(*report_measures())
        .select(*REPORT_HEADERS)
        .distinct()
    )


def report_restatement(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = YEAR_END_CUTOFF,
    scopes: Sequence[Scope] = DEFAULT_SCOPES,
    report_years: YearRange = REPORT_YEARS,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Return before and after values for the report rows changed by late-arriving records.

    A record is late if it was received at or after ``cutoff``. Both versions come from one join:
    a berthing-duration pair counts towards the earlier version only if neither record was late.
    """
    before_cutoff = col("received_at") < timestamp_ntz_literal(cutoff)
    totals = with_duration_totals(
        read_typed(spark, data_dir, BERTHINGS, years).withColumn(
            "early_berthing", before_cutoff
        ),
        read_typed(spark, data_dir, DURATIONS, years).withColumn(
            "early_durations", before_cutoff
        ),
        apart=["early_durations"],
    )
    both_on_time = col("early_berthing") & col("early_durations")

    def mean_before_cutoff(measure: str) -> Column:
        return safe_divide(
            sum_where(f"{measure}_sum", both_on_time),
            sum_where(f"{measure}_count", both_on_time),
        )

    return (
        with_scope(totals.where(report_years.holds("ano")), scopes)
        .groupBy(*REPORT_KEY)
        .agg(
            sum_where("berthings", both_on_time).alias("count_before"),
            F.sum("berthings").alias("count_after"),
            mean_before_cutoff(WAITING_TIME).alias("waiting_before"),
            mean_duration(WAITING_TIME).alias("waiting_after"),
            mean_before_cutoff(TIME_AT_BERTH).alias("berth_before"),
            mean_duration(TIME_AT_BERTH).alias("berth_after"),
        )
        .where(col("count_before") != col("count_after"))
    )


def report_year_over_year(
    spark: SparkSession,
    data_dir: str,
    scopes: Sequence[Scope] = DEFAULT_SCOPES,
    report_years: YearRange = REPORT_YEARS,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Compare each scope's monthly measures year over year, including months with no data."""
    comparison_years = YearRange(report_years.first - 1, report_years.last)
    group_keys = ["localizacao", "ano", "month_no"]
    totals = berthing_totals(spark, data_dir, years).where(
        comparison_years.holds("ano")
    )
    valid_totals = totals.withColumn("month_no", month_number(col("mes"))).dropna(
        subset="month_no"
    )
    month_spine = (
        spark.range(1, 13, numPartitions=1)
        .select(col("id").cast("int").alias("month_no"), lit(0).alias("berthings"))
        .withColumn("ano", comparison_years.explode())
        .withColumn("localizacao", explode(lit([scope.label for scope in scopes])))
    )
    monthly = (
        union_by_name(
            [roll_up_totals(with_scope(valid_totals, scopes), *group_keys), month_spine]
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("berthings").alias("berthings"),
            mean_duration(WAITING_TIME).alias("waiting"),
        )
    )
    yoy_window = Window.partitionBy("localizacao", "month_no").orderBy("ano")
    previous_count = lag("berthings").over(yoy_window)
    return monthly.select(
        *group_keys,
        "berthings",
        previous_count.alias("previous_berthings"),
        safe_divide(col("berthings") - previous_count, previous_count).alias(
            "berthings_change"
        ),
        col("waiting").alias("mean_waiting"),
        lag("waiting").over(yoy_window).alias("previous_mean_waiting"),
    ).where(report_years.holds("ano"))


def geography_rollup(
    spark: SparkSession,
    data_dir: str,
    report_years: YearRange = REPORT_YEARS,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Roll up the report measures to country, region, state and port level, by year and month."""
    area_columns = ["region", "state", "cdporto"]
    period_columns = ["ano", "month_no"]
    pre_aggregated = roll_up_totals(
        berthing_totals(spark, data_dir, years).where(report_years.holds("ano")),
        upper("regiao_geografica").alias("region"),
        upper("sguf").alias("state"),
        "cdporto",
        "ano",
        month_number(col("mes")).alias("month_no"),
    )
    grouping_sets = [
        area_columns[:i] + period_columns[:j] for i in range(4) for j in (1, 2)
    ]
    area_level = (
        when(grouping("region") == 1, "country")
        .when(grouping("state") == 1, "region")
        .when(grouping("cdporto") == 1, "state")
        .otherwise("port")
    )
    period_level = when(grouping("month_no") == 1, "year").otherwise("month")
    rollup = pre_aggregated.groupingSets(
        grouping_sets, *area_columns, *period_columns
    ).agg(
        area_level.alias("area_level"),
        period_level.alias("period_level"),
        F.sum("berthings").alias("berthings"),
        mean_duration(WAITING_TIME).alias("mean_waiting"),
        mean_duration(TIME_AT_BERTH).alias("mean_berth"),
    )
    return rollup.select(
        "area_level",
        "period_level",
        *area_columns,
        *period_columns,
        "berthings",
        "mean_waiting",
        "mean_berth",
    )
