"""Current berthing state and the SCD Type 2 history of duration corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
    year,
)
from pyspark.sql.types import StructType

from quayside.operators.groups import RECEIPT_ORDER, last_per_key
from quayside.operators.joins import union_by_name
from quayside.operators.ordering import (
    lead_value,
    apply_block_window,
    lag_value,
    running_total,
)
from quayside.plans.facts.berthing import BERTHING_ID
from quayside.schemas import BERTHINGS, DURATIONS, MEASURE
from quayside.sinks.store import (
    read_or_empty,
    replace_partitions,
    collect_source_years,
    write_partitions,
)
from quayside.sources.tables import read_typed
from quayside.workspace import materialize, resolve_output_folder, run_concurrently
from quayside.years import LOAD_YEARS, YearRange

_STORE_SCHEMA = f"""
    idatracacao bigint,
    berthing struct<
        received_at timestamp_ntz, seq bigint,
        ano int, mes string, sguf string, regiao_geografica string>,
    durations struct<
        received_at timestamp_ntz, seq bigint, tesperaatracacao {MEASURE}, tatracado {MEASURE}>,
    source_year int
"""


class CurrentBerthings:
    """A fact table with one row per berthing, holding its latest berthing and durations lines.

    Each source's struct is null until its first line arrives. Merges keep the latest line by
    receipt order, so they are idempotent and batches can be applied in any order.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.path = f"{output}/current_berthings"
        self.quarantine_path = f"{output}/quarantine/lines_without_id"
        self.schema = StructType.fromDDL(_STORE_SCHEMA)

    def merge(self, batch_id: int, berthings: DataFrame, durations: DataFrame) -> None:
        """Upsert a batch of typed lines, rewriting only the affected source year partitions."""
        sources = {"berthing": berthings, "durations": durations}
        lines = union_by_name(
            df.select(
                *BERTHING_ID, struct(*self.schema[name].dataType.names).alias(name)
            )
            for name, df in sources.items()
        )
        valid_lines = lines.where("idatracacao IS NOT NULL")
        null_id_lines = lines.where("idatracacao IS NULL").withColumn(
            "batch", lit(batch_id)
        )

        def upsert_valid_lines() -> None:
            existing = self._stored().where(
                col("source_year").isin(collect_source_years(valid_lines))
            )
            latest_aggs = [F.max(name).alias(name) for name in sources]
            merged = (
                existing.unionByName(valid_lines)
                .groupBy(*BERTHING_ID)
                .agg(*latest_aggs)
            )
            write_partitions(merged, self.path)

        run_concurrently(
            self.spark,
            upsert_valid_lines,
            lambda: write_partitions(null_id_lines, self.quarantine_path, ["batch"]),
        )

    def read(self) -> DataFrame:
        """Return the berthings that have both a berthing line and a durations line."""
        return (
            self._stored()
            .dropna(subset=["berthing", "durations"])
            .select(
                "source_year",
                "idatracacao",
                col("berthing.seq").alias("berthing_seq"),
                col("durations.seq").alias("times_seq"),
                "berthing.*",
                "durations.*",
                greatest("berthing.received_at", "durations.received_at").alias(
                    "updated_at"
                ),
            )
            .drop(*RECEIPT_ORDER)
        )

    def _stored(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, self.schema)


def berthing_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Upsert lines in one batch per year of receipt, keeping one current row per berthing.

    The last batch is replayed to simulate a retry, which is a no-op because merges are idempotent.
    """
    store = CurrentBerthings(spark, resolve_output_folder(spark, output))
    sources = [
        read_typed(spark, data_dir, dataset, years)
        for dataset in (BERTHINGS, DURATIONS)
    ]
    receipt_year = year("received_at")
    receipt_times = union_by_name(df.select("received_at") for df in sources)
    batch_ids = receipt_times.agg(sort_array(collect_set(receipt_year))).first()[0]
    for batch_id in batch_ids + batch_ids[-1:]:
        store.merge(batch_id, *(df.where(receipt_year == batch_id) for df in sources))
    return store.read()


def build_duration_history(durations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per change to a berthing's durations."""
    received_at = col("received_at")
    day = col("received_at").cast("date")
    valid_lines = durations.where("idatracacao IS NOT NULL").select(
        *BERTHING_ID, *RECEIPT_ORDER, struct(*DURATIONS.measures).alias("values")
    )
    deduped = last_per_key(valid_lines, [*BERTHING_ID, "received_at"], ["seq"])
    lagged = apply_block_window(
        deduped, BERTHING_ID, ["received_at"], day, was=lag_value(col("values"))
    )
    changes = materialize(lagged.where("NOT values <=> was").drop("seq", "was"))
    versions = apply_block_window(
        changes,
        BERTHING_ID,
        ["received_at"],
        day,
        version_no=running_total(lit(1)),
        valid_to=lead_value(received_at),
    )
    return versions.select(
        "source_year",
        "idatracacao",
        col("version_no").cast("int"),
        "values.*",
        received_at.alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def duration_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each berthing's durations so that past reports can be reproduced."""
    versions = build_duration_history(read_typed(spark, data_dir, DURATIONS))
    return replace_partitions(
        versions, f"{resolve_output_folder(spark, output)}/duration_history"
    )
