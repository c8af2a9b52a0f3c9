"""Load a folder of large, uncompressed yearly text files into both fact tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit

from quayside.functions.aggregates import null_count
from quayside.operators.joins import union_by_name
from quayside.plans.intake.files import LONG_RECORDS
from quayside.plans.loads.file_facts import FACT_KEYS, append_facts, build_fact
from quayside.schemas import FACT_IDS, FACT_MEASURES
from quayside.sinks.store import StoredFact, append_run, store_fact
from quayside.sinks.targets import Sink
from quayside.sources.yearly_text import FileParts
from quayside.workspace import resolve_output_folder, run_concurrently
from quayside.years import LOAD_YEARS, YearRange


def write_facts(
    spark: SparkSession,
    facts: Mapping[str, DataFrame],
    output: str,
    overwrite_years: Iterable[int] = (),
) -> dict[str, StoredFact]:
    """Write the fact tables concurrently, each to ``{output}/{name}``; see ``store_fact``."""
    write_tasks = [
        partial(store_fact, facts[name], f"{output}/{name}", overwrite_years)
        for name in facts
    ]
    return dict(zip(facts, run_concurrently(spark, *write_tasks)))


def audit_facts(
    spark: SparkSession, facts: Mapping[str, DataFrame], years: YearRange
) -> DataFrame:
    """Compute counts and totals per fact table and source year. An empty year fails the audit."""
    totals_df = union_by_name(
        fact_df.where(years.holds())
        .groupBy(lit(name).alias("fact"), "source_year")
        .agg(
            count("*").alias("row_count"),
            count_distinct(FACT_IDS[name]).alias("distinct_ids"),
            F.sum(FACT_MEASURES[name]).alias("measure_sum"),
            null_count(FACT_MEASURES[name]).alias("measure_nulls"),
        )
        for name, fact_df in facts.items()
    )
    expected_df = spark.range(years.first, years.last + 1, numPartitions=1).select(
        explode(lit(list(facts))).alias("fact"),
        col("id").cast("int").alias("source_year"),
    )
    return (
        expected_df.join(totals_df, ["fact", "source_year"], "left")
        .fillna(0, ["row_count", "distinct_ids", "measure_nulls"])
        .withColumn("passed", col("row_count") > 0)
    )


def load_years(
    spark: SparkSession,
    text_dir: str,
    output: str | None = None,
    years: YearRange = LOAD_YEARS,
    sink: Sink | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load a folder of ``{year}{dataset}.txt`` files into both fact tables and audit the result.

    Exactly the given years are overwritten, even if the new data is empty, so loading them together
    or separately gives the same result. With a ``sink``, the facts are appended there instead. Long
    records are quarantined. Nothing is written if a file is missing, ends with an unclosed quote
    or, with ``strict``, contains a malformed number; the error identifies the file.
    """
    output = resolve_output_folder(spark, output)
    with FileParts.open(spark, text_dir, years).sound().parse() as parsed:
        if strict:
            parsed.require_numbers()
        if sink:
            return audit_facts(
                spark, append_facts(spark, parsed, output, years, sink), years
            )
        facts = {
            name: build_fact(parsed, name).drop(*key_cols)
            for name, key_cols in FACT_KEYS.items()
        }
        stored_facts, _ = run_concurrently(
            spark,
            lambda: write_facts(spark, facts, output, years),
            lambda: append_run(parsed.long_records(), f"{output}/{LONG_RECORDS}"),
        )
    return audit_facts(
        spark, {name: fact.table for name, fact in stored_facts.items()}, years
    )
