"""Row count audits: cleaning rule violations, monthly reconciliation, zone join coverage and missing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from flagfall.dataset import Dataset
from flagfall.frames import literal_table
from flagfall.functions.clock import year_month
from flagfall.functions.numeric import percent
from flagfall.operators.cleaning import is_clean, outcome_counts
from flagfall.operators.enrichment import FILL_DEFAULTS
from flagfall.operators.grids import study_months
from flagfall.schemas import PICKUP
from flagfall.settings import DEFAULTS, Settings
from flagfall.sources.listing import file_month


def violation_report(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the raw trips that violate each cleaning rule, are missing a validated field, or pass cleaning."""
    counts = Dataset(spark, data_dir, settings).raw_trips.agg(*outcome_counts(settings))
    return (
        counts.withColumn("all_rows", col("total"))
        .unpivot("all_rows", counts.columns, "measure", "row_count")
        .select(
            "measure",
            "row_count",
            F.round(percent("row_count", "all_rows"), 3).alias("percent_of_total"),
        )
    )


def reconcile_monthly_counts(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile row counts between each month's source file and its partition.

    Rows are counted once per source file and target partition. Each count is then attributed to both the file month and
    the partition month, so that ``file_rows - dropped_rows - moved_out + moved_in = partition_rows``.
    """
    target_month = when(is_clean(settings), expr(f"trunc(date({PICKUP}), 'MM')")).alias(
        "to_month"
    )
    counts = (
        Dataset(spark, data_dir, settings)
        .raw_trips.groupBy("source_file", target_month)
        .count()
    )
    stacked_counts = counts.withColumn(
        "from_month", file_month("source_file")
    ).selectExpr(
        "*", "stack(2, true, from_month, false, to_month) AS (is_file, month_start)"
    )
    metric_conditions = {
        "file_rows": "is_file",
        "dropped_rows": "is_file AND to_month IS NULL",
        "moved_out": "is_file AND to_month != from_month",
        "moved_in": "NOT is_file AND to_month IS DISTINCT FROM from_month",
        "partition_rows": "NOT is_file",
    }
    return (
        study_months(spark, settings)
        .join(stacked_counts, "month_start", "left")
        .groupBy(year_month())
        .agg(
            *(
                expr(f"sum(IF({condition}, count, 0)) AS {name}")
                for name, condition in metric_conditions.items()
            )
        )
        .withColumn("dropped_percent", F.round(percent("dropped_rows", "file_rows"), 2))
    )


def join_coverage(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count trips with no matching borough or toll-area flag before and after cleaning, plus the flagged zones."""
    data = Dataset(spark, data_dir, settings)
    zone_counts = data.raw_trips.groupBy("pulocationid").agg(
        expr("count(*) AS raw"), count_if(is_clean(settings)).alias("clean")
    )
    boroughs = data.zone_lookup.selectExpr("locationid AS pulocationid", "borough")
    zones = zone_counts.join(boroughs, "pulocationid", "left").join(
        data.zone_flags, "pulocationid", "full"
    )
    stage_structs = [f"""struct(
            '{stage}' AS stage,
            coalesce(sum({stage}), 0) AS trips,
            coalesce(sum({stage}) FILTER (WHERE borough IS NULL), 0) AS without_borough,
            coalesce(sum({stage}) FILTER (WHERE is_crz_zone IS NULL), 0) AS without_flag,
            count(is_crz_zone) AS zones,
            count_if(is_crz_zone) AS crz_zones)""" for stage in ("raw", "clean")]
    return zones.selectExpr(f"array({', '.join(stage_structs)}) AS stages").selectExpr(
        "inline(stages)"
    )


def fill_value_profile(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the missing value count and mode of each imputed column, to help validate its default fill value."""
    combinations = (
        Dataset(spark, data_dir, settings).clean_trips.groupBy(*FILL_DEFAULTS).count()
    )
    stack_args = [
        (
            f"'{name}', NULL, {name}"
            if isinstance(default, str)
            else f"'{name}', nanvl({name}, NULL), NULL"
        )
        for name, default in FILL_DEFAULTS.items()
    ]
    frequencies = (
        combinations.selectExpr(
            "count",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, number, text)",
        )
        .groupBy("column_name", "number", "text")
        .agg(expr("sum(count) AS count"))
    )
    has_value = "(number IS NOT NULL OR text IS NOT NULL)"
    zero_counts = literal_table(
        spark, [(name, 0) for name in FILL_DEFAULTS], "column_name string, count bigint"
    )
    return (
        frequencies.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            expr(f"sum(IF({has_value}, 0, count)) AS missing_rows"),
            expr(f"sum(IF({has_value}, count, 0)) AS present_rows"),
            expr(
                f"min(struct(-count AS rarity, number, text)) FILTER (WHERE {has_value}) AS mode"
            ),
        )
        .selectExpr(
            "* EXCEPT (mode)",
            "mode.number AS mode_number",
            "mode.text AS mode_text",
            "coalesce(-mode.rarity, 0) AS mode_rows",
        )
    )
