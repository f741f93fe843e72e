"""Audits of monthly deliveries: late-arriving records and changes in reissued files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from flagfall.dataset import Dataset
from flagfall.functions.clock import year_month
from flagfall.functions.numeric import percent
from flagfall.operators.enrichment import with_calendar
from flagfall.schemas import MONTH_COLUMNS, TRIP_TYPES
from flagfall.settings import DEFAULTS, Settings
from flagfall.sources.inputs import TableFolder
from flagfall.sources.listing import file_month
from flagfall.storage import materialize_as_parquet


def late_arrival_profile(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each pickup month's cumulative completeness by arrival delay, to show when it can be treated as final."""
    trips = with_calendar(Dataset(spark, data_dir, settings).clean_trips, settings)
    delay = expr(
        "12 * (year(file_month) - pickup_year) + month(file_month) - pickup_month AS months_late"
    )
    arrivals = (
        trips.groupBy("source_file", *MONTH_COLUMNS)
        .count()
        .withColumn("file_month", file_month("source_file"))
        .groupBy(year_month(), delay)
        .agg(expr("sum(count) AS trips"))
    )
    running_total = (
        "sum(trips) OVER (PARTITION BY year_month ORDER BY months_late NULLS LAST)"
    )
    return arrivals.withColumn(
        "complete_percent",
        percent(running_total, "sum(trips) OVER (PARTITION BY year_month)"),
    )


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, added and removed rows in each reissued edition, relative to the previous edition.

    Trips have no primary key, so an updated row counts as one removal and one addition. Duplicate rows are compared by
    count rather than joined.
    """
    tables = TableFolder(spark, data_dir)
    reissued = tables.reissued_trips()
    file_editions = materialize_as_parquet(
        reissued.groupBy("source_file").agg(
            expr("sort_array(collect_set(edition)) AS editions")
        )
    )
    originals = (
        tables.raw_trips()
        .join(file_editions, "source_file", "semi")
        .withColumn("edition", lit(1))
    )
    occurrence_patterns = (
        originals.unionByName(reissued)
        .groupBy("source_file", "edition", *TRIP_TYPES)
        .count()
        .groupBy("source_file", *TRIP_TYPES)
        .agg(expr("sort_array(collect_list(struct(edition, count))) AS copies"))
        .groupBy("source_file", "copies")
        .agg(expr("count(*) AS distinct_rows"))
    )
    edition_counts = (
        occurrence_patterns.join(file_editions, "source_file")
        .selectExpr("*", "posexplode(editions) AS (position, edition)")
        .selectExpr("*", "coalesce(get(editions, position - 1), 1) AS previous_edition")
        .selectExpr(
            "*",
            "distinct_rows * coalesce(map_from_entries(copies)[previous_edition], 0) AS before",
            "distinct_rows * coalesce(map_from_entries(copies)[edition], 0) AS after",
        )
    )
    return edition_counts.groupBy("source_file", "edition", "previous_edition").agg(
        expr("sum(least(before, after)) AS kept_rows"),
        expr("sum(greatest(after - before, 0)) AS added_rows"),
        expr("sum(greatest(before - after, 0)) AS removed_rows"),
    )
