"""Crash-safe merges by key into a partitioned Parquet table.

Only affected partitions are rewritten. Spark overwrites a partition by deleting it and then moving the new one into
place, so a crash between the two steps would lose data. Merged partitions are therefore first written to a write-ahead
journal in the table folder, and unapplied entries from earlier runs are replayed before anything else is read.
Only one writer per table may run at a time.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from flagfall import storage
from flagfall.observations import observed
from flagfall.operators.ranking import best_per_key


def upsert(
    changes: DataFrame,
    path: str,
    keys: Sequence[str],
    precedence: Sequence[str],
    partition: str,
) -> None:
    """Insert new keys and update existing ones, keeping the row with the highest ``precedence`` per key.

    Calls are idempotent and order-independent. ``partition`` must be determined by the keys and have low
    cardinality, such as the month of an hourly timestamp.
    """

    def merge_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return best_per_key(existing.unionByName(updates), keys, precedence)

    _merge(changes, path, partition, merge_latest)


def accumulate(
    increments: DataFrame, path: str, keys: Sequence[str], batch_id: int, partition: str
) -> None:
    """Add ``increments`` (one row per key) to the stored totals. Batches must arrive in ``batch_id`` order.

    Each total stores the id of the last batch applied to it, which makes calls idempotent.
    """
    measures = [name for name in increments.columns if name not in (*keys, partition)]

    def merge_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
        pending = updates.join(
            existing.filter(f"batch_id >= {batch_id}"), list(keys), "anti"
        )
        totals = [F.sum(name).alias(name) for name in measures]
        return (
            existing.unionByName(pending)
            .groupBy(*keys, partition)
            .agg(*totals, F.max("batch_id").alias("batch_id"))
        )

    batch = increments.withColumn("batch_id", lit(batch_id).cast("long"))
    if storage.exists(batch.sparkSession, path):
        _merge(batch, path, partition, merge_totals)
    else:
        # A new table needs no journal: there are no existing rows to lose, and a replay adds any missing keys.
        _write(
            merge_totals(batch.limit(0), storage.materialize(batch)), path, partition
        )


def _merge(
    changes: DataFrame,
    path: str,
    partition: str,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    spark = changes.sparkSession
    schema = changes.schema.toNullable().toDDL()
    journal_dir = f"{path}/_journal"
    for entry_name in storage.list_names(spark, journal_dir):
        if storage.list_names(spark, f"{journal_dir}/{entry_name}") == [
            "ready",
            "rows",
        ]:
            _apply(spark, f"{journal_dir}/{entry_name}", path, schema, partition)

    observation = Observation()
    changes = storage.materialize(
        changes.observe(observation, collect_set(partition).alias("touched"))
    )
    affected = observed(observation).get("touched") or [
        row[0] for row in changes.select(partition).distinct().collect()
    ]
    if not affected:
        return
    existing = storage.read_or_empty(spark, path, schema).filter(
        col(partition).isin(affected)
    )
    merged = combine(existing, changes)

    entry = storage.ManagedFolder(spark, journal_dir)
    merged.write.parquet(f"{entry.path}/rows")
    storage.mark(spark, f"{entry.path}/ready")
    _apply(spark, entry.path, path, schema, partition)
    # Delete the data before the markers so that a crash cannot leave a partially deleted entry that looks unapplied.
    entry.remove("rows")
    entry.remove()


def _apply(
    spark: SparkSession, entry: str, path: str, schema: str, partition: str
) -> None:
    _write(spark.read.schema(schema).parquet(f"{entry}/rows"), path, partition)
    storage.mark(spark, f"{entry}/applied")


def _write(df: DataFrame, path: str, partition: str) -> None:
    storage.replace_partitions(df.hint("rebalance", partition), path, [partition])
