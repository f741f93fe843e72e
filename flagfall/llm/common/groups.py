"""Salted joins for adding group aggregates to rows when the grouping keys are skewed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

NUM_SALTS = 4096


class SaltedGroups:
    """Rows grouped by ``keys``. Unlike a window or an unsalted join, this spreads a hot key across tasks.

    Groups are partially aggregated before the shuffle. Each summary is then replicated only to the salts its group
    uses, so small groups add no overhead and large groups are split ``NUM_SALTS`` ways. The salt is a hash of the SQL
    expressions in ``spread_by``, which makes it deterministic across task retries.
    """

    def __init__(self, df: DataFrame, *keys: str, spread_by: str):
        self._rows = df.withColumn(
            "salt", expr(f"pmod(hash({spread_by}), {NUM_SALTS})")
        )
        self._keys = keys

    def summarize(self, *aggregates: str) -> DataFrame:
        """Aggregate to one row per group. The result can be filtered, joined or saved before calling ``attach``."""
        return self._rows.groupBy(*self._keys).agg(
            *map(expr, aggregates), expr("collect_set(salt) AS salts")
        )

    def attach(self, summaries: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row to its group's summary."""
        salted_summaries = summaries.withColumn("salt", explode("salts")).drop("salts")
        return self._rows.join(salted_summaries, [*self._keys, "salt"], how).drop(
            "salt"
        )

    def with_summary(self, *aggregates: str, having: str = "true") -> DataFrame:
        """Add the group's ``aggregates`` to each row, keeping only groups that satisfy ``having``."""
        return self.attach(self.summarize(*aggregates).filter(having))
