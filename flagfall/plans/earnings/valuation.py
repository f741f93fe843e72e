"""Score and rank candidate moves by net earnings per hour.

A move is scored over one cycle: drive to the target zone empty, wait for a passenger, and complete a typical ride. The
score is the fare and tip, less the cost of all miles driven, per hour of that cycle. Wait time is estimated from the
forecast pickups and the zone's usual surplus of cabs (dropoffs in excess of pickups).

Cabs are assumed to depart mid-hour, so a long drive ends in a later hour. No forecast exists for that hour yet, so the
current one is scaled by the zone's seasonal pickup profile.

Each move is scored under three scenarios: the point forecasts and their lower and upper interval bounds. Moves are
ranked by a weighted average of the predicted and worst-case scores, which favors zones with less downside risk.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, least, lit

from flagfall.operators.joins import broadcast_if_within_limit, spread
from flagfall.operators.ranking import top_per_group
from flagfall.plans.earnings.market import CabEconomics
from flagfall.plans.earnings.zones import RECOMMENDED_ZONES
from flagfall.plans.forecast.history import DAY_PARTS, day_part
from flagfall.settings import Settings

FORECAST_SCENARIOS = ("predicted", "lower", "upper")

_MAX_HOURS_PER_MONTH = 31 * 24


class Valuation:
    """Scores moves for one cab's economics, using the move and typical-ride tables saved in ``model_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        model_dir: str,
        settings: Settings,
        economics: CabEconomics,
    ):
        self._zones = settings.last_zone
        self._economics = economics
        moves = (
            spark.read.parquet(f"{model_dir}/moves")
            .withColumn(
                "drive_minutes",
                coalesce("route_minutes", lit(economics.border_minutes)),
            )
            .withColumn("hours_ahead", expr("int(round(drive_minutes / 60))"))
        )
        self._moves = broadcast_if_within_limit(
            moves.drop("route_minutes"), self._zones**2
        )
        rides = spark.read.parquet(f"{model_dir}/rides").withColumnRenamed(
            "pulocationid", "target_zone"
        )
        self._rides = broadcast_if_within_limit(rides, DAY_PARTS * self._zones)

    def best_moves(self, forecasts: DataFrame) -> DataFrame:
        """Return the top moves for each zone and forecast hour of one month, breaking ties by shorter drive time.

        Sorting all moves would cost far more than scoring them twice, so candidates are pruned first. For the top k,
        target zones are split into k buckets. The minimum of the bucket maxima is a lower bound on every top-k score.
        """
        scored_moves = self.all_moves(forecasts)
        group_keys = ["hour_no", "current_zone"]
        bucket_maxima = [
            expr(
                f"max(IF(target_zone % {RECOMMENDED_ZONES} = {bucket}, cautious_net_per_hour, double('-Infinity')))"
            )
            for bucket in range(RECOMMENDED_ZONES)
        ]
        thresholds = scored_moves.groupBy(*group_keys).agg(
            least(*bucket_maxima).alias("bar")
        )
        candidates = scored_moves.join(
            broadcast_if_within_limit(thresholds, _MAX_HOURS_PER_MONTH * self._zones),
            group_keys,
        )
        order_by = "cautious_net_per_hour DESC, drive_minutes, target_zone"
        candidates = candidates.filter("cautious_net_per_hour >= bar").drop("bar")
        return top_per_group(
            candidates, group_keys, order_by, RECOMMENDED_ZONES, "zone_rank"
        )

    def all_moves(self, forecasts: DataFrame) -> DataFrame:
        """Score every move in every hour with its predicted, lower, upper and risk-adjusted net earnings per hour."""
        target_forecasts = spread(
            forecasts, "hour_no", _MAX_HOURS_PER_MONTH
        ).withColumnRenamed("pulocationid", "target_zone")
        baseline = self._rides.selectExpr(
            "target_zone", "day_part", "usual_pickups AS usual_now"
        )
        offsets = broadcast_if_within_limit(
            self._moves.select("target_zone", "hours_ahead").distinct(), self._zones**2
        )
        with_offsets = (
            target_forecasts.select("*", day_part("hr"))
            .join(baseline, ["target_zone", "day_part"])
            .join(offsets, "target_zone")
        )
        arrival_forecasts = self._with_ride_on_arrival(with_offsets).withColumns(
            {
                f"{scenario}_trips": expr(
                    f"{scenario}_trips * (usual_pickups / usual_now)"
                )
                for scenario in FORECAST_SCENARIOS
            }
        )
        rates = arrival_forecasts.join(
            self._moves, ["target_zone", "hours_ahead"]
        ).withColumns(
            {scenario: self._net_per_hour(scenario) for scenario in FORECAST_SCENARIOS}
        )
        # Unprofitable rides lose more per hour when demand is high, so the lower forecast is not always the worst case.
        worst, best = (
            f"{func}(predicted, lower, upper)" for func in ("least", "greatest")
        )
        return rates.selectExpr(
            "hour_no",
            "hr",
            *self._moves.columns,
            "predicted_trips",
            "predicted_fare",
            "predicted AS predicted_net_per_hour",
            f"{worst} AS lower_net_per_hour",
            f"{best} AS upper_net_per_hour",
            f"{worst} + {1 - self._economics.caution}D * (predicted - {worst}) AS cautious_net_per_hour",
        )

    def realized(self, moves: DataFrame, outcomes: DataFrame) -> DataFrame:
        """Add ``realized_net_per_hour`` from the arrival hour's actual pickups and fares, dropping unmatched moves."""
        actuals = outcomes.selectExpr(
            "pulocationid AS target_zone",
            "hour_no AS arrival",
            "actual_trips",
            "actual_fare",
        )
        arrivals = moves.withColumn("arrival", expr("hour_no + hours_ahead")).join(
            actuals, ["target_zone", "arrival"]
        )
        return self._with_ride_on_arrival(arrivals).withColumn(
            "realized_net_per_hour", self._net_per_hour("actual")
        )

    def _with_ride_on_arrival(self, moves: DataFrame) -> DataFrame:
        arrivals = moves.withColumn(
            "arrival_hr", expr("hr + INTERVAL 1 HOUR * hours_ahead")
        )
        return arrivals.withColumn("day_part", day_part("arrival_hr")).join(
            self._rides, ["target_zone", "day_part"]
        )

    def _net_per_hour(self, scenario: str) -> Column:
        """Return net earnings per hour for a scenario. With no pickups, the wait is infinite and the rate is 0."""
        economics = self._economics
        miles = f"(ride_miles + drive_minutes * {economics.empty_speed_mph} / 60)"
        costs = f"{economics.cost_per_mile} * {miles} + IF(enters_toll_area, {economics.toll_entry_cost}D, 0)"
        wait_minutes = f"try_divide(60 * (1 + rivals), {scenario}_trips)"
        net = f"{scenario}_fare * (1 + tip_rate) - ({costs})"
        minutes = f"drive_minutes + {wait_minutes} + ride_minutes"
        return expr(f"coalesce(60 * ({net}) / ({minutes}), 0)")
