"""Incrementally join the stream of returns to the stream of trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    sequence,
    unix_date,
)

from doorstep.functions.outcomes import route_day
from doorstep.functions.times import date_key
from doorstep.layers.silver import silver_returns, silver_trips
from doorstep.operators.columns import all_not_null, union_all
from doorstep.operators.joins import lookup_join, skew_join
from doorstep.scratch import materialize
from doorstep.sinks.batches import BatchLog, build_range_predicate
from doorstep.streaming.feeds import RETURN_SCHEMA, TRIP_SCHEMA, read_parquet_stream
from doorstep.streaming.job import StreamJob


class ReturnMatches(StreamJob):
    """Matches each return to every trip that carried its package up to ``max_days`` earlier.

    Either side may arrive arbitrarily late, so a stream-stream join could never evict state, and would hold
    all rows of a hot key in one task. Instead, both streams are logged to Parquet, and each micro-batch is
    joined to the logged rows with the same package ID within ``max_days``. The log is sorted by day to enable
    data skipping. A match is written once both sides have arrived.
    """

    output_mode = "append"
    input_columns = "row_id lpn fechainicioruta idruta estado nro_etiqueta fecha_devolucion observaciones".split()

    def __init__(self, spark: SparkSession, folder: str, max_days: int = 30):
        super().__init__(spark, folder)
        self._movements = BatchLog(spark, f"{folder}/package_movements")
        self._pairs = BatchLog(spark, f"{folder}/return_matches")
        self._max_days = max_days

    def stream(self, trips_landing_dir: str, returns_landing_dir: str) -> DataFrame:
        trips_df = silver_trips(
            read_parquet_stream(self.spark, trips_landing_dir, TRIP_SCHEMA)
        ).select(
            "package_id",
            route_day().alias("day"),
            col("row_id").alias("trip_row_id"),
            "route_id",
            "status",
        )
        returns_df = silver_returns(
            read_parquet_stream(self.spark, returns_landing_dir, RETURN_SCHEMA)
        ).select(
            col("label_id").alias("package_id"),
            date_key(col("returned_at")).alias("day"),
            col("row_id").alias("return_row_id"),
            "reason",
        )
        return union_all([trips_df, returns_df]).filter(
            all_not_null("package_id", "day")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self._movements.append(batch_df.sortWithinPartitions("day"), batch_id)
        if prior_batch_ids := self._movements.batch_ids(before=batch_id):
            date_range = sequence(
                date_sub("day", self._max_days), date_add("day", self._max_days)
            )
            days_df = (
                new_df.select("day").distinct().select(explode(date_range).alias("day"))
            )
            in_range_df = self._movements.read(prior_batch_ids).filter(
                build_range_predicate(days_df, "day")
            )
            history_df = materialize(
                lookup_join(
                    in_range_df,
                    new_df.select("package_id").distinct(),
                    ["package_id"],
                    "left_semi",
                )
            )
            matches_df = self._match(new_df, new_df.unionByName(history_df)).union(
                self._match(history_df, new_df)
            )
        else:
            matches_df = self._match(new_df, new_df)
        self._pairs.append(matches_df, batch_id)

    def read(self) -> DataFrame:
        return self._pairs.read()

    def _match(
        self, trip_source_df: DataFrame, return_source_df: DataFrame
    ) -> DataFrame:
        """Range-join trips to returns, using the package ID and a date bucket as the join key.

        A matching return falls in its trip's bucket or the next one, so the join cost per row stays bounded
        even when a package ID is reused for years.
        """
        date_bucket = floor(unix_date("day") / (self._max_days + 1))
        trips_df = (
            trip_source_df.filter(all_not_null("trip_row_id"))
            .drop("return_row_id", "reason")
            .withColumn("stretch", date_bucket)
        )
        returns_df = return_source_df.filter(all_not_null("return_row_id")).select(
            "package_id",
            explode(array(date_bucket - 1, date_bucket)).alias("stretch"),
            col("day").alias("returned_on"),
            "return_row_id",
            "reason",
        )
        return (
            skew_join(trips_df, returns_df, ["package_id", "stretch"])
            .withColumn("days_between", datediff("returned_on", "day"))
            .filter(col("days_between").between(0, self._max_days))
            .select(
                "return_row_id",
                "trip_row_id",
                "package_id",
                "route_id",
                "status",
                "reason",
                "days_between",
            )
        )
