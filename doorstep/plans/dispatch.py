"""Pre-dispatch validation: trips that fail the data quality rules are held."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, size, when

from doorstep.functions.text import is_blank
from doorstep.operators.duplicates import flag_duplicates

PASSED = "passed"
HELD = "held"


def add_dispatch_issues(trips: DataFrame) -> DataFrame:
    """Add an ``issues`` array of failed validation rules to each silver trip. It is empty for valid trips."""
    rules = {
        "no_suborder": is_blank(col("suborder_id")),
        "no_package": is_blank(col("package_id")),
        "no_route": is_blank(col("route_id")),
        "no_vehicle": is_blank(col("vehicle")),
        "no_address": is_blank(col("address")),
        "bad_volume": coalesce("volume_m3", lit(0.0)) <= 0,
        "no_promised_date": col("promised_at").isNull(),
        "listed_twice": col("is_repeat"),
    }
    issues = array_compact(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )
    flagged_trips = flag_duplicates(trips, ["package_id", "route_id"], col("row_id"))
    return flagged_trips.withColumn("issues", issues).drop("copies", "is_repeat")


def validate_dispatch(
    spark: SparkSession, trips: DataFrame, output_dir: str
) -> DataFrame:
    """Write each trip to the ``dispatch/decision=passed`` or ``decision=held`` partition, and return the held trips.

    A single write overwrites both partitions, so each trip is in exactly one.
    """
    validated_trips = add_dispatch_issues(trips).withColumn(
        "decision", when(size("issues") > 0, HELD).otherwise(PASSED)
    )
    path = f"{output_dir}/dispatch"
    validated_trips.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("decision").parquet(path)
    held_trips = (
        spark.read.schema(validated_trips.schema)
        .parquet(path)
        .filter(col("decision") == HELD)
    )
    return held_trips.select("row_id", "suborder_id", "route_id", "hub", "issues")
