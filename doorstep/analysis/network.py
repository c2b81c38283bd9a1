"""Connected-component analyses that group localities into zones and containers into consignments."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if

from doorstep.functions.measures import sum_or_zero
from doorstep.functions.outcomes import is_failed
from doorstep.operators.columns import all_not_null
from doorstep.operators.components import connected_components
from doorstep.operators.joins import lookup_join
from doorstep.operators.overlap import find_overlapping_pairs
from doorstep.scratch import materialize


def delivery_zones(
    trips: DataFrame, min_routes: int = 2, min_overlap: Fraction = Fraction(1, 4)
) -> DataFrame:
    """Assign each locality to a zone, labelled with the member that sorts first.

    Two localities are linked if they share at least ``min_routes`` routes and the Jaccard similarity of their
    route sets is at least ``min_overlap``. Each connected component is a zone.
    """
    visits = materialize(
        trips.filter(all_not_null("route_id", "locality"))
        .select("route_id", "locality")
        .distinct()
    )
    localities = visits.groupBy("locality").agg(count("*").alias("routes"))
    labelled = _with_component_label(
        localities,
        "locality",
        find_overlapping_pairs(visits, min_routes, min_overlap),
        "zone",
    )
    zone_sizes = labelled.groupBy("zone").agg(count("*").alias("zone_size"))
    return lookup_join(labelled, zone_sizes, ["zone"]).select(
        "locality", "zone", "zone_size", "routes"
    )


def linked_consignments(trips: DataFrame) -> DataFrame:
    """Group containers connected by shared orders, showing how far a loading error can propagate.

    An order's containers are all linked to its lowest container id, which needs one edge per container rather
    than one per pair. Each order is counted only at that container, and therefore once per consignment.
    """
    container_orders = materialize(
        trips.filter(all_not_null("container_id"))
        .groupBy("container_id", "parent_order_id")
        .agg(bool_or(is_failed()).alias("failed"))
    )
    orders = (
        container_orders.filter(all_not_null("parent_order_id"))
        .groupBy("parent_order_id")
        .agg(F.min("container_id").alias("home"), bool_or("failed").alias("failed"))
    )
    joined = materialize(
        lookup_join(container_orders.drop("failed"), orders, ["parent_order_id"]).drop(
            "parent_order_id"
        )
    )

    is_primary = col("container_id") == col("home")
    containers = joined.groupBy("container_id").agg(
        count_if(is_primary).alias("orders"),
        count_if(is_primary & col("failed")).alias("failed"),
    )
    edges = joined.filter(~is_primary).select("container_id", "home")
    labelled = _with_component_label(
        containers, "container_id", edges, "consignment_id"
    )
    consignments = labelled.groupBy("consignment_id").agg(
        count("*").alias("containers"),
        sum_or_zero("orders").alias("order_count"),
        sum_or_zero("failed").alias("failed_orders"),
    )
    return lookup_join(
        labelled.select("container_id", "consignment_id"),
        consignments,
        ["consignment_id"],
    )


def _with_component_label(
    nodes: DataFrame, key: str, edges: DataFrame, label_col: str
) -> DataFrame:
    """Label each node with the minimum key in its connected component. Isolated nodes use their own key."""
    components = connected_components(edges).toDF(key, label_col)
    return nodes.join(components, key, "left").withColumn(
        label_col, coalesce(label_col, key)
    )
