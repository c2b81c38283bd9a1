"""Trip status history as a type 2 slowly changing dimension (SCD2), built from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from doorstep.operators.columns import all_not_null
from doorstep.operators.ordered import (
    add_block_lag_lead,
    add_block_running_totals,
    assign_range_blocks,
)
from doorstep.scratch import materialize


def trip_status_history(updates: DataFrame) -> DataFrame:
    """Return each sub-order's periods of unchanged status and route. The current period has a null ``valid_to``.

    Accepts cleaned updates in any order, including duplicates. A skewed key, such as a placeholder sub-order
    with a huge number of updates, is split into range blocks rather than sorted in one task.
    """
    keys = ["suborder_id"]
    order_cols = ["changed_at", "update_id"]
    state = struct("status", "route_id")
    events = (
        updates.filter(all_not_null("suborder_id"))
        .select(*keys, *order_cols, "status", "route_id")
        .distinct()
    )

    blocks = assign_range_blocks(materialize(events), keys, order_cols)
    blocks = add_block_lag_lead(
        blocks, keys, order_cols, struct(state.alias("state"), "changed_at")
    )
    is_period_start = ~state.eqNullSafe(col("previous.state"))
    numbered = add_block_running_totals(
        blocks, keys, order_cols, {"period_no": is_period_start.cast("int")}
    )
    return numbered.groupBy(
        *keys, col("period_no").cast("int").alias("period_no"), "status", "route_id"
    ).agg(
        F.min("changed_at").alias("valid_from"),
        F.max(when(state != col("next.state"), col("next.changed_at"))).alias(
            "valid_to"
        ),
        count("*").alias("updates"),
    )
