from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from doorstep.llm import exchange
from doorstep.llm.arrays import hash64
from doorstep.llm.exchange import combine_routes, factorize_rows, map_reduce
from tests.compare import rows


@pytest.mark.parametrize("fan_out", [3, exchange.FAN_OUT])
def test_map_reduce_colocates_equal_keys_regardless_of_fan_out(
    spark, small_blocks, monkeypatch, fan_out
):
    def emit_keys(block):
        key = block["doc_id"].to_numpy() % 50
        return key, {"key": key}

    def count_by_key(records):
        return pa.record_batch(
            list(np.unique(records["key"], return_counts=True)), ["key", "count"]
        )

    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    docs = spark.range(500, numPartitions=2).select(
        col("id").alias("doc_id"), lit("").alias("text")
    )
    assert rows(
        map_reduce(
            docs, emit_keys, {"key": "long"}, 7, count_by_key, "key long, count long"
        )
    ) == [(n, 10) for n in range(50)]


def test_skewed_key_is_spread_across_partitions_and_counted_correctly():
    keys = np.maximum(np.arange(9000), 2999)
    shuffle_keys, counts = combine_routes(factorize_rows(keys), keys, np.arange(9000))
    assert max(Counter(hash64(shuffle_keys) % 10).values()) < 1100
    assert counts[shuffle_keys == 2999].tolist() == [3000]
