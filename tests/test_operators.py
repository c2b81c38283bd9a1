"""Test generic operators against brute-force implementations on multi-partition data."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    lag,
    lead,
    levenshtein,
    lit,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from doorstep import folders
from doorstep.operators import spelling
from doorstep.operators.components import connected_components
from doorstep.operators.duplicates import deduplicate_keep_last
from doorstep.operators.joins import lookup_join, skew_join
from doorstep.operators.ordered import (
    BLOCK,
    add_block_lag_lead,
    assign_range_blocks,
    add_running_totals,
)
from doorstep.operators.overlap import find_overlapping_pairs
from doorstep.operators.selection import exact_percentile, stratified_sample
from doorstep.scratch import materialize, get_scratch_root, scratch_scope
from doorstep.session import configured, run_concurrently
from tests.compare import rows

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    keys = ["hot"] * 12 + [None] * 6 + list("abyz")
    values = [(rng.choice(keys), n, rng.randint(-50, 50)) for n in range(2000)] + [
        ("lone", 2000, 7)
    ]
    return materialize(
        spark.createDataFrame(values, "key string, id bigint, value bigint")
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals_match_window_functions(skewed, keys):
    order = [desc("value"), "id"]
    window = Window.partitionBy(*keys).orderBy(*order)
    expected = skewed.withColumns(
        {"rank": row_number().over(window), "total": F.sum("value").over(window)}
    )
    assert rows(
        add_running_totals(skewed, keys, order, {"rank": lit(1), "total": col("value")})
    ) == rows(expected)


def test_lag_lead_crosses_block_boundaries_for_hot_key(skewed):
    blocks = assign_range_blocks(skewed, ["key"], ["id"])
    assert blocks.filter("key = 'hot'").select(BLOCK).distinct().count() >= 3
    window = Window.partitionBy("key").orderBy("id")
    expected = skewed.withColumns(
        {"previous": lag("value").over(window), "next": lead("value").over(window)}
    )
    assert rows(
        add_block_lag_lead(blocks, ["key"], ["id"], col("value")).drop(BLOCK)
    ) == rows(expected)


@pytest.mark.parametrize("pct", [1, 50, 90, 100])
def test_percentiles_are_exact(skewed, pct):
    groups = defaultdict(list)
    for key, _, value in rows(skewed):
        groups[key].append(value)
    expected = {
        key: sorted(values)[math.ceil(Fraction(len(values) * pct, 100)) - 1]
        for key, values in groups.items()
    }
    assert (
        dict(rows(exact_percentile(skewed, ["key"], "value", lit(pct), bucket_width=7)))
        == expected
    )


def test_stratified_sample_selects_lowest_hashes_per_stratum(skewed):
    stratum = Window.partitionBy("key")
    size = count("*").over(stratum)
    row_hash = shiftrightunsigned(xxhash64(lit(5), "id"), 2)
    ranked = skewed.withColumns(
        {"place": row_number().over(stratum.orderBy(row_hash)), "size": size}
    )
    sample_size = ceil(col("size") / 10)
    expected = ranked.filter(col("place") <= sample_size).select(
        *skewed.columns, col("size") / sample_size
    )
    assert rows(
        stratified_sample(skewed.repartition(7), ["key"], "id", 10, seed=5)
    ) == rows(expected)
    assert rows(stratified_sample(skewed, ["key"], "id", 10, seed=6)) != rows(expected)


def test_lookup_join_splits_skewed_partition_when_broadcast_is_disabled(spark):
    events = spark.range(0, 60_000, 1, 12).withColumn(
        "key", when(col("id") % 3 > 0, col("id"))
    )
    skew_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with configured(spark, skew_settings):
        joined = lookup_join(events, events.groupBy("key").count(), ["key"])
        assert Counter(row["count"] for row in joined.collect()) == {
            1: 40_000,
            20_000: 20_000,
        }
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(f"c{n:04}", f"c{n + 1:04}") for n in range(1500)] + [
        ("star", f"ñ{n}") for n in range(700)
    ]
    edges += [
        (f"r{rng.randrange(900)}", f"r{rng.randrange(900)}") for _ in range(500)
    ] + [("loop", "loop")] * 2
    rng.shuffle(edges)
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    actual = connected_components(
        spark.createDataFrame(edges, "x string, y string"), edges_per_task=400
    )
    assert rows(actual) == sorted(
        (node, min(component)) for node, component in components.items()
    )


def test_fuzzy_matching_finds_all_pairs_within_edit_distance(spark):
    rng = random.Random(3)

    def add_typos(word):
        for _ in range(rng.randint(0, 3)):
            pos = rng.choice(
                [0, len(word), rng.randint(0, len(word)), rng.randint(0, len(word))]
            )
            word = (
                word[:pos]
                + rng.choice(["", "a", "ñ", "📦"])
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    lengths = [
        *range(6),
        20,
        *range(spelling.SHORT_NAME_LENGTH - 3, spelling.SHORT_NAME_LENGTH + 4),
        300,
    ]
    words = {"".join(rng.choices("abñ📦", k=length)) for length in lengths * 4}
    candidates = spark.createDataFrame([(word,) for word in words], "candidate string")
    names = spark.createDataFrame(
        list({(add_typos(word),) for word in sorted(words) * 12}), "name string"
    )

    all_pairs = names.withColumn("candidate", explode(lit(sorted(words))))
    expected = rows(
        all_pairs.withColumn("distance", levenshtein("name", "candidate")).filter(
            "distance <= 2"
        )
    )
    assert (
        len(expected) > 500
        and rows(spelling.find_fuzzy_matches(names, candidates)) == expected
    )


@pytest.mark.parametrize("max_narrow", [1, 4, 100])
def test_overlapping_pairs_are_exact_for_any_group_size_threshold(spark, max_narrow):
    rng = random.Random(4)
    groups = [range(60), range(0, 60, 2), range(40, 55)]
    groups += [
        rng.sample(range(start, start + 7), rng.randint(1, 6))
        for start in rng.choices(range(40), k=70)
    ]
    group_ids = {
        item: {n for n, group in enumerate(groups) if item in group}
        for item in range(60)
    }
    expected = [
        (a, b)
        for a, b in combinations(range(60), 2)
        if len(group_ids[a] & group_ids[b]) >= 2
        and 4 * len(group_ids[a] & group_ids[b]) >= len(group_ids[a] | group_ids[b])
    ]
    memberships = spark.createDataFrame(
        [(n, item) for n, group in enumerate(groups) for item in group], "g int, i int"
    )
    assert (
        rows(
            find_overlapping_pairs(
                materialize(memberships), 2, Fraction(1, 4), max_narrow
            )
        )
        == expected
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = [
            materialize(outer_df),
            *run_concurrently(spark, [lambda: materialize(outer_df)]),
        ]
    assert outer_df.count() == 3
    assert not any(
        folders.exists(spark, file) for df in scoped_dfs for file in df.inputFiles()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_skew_join_distributes_hot_key_across_partitions(spark):
    key = greatest("id", lit(199)).alias("key")
    left, right = (
        spark.range(size).select(key, col("id").alias(name))
        for size, name in ((203, "a"), (201, "b"))
    )
    pairs = rows(
        skew_join(left, right, ["key"], block_rows=20).select(
            "a", "b", spark_partition_id()
        )
    )
    assert [pair[:2] for pair in pairs] == [
        *((a, b) for a in range(200) for b in range(200)),
        (200, 200),
    ]
    assert max(
        Counter(partition_id for *_, partition_id in pairs).values()
    ) < 0.4 * len(pairs)


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_deduplicate_keeps_last_row_per_key_for_any_row_number(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr("doorstep.operators.joins.MAX_BROADCAST_ROWS", max_broadcast)
    rng = random.Random(5)
    numbers = [-(2**63), *range(-130, 130), 2**40, 2**63 - 1]
    records = [(number, rng.choice([None, *range(60)])) for number in numbers]
    last_by_key = {key: number for number, key in records}
    actual = deduplicate_keep_last(
        spark.createDataFrame(records, "number long, key int"), ["key"], "number"
    )
    assert rows(actual) == [
        (number, key)
        for number, key in records
        if key is None or last_by_key[key] == number
    ]


@pytest.mark.parametrize(
    ("dropped", "kept"),
    [
        ([], []),
        (
            [(-(2**63), "a"), (63, ""), (64, "a")],
            [(None, "a"), (None, "b"), (2, None), (65, "a"), (2**63 - 1, "")],
        ),
        ([(1, "a"), (1, "a")], [(2, "a"), (2, "a")]),
        ([(1, "a"), (1, "b")], [(2, "a")]),
    ],
    ids=["no rows", "nulls and extremes", "copies", "one number under two keys"],
)
def test_deduplicate_keep_last_handles_edge_cases(spark, dropped, kept):
    assert (
        rows(
            deduplicate_keep_last(
                spark.createDataFrame(dropped + kept, "number long, key string"),
                ["key"],
                "number",
            )
        )
        == kept
    )
