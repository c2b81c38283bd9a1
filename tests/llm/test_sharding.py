import random
import zlib
from collections import Counter

from doorstep.llm.queries import balanced_shards
from doorstep.llm.sharding import assign_shards, write_shards
from doorstep.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    assign_doc_ids,
    generate_text,
)


def compute_expected_shards(texts, n_shards):
    sizes = {
        doc_id: len((text or "").encode()) + 1 for doc_id, text in sorted(texts.items())
    }
    offset = 0
    total_size = sum(sizes.values())
    doc_counts = Counter()
    result = {}
    for doc_id, size in sizes.items():
        shard = (2 * offset + size) * n_shards // (2 * total_size)
        result[doc_id] = (size, shard, doc_counts[shard])
        offset, doc_counts[shard] = offset + size, doc_counts[shard] + 1
    return result


def test_shards_match_sequential_assignment_and_round_trip(
    spark, small_blocks, spread_out, tmp_path
):
    rng = random.Random(7)
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text(rng, 9000),
            *(generate_text(rng, rng.randrange(80)) for _ in range(400)),
        ]
    )
    write_shards(assign_shards(make_docs_df(spark, texts), 7), str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_by_id(stored, "size", "shard", "slot") == compute_expected_shards(
        texts, 7
    )
    assert dict(stored.select("doc_id", "text").collect()) == texts


def test_balanced_shards_match_reference_on_sample_corpus(
    spark, spread_out, sample_dir
):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assignments = compute_expected_shards(texts, 8).items()
    expected = {
        doc_id: (*assignment, zlib.crc32(texts[doc_id].encode()), "bytes", None)
        for doc_id, assignment in assignments
    }
    columns = ("size", "shard", "slot", "text_crc32", "law", "grown_shard")
    assert collect_by_id(balanced_shards(spark, sample_dir), *columns) == expected
