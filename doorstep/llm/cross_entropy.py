"""Score documents by the cross-entropy difference between a target model and a background model of the whole corpus.

The criterion is from Moore and Lewis, "Intelligent Selection of Language Model Training Data" (ACL 2010).
Both are word bigram models with the same smoothing and a shared vocabulary of all V words in the corpus:

    P(w | v) = (count(v w) + prior * P(w)) / (count(v) + prior)        P(w) = (count(w) + 1) / (tokens + V)

A single boundary token serves as both a document's first context and its last word. Each token is therefore a
context exactly once, so the denominator can be attributed to the word instead of its successor. A token's loss then
depends only on its word and bigram counts, and one shuffle can co-locate all occurrences of both.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from doorstep.llm.arrays import hash64, parent_indices
from doorstep.llm.corpus import build_corpus, flag_ids, map_blocks, store
from doorstep.llm.exchange import (
    Records,
    reduce_shards,
    map_reduce,
    make_partitioner,
    shard_count,
)
from doorstep.llm.words import WordSpans
from doorstep.operators.columns import union_all

MODELS = ("target", "background")

_BOUNDARY_TOKEN = 1
_COUNT_RECORD = {
    "key": "long",
    "count": "int",
    "is_word": "boolean",
    "in_target": "boolean",
}
_TOKEN_RECORD = {
    "word": "long",
    "context": "long",
    "doc_id": "long",
    "in_target": "boolean",
}
_LOSS_RECORD = {"doc_id": "long", "target": "double", "background": "double"}
_COUNTS_SCHEMA = "key long, words long, target long, background long"
_LOSSES_SCHEMA = "doc_id long, target double, background double"


class _ModelStats(NamedTuple):
    """Statistics for both models, sent to every task. ``frequent`` holds the counts of frequent words and bigrams."""

    frequent: Broadcast
    tokens: tuple[int, int]
    vocabulary: int
    prior: float


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    prior: float = 1000.0,
    max_frequent: int = 1 << 22,
    waves: int = 3,
) -> DataFrame:
    """Return each document's ``n_tokens``, both models' mean loss in bits per token, and their difference as ``score``.

    A lower score means a document is more similar to those whose ``doc_id`` is in ``target_ids``. Words are split
    on ASCII whitespace, with A-Z lowercased, and identified by 64-bit hashes. Scoring is leave-one-out: every token
    in the corpus is counted, but is excluded from the counts used to predict it.

    Frequent words and bigrams, at most ``max_frequent`` of each, are broadcast to avoid shuffling hot keys. All
    others are counted within their shard. Their tokens are several times larger than the text, so they are shuffled
    in ``waves`` passes, each of which rescans the corpus. Neither setting affects the scores.

    A text with no words, including a null text, has no tokens and null losses. An empty target gives a uniform
    model. Null and duplicate ids are handled by ``corpus.deduplicate_by_id``, and other columns are ignored. Texts
    are never truncated, and empty input returns no rows.
    """
    spark = docs.sparkSession
    corpus = build_corpus(docs)
    docs = flag_ids(corpus.docs, target_ids, "in_target")
    max_tokens = corpus.text_bytes // 2 + 2 * corpus.rows
    summarise = partial(
        _summarise_shard_counts, max(2, math.ceil(max_tokens / max_frequent))
    )
    counts = store(
        map_reduce(
            docs,
            _block_counts,
            _COUNT_RECORD,
            shard_count(spark, max_tokens / 3),
            summarise,
            _COUNTS_SCHEMA,
        )
    )

    totals = (
        counts.where(col("key").isNull())
        .agg(*(F.sum(name) for name in ("words", *MODELS)))
        .fillna(0)
    )
    vocabulary_size, *token_totals = totals.first()
    frequent_counts = (
        counts.where(col("key").isNotNull())
        .select("key", *MODELS)
        .toArrow()
        .to_pandas()
        .set_index("key")
    )
    models = _ModelStats(
        spark.sparkContext.broadcast(frequent_counts),
        tuple(token_totals),
        vocabulary_size,
        prior,
    )

    num_shards = shard_count(spark, token_totals[1] / waves)
    doc_partitioner = make_partitioner(
        partial(_compute_losses, models), _LOSS_RECORD, num_shards
    )
    losses = [
        map_blocks(
            docs, partial(_frequent_losses, models), f"{_LOSSES_SCHEMA}, tokens long"
        )
    ]
    for wave in range(waves):
        packed = map_reduce(
            docs,
            partial(_emit_rare_tokens, models, wave, waves),
            _TOKEN_RECORD,
            num_shards,
            *doc_partitioner,
        )
        losses.append(
            store(reduce_shards(packed, num_shards, _document_losses, _LOSSES_SCHEMA))
        )

    mean_losses = (
        try_divide(F.sum(model), F.sum("tokens")).alias(f"{model}_bits")
        for model in MODELS
    )
    scored = (
        union_all(losses)
        .groupBy("doc_id")
        .agg(F.sum("tokens").alias("n_tokens"), *mean_losses)
    )
    return scored.withColumn("score", col("target_bits") - col("background_bits"))


def _tokenize_block(block: pa.RecordBatch) -> Records:
    """Pair each word in the block with its predecessor, appending a boundary token to each text that has words."""
    words = WordSpans(block["text"], lower=True)
    has_words = words.counts > 0
    word_hashes = np.insert(
        words.hashes().view(np.int64), words.offsets[1:][has_words], _BOUNDARY_TOKEN
    )
    doc_indices = parent_indices(words.counts + has_words)
    doc_columns = {
        name: block[name].to_numpy(zero_copy_only=False)[doc_indices]
        for name in ("doc_id", "in_target")
    }
    return {"word": word_hashes, "context": np.roll(word_hashes, 1), **doc_columns}


def _hash_bigrams(tokens: Records) -> np.ndarray:
    return hash64(tokens["context"]).view(np.int64) + tokens["word"]


def _filter_records(records: Records, selection: np.ndarray) -> Records:
    return {name: column[selection] for name, column in records.items()}


def _block_counts(block: pa.RecordBatch) -> tuple[np.ndarray, Records]:
    tokens, parts = _tokenize_block(block), []
    for is_word, keys in ((True, tokens["word"]), (False, _hash_bigrams(tokens))):
        for in_target in (True, False):
            key, count = np.unique(
                keys[tokens["in_target"] == in_target], return_counts=True
            )
            parts.append(
                (
                    key,
                    count.astype(np.int32),
                    np.full(len(key), is_word),
                    np.full(len(key), in_target),
                )
            )
    records = dict(zip(_COUNT_RECORD, map(np.concatenate, zip(*parts))))
    return records["key"], records


def _summarise_shard_counts(min_count: int, records: Records) -> pa.RecordBatch:
    """Return a shard's frequent key counts, plus a null-key row with its distinct word count and token totals."""
    group_ids, keys = pd.factorize(records["key"])
    is_word = np.bincount(group_ids, records["is_word"]) > 0
    target_counts = np.bincount(
        group_ids, records["count"] * records["in_target"]
    ).astype(np.int64)
    background_counts = np.bincount(group_ids, records["count"]).astype(np.int64)
    is_frequent = background_counts >= min_count
    sums = {
        "words": is_word.astype(np.int64),
        "target": target_counts,
        "background": background_counts,
    }
    columns = {
        name: np.append(column[is_frequent], column[is_word].sum())
        for name, column in sums.items()
    }
    return pa.record_batch(
        {
            "key": pa.concat_arrays(
                [pa.array(keys[is_frequent]), pa.nulls(1, pa.int64())]
            ),
            **columns,
        }
    )


def _is_frequent(models: _ModelStats, keys: np.ndarray) -> np.ndarray:
    return models.frequent.value.index.get_indexer(keys) >= 0


def _emit_rare_tokens(
    models: _ModelStats, wave: int, waves: int, block: pa.RecordBatch
) -> tuple[np.ndarray, Records]:
    """Emit this wave's rare-bigram tokens, partitioned by word, or by bigram if the word's counts are broadcast."""
    tokens = _tokenize_block(block)
    bigrams = _hash_bigrams(tokens)
    partition_keys = np.where(
        _is_frequent(models, tokens["word"]), bigrams, tokens["word"]
    )
    indices = np.flatnonzero(partition_keys % waves == wave)
    indices = indices[~_is_frequent(models, bigrams[indices])]
    return partition_keys[indices], _filter_records(tokens, indices)


def _frequent_losses(models: _ModelStats, block: pa.RecordBatch) -> pa.RecordBatch:
    """Return each document's total token count and its losses for tokens whose counts are all broadcast."""
    tokens = _tokenize_block(block)
    _, losses = _compute_losses(
        models, _filter_records(tokens, _is_frequent(models, _hash_bigrams(tokens)))
    )
    doc_losses = (
        pd.DataFrame(losses)
        .set_index("doc_id")
        .reindex(block["doc_id"].to_numpy(), fill_value=0)
    )
    doc_losses["tokens"] = (
        pd.Series(tokens["doc_id"])
        .value_counts()
        .reindex(doc_losses.index, fill_value=0)
    )
    return pa.record_batch(doc_losses.reset_index())


def _compute_losses(models: _ModelStats, tokens: Records) -> tuple[np.ndarray, Records]:
    """Sum the token losses per document under each model, with ``doc_id`` as the partition key."""
    losses = {"doc_id": tokens["doc_id"]}
    words, bigrams = (
        _lookup_counts(models, keys, tokens["in_target"])
        for keys in (tokens["word"], _hash_bigrams(tokens))
    )
    for model, held_out, total, word_count, bigram_count in zip(
        MODELS, (tokens["in_target"], 1), models.tokens, words, bigrams
    ):
        unigram_prob = (word_count - held_out + 1) / (
            total - held_out + models.vocabulary
        )
        losses[model] = np.log2(
            (word_count - held_out + models.prior)
            / (bigram_count - held_out + models.prior * unigram_prob)
        )
    doc_losses = _sum_losses_by_doc(losses)
    return doc_losses["doc_id"], doc_losses


def _sum_losses_by_doc(losses: Records) -> Records:
    doc_indices, doc_ids = pd.factorize(losses["doc_id"])
    return {
        "doc_id": doc_ids,
        **{
            model: np.bincount(doc_indices, losses[model]).astype(float)
            for model in MODELS
        },
    }


def _document_losses(losses: Records) -> pa.RecordBatch:
    return pa.record_batch(_sum_losses_by_doc(losses))


def _lookup_counts(
    models: _ModelStats, keys: np.ndarray, in_target: np.ndarray
) -> np.ndarray:
    """Return each token's counts under both models, using broadcast counts for frequent keys and local counts otherwise."""
    group_ids, unique_keys = pd.factorize(keys)
    counts = np.array(
        [np.bincount(group_ids, in_target), np.bincount(group_ids)], float
    )
    frequent_indices = models.frequent.value.index.get_indexer(unique_keys)
    counts[:, frequent_indices >= 0] = (
        models.frequent.value.take(frequent_indices[frequent_indices >= 0]).to_numpy().T
    )
    return counts.take(group_ids, axis=1)
