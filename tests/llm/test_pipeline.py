import random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from doorstep.llm.corpus import store
from doorstep.sources.tables import read_table, table_path
from tests.compare import rows
from tests.llm.corpora import (
    SCHEMA,
    make_docs_df,
    mutate_text,
    generate_text,
    split_words,
)

FOOTER = "This footer is made up for the test, page {}"
EXTRA_COLUMNS = ["kept", "row", "removed", "n_removed", "spans", "contaminated", "a.b"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a test corpus. IDs: 0+ clean, 100+ junk, 200+ duplicates, 300 contaminated, 400+ null or empty."""
    rng = random.Random(11)
    path = str(tmp_path_factory.mktemp("corpus"))

    def generate_line(n_words):
        return " ".join(split_words(generate_text(rng, n_words)))

    benchmark_text = generate_line(20)
    texts = {
        doc_id: generate_line(200)
        + (f"\n{FOOTER.format(doc_id)}" if doc_id < 10 else "")
        for doc_id in range(30)
    }
    texts[19] = generate_line(50_000)
    texts |= {
        100 + i: generate_line(60 + 10 * i).replace(" ", " | ") for i in range(12)
    }
    texts |= {
        200: texts[20],
        201: mutate_text(rng, texts[21], 2),
        300: f"{generate_line(90)} {benchmark_text}",
        400: None,
        401: "",
    }
    docs = spark.createDataFrame(
        [*texts.items(), (25, texts[25]), (None, generate_line(99))], SCHEMA
    )
    labels = [(doc_id, int(doc_id < 100)) for doc_id in [*range(20), *range(100, 109)]]
    tables = {
        "documents": docs.withColumns(
            {"n_chars": length("text"), **dict.fromkeys(EXTRA_COLUMNS, lit("mine"))}
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.coalesce(2).write.parquet(table_path(path, name))
    return path


def test_each_stage_removes_only_targeted_content(spark, folder):
    docs = source = read_table(spark, folder, "documents")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs = store(stage(spark, docs, folder))

    clean_ids = set(range(30))
    assert {
        name: {doc_id for (doc_id,) in rows(df, "doc_id")} - clean_ids
        for name, df in outputs.items()
    } == {
        "quality_rules": {None, 200, 201, 300},
        "line_dedup": {201, 300},
        "near_dedup": {300},
        "decontamination": set(),
        "best_fit_packing": set(),
    }
    assert rows(outputs.pop("best_fit_packing").filter("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id in sorted(clean_ids)
    ]
    assert all(df.dtypes == source.dtypes for df in outputs.values())
    final_rows = outputs["decontamination"].collect()
    assert [row.doc_id for row in final_rows if "footer" in row.text] == [0]
    assert all(
        row.n_chars == len(row.text)
        and {row[name] for name in EXTRA_COLUMNS} == {"mine"}
        for row in final_rows
    )


def test_deduplicates_shared_lines_and_drops_near_duplicate_documents(spark):
    rng = random.Random(12)
    shared, added, *bodies = (
        " ".join(split_words(generate_text(rng, n_words)))
        for n_words in [91, 8, *[60] * 8]
    )
    texts = {
        1: f"{bodies[0]}\n{shared}",
        2: f"{shared}\n{bodies[1]}",
        # Line deduplication removes so much of document 3 that document 4 is no longer its near-duplicate.
        3: f"{bodies[2]}\n{shared}\n{bodies[3]}",
        4: f"{bodies[2]}\n{shared}\n{bodies[3]} and more",
        # The added line first occurs in a dropped near-duplicate (6), so it must be retained in document 7.
        5: f"{bodies[4]}\n{bodies[5]}",
        6: f"{bodies[4]}\n{bodies[5]}\n{added}",
        7: f"{bodies[6]}\n{added}",
        8: f"{bodies[7]}\n{bodies[7]}",
    }
    deduplicated = store(
        corpus_pipeline.remove_boilerplate(spark, make_docs_df(spark, texts), "")
    )
    expected = {
        1: texts[1],
        2: bodies[1],
        3: f"{bodies[2]}\n{bodies[3]}",
        5: texts[5],
        7: texts[7],
        8: bodies[7],
    }
    assert dict(rows(deduplicated)) == expected
    assert (
        dict(rows(corpus_pipeline.drop_near_copies(spark, deduplicated, "")))
        == expected
    )


def test_line_dedup_matches_transitively_through_near_duplicate_documents(spark):
    rng = random.Random(13)
    body, other_body, line = (
        " ".join(split_words(generate_text(rng, n_words))) for n_words in (200, 60, 10)
    )
    # The last lines of documents 1 and 3 are four edits apart and match only via the near-duplicate's line.
    texts = {
        1: f"{body}\n{line}",
        2: f"{body}\n{line}ab",
        3: f"{other_body}\n{line}abcd",
    }
    assert dict(
        rows(corpus_pipeline.remove_boilerplate(spark, make_docs_df(spark, texts), ""))
    ) == {1: texts[1], 3: other_body}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_only_quality_rules_drop_null_and_empty_texts(spark, folder, name, stage):
    result = stage(
        spark, read_table(spark, folder, "documents").filter("doc_id >= 400"), folder
    )
    assert rows(result, "doc_id") == (
        [] if name == "quality_rules" else [(400,), (401,)]
    )


def test_empty_tables_produce_no_sequences(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, folder, name).limit(0).write.parquet(
            table_path(tmp_path, name)
        )
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.collect() == [] and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        packed.columns
    )
