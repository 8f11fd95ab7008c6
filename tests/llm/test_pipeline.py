from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    read_sample_rows,
    to_tuples,
    write_corpus,
)
from tideledger.llm import stages
from tideledger.llm.corpus import read_table
from tideledger.sources.scratch import materialize

# Dummy value for testing, not a real credential.
SECRET = "0123456789abcdef" * 2


def test_each_stage_processes_previous_stage_output(spark, medium_dir, tmp_path):
    sample = [tuple(row.values()) for row in read_sample_rows(medium_dir)]
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(medium_dir, "labels")
    }
    high_quality_texts = [
        text
        for doc_id, text, lang, *_ in sample
        if labels.get(doc_id) and lang == "en" and len(text) > 2_000
    ]
    original, other = (
        " ".join(text.split(" ")[::-1]) for text in high_quality_texts[:2]
    )
    injected_docs = {
        -1: original,
        -2: original,
        -3: apply_random_edits(original, 1, 2),
        -4: f'{other} token = "{SECRET}"',
        -5: " ".join(f"{word.upper()}!!" for word in other.split()[:30] * 10),
        -6: "12 34",
        -7: None,
    }
    edge_case_rows = [(10**6 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    data_dir = write_corpus(
        tmp_path,
        documents=[*sample, *injected_docs.items(), *edge_case_rows],
        labels=labels.items(),
    )

    raw_docs = docs = read_table(spark, data_dir, "documents")
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == raw_docs.dtypes
        cleaned_docs, docs = docs, materialize(stage(spark, docs, data_dir), name)
        ids_by_stage.append({doc_id for (doc_id,) in to_tuples(docs.select("doc_id"))})

    expected_ids_by_stage = [
        {-1, -2, -3, -4, -5},
        {-1, -2, -3, -4},
        {-3, -4},
        {-3, -4},
        {-3, -4},
    ]
    assert [ids & injected_docs.keys() for ids in ids_by_stage] == expected_ids_by_stage
    assert ids_by_stage[2] == ids_by_stage[3] == ids_by_stage[4]
    high_quality_ids = {doc_id for doc_id, quality in labels.items() if quality}
    assert len(high_quality_ids & ids_by_stage[1]) >= 0.97 * len(high_quality_ids)
    redacted = f'{other} token = "[SECRET]"'
    assert to_tuples(cleaned_docs.where("doc_id = -4").select("text", "n_chars")) == [
        (redacted, len(redacted))
    ]


def test_deduplication_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (2, "A b"),
        (None, "c d"),
        (None, "c d"),
        (3, None),
        (4, ""),
    ]
    deduplicated_docs = stages.keep_one_per_group(
        spark, create_df(spark, rows), "unused"
    )
    assert Counter(to_tuples(deduplicated_docs.select("doc_id", "text"))) == Counter(
        [(1, "a b"), (None, "c d"), (3, None), (4, "")]
    )


@pytest.mark.parametrize(
    ("documents", "packed"), [([], set()), ([(1, "no labels at all"), (2, "?")], {1})]
)
def test_pipeline_runs_without_training_data(spark, tmp_path, documents, packed):
    pieces = corpus_pipeline.run(spark, write_corpus(tmp_path, documents=documents))
    assert {piece.doc_id for piece in pieces.collect()} == packed
