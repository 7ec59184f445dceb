"""Tests for the corpus pipeline stages, using synthetic documents that target each stage."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import row_multiset, rows
from tillstar.llm.frames import keep

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    passage = generate_text(-1000, 120, vocabulary=10**6)
    texts = {n: generate_text(n, 150) + " zorkhead" * (n % 5 == 0) for n in range(200)}
    clean_texts = {n: text for n, text in texts.items() if n % 5}
    duplicates = {300: texts[1], 301: replace_random_words(texts[2], 1, seed=0)}
    prefixes = {n: f"<{n}>{generate_text(n, 150)}<{n}" for n in (400, 401)}
    edge_cases = {500: None, 501: "", None: generate_text(502, 30)}
    texts |= {
        **duplicates,
        **{n: text + passage for n, text in prefixes.items()},
        **edge_cases,
    }
    records = [
        (n, text, "en" if n else None, [None, "a", "b"][(n or 0) % 3], len(text or ""))
        for n, text in [*texts.items(), (3, texts[3])]
    ]
    docs_df = with_clashing_columns(table(spark, records, DOCUMENT_SCHEMA))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = table(
        spark, [(n, 1, int(n % 5 == 0)) for n in range(200)], LABEL_SCHEMA
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(keep(stage(spark, results[-1], str(tmp_path))))
    _, filtered_df, deduped_df, trimmed_df, mixed_df, packed_df = results

    for result_df in results[:-1]:
        assert result_df.dtypes == docs_df.dtypes
        assert set(rows(result_df, "key", "size", "score", "others")) == {("mine",) * 4}
    assert dict(rows(filtered_df, "doc_id", "text")).keys() == {
        *clean_texts,
        *duplicates,
        *prefixes,
        *edge_cases,
    }
    assert row_multiset(deduped_df, "doc_id") == Counter(
        (n,) for n in (*clean_texts, *prefixes, *edge_cases)
    )
    assert dict(rows(trimmed_df, "doc_id", "text")) == {
        **clean_texts,
        **prefixes,
        **edge_cases,
    }
    assert trimmed_df.where("length(text) <> n_chars").isEmpty()

    word_counts = [
        sum(len((text or "").split()) for (text,) in rows(df, "text"))
        for df in (trimmed_df, mixed_df)
    ]
    assert abs(word_counts[1] - 1.5 * word_counts[0]) < 3 * 75
    assert max(row_multiset(mixed_df, "doc_id").values()) == 2
    assert row_multiset(packed_df.where("piece = 0"), "doc_id") == row_multiset(
        mixed_df, "doc_id"
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
