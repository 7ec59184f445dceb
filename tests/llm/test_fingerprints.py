"""Check I-Match fingerprints against the term sets they are computed from."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import rows
from tillstar.llm.fingerprints import MIN_TERMS, NUM_SUBSETS, Lexicon, estimate_jaccard

TEXTS = [generate_text(seed, 300) for seed in range(200)]
DOCUMENT_FREQUENCIES = Counter(term for text in TEXTS for term in set(text.split()))
TERMS_IN_IDF_RANGE = {
    term for term, count in DOCUMENT_FREQUENCIES.items() if 3 <= count <= 9
}
IDF_RANGE = (math.log(200 / 9.5), math.log(200 / 2.5))


@pytest.fixture(scope="module")
def lexicon(spark) -> Lexicon:
    return Lexicon(documents(spark, TEXTS), *IDF_RANGE)


def test_fingerprints_match_iff_terms_in_idf_range_match(spark, lexicon):
    assert lexicon.terms.count() == len(TERMS_IN_IDF_RANGE)
    base_text = TEXTS[0]
    most_common_term = DOCUMENT_FREQUENCIES.most_common(1)[0][0]
    texts = [
        *TEXTS,
        " ".join(sorted(base_text.upper().split() * 2)),
        f"{base_text} {most_common_term} neverseen",
        f"{base_text} {min(TERMS_IN_IDF_RANGE - set(base_text.split()))}",
        "too few",
        "few too",
        "too short",
    ]

    def get_fingerprint_terms(text: str) -> frozenset:
        terms = frozenset(text.lower().split())
        return (
            terms & TERMS_IN_IDF_RANGE
            if len(terms & TERMS_IN_IDF_RANGE) >= MIN_TERMS
            else terms
        )

    actual = rows(lexicon.fingerprint(documents(spark, texts)), "text", "fingerprint")
    pairs = {
        (get_fingerprint_terms(text), tuple(fingerprint))
        for text, fingerprint in actual
    }
    assert (
        [len(set(values)) for values in zip(*pairs)] == [len(pairs)] * 2 == [203, 203]
    )


def test_similarity_decreases_with_more_edits(spark, lexicon):
    edit_counts = (0, 10, 100, 300)
    records = [
        (n, text, replace_random_words(text, n, 1))
        for n in edit_counts
        for text in TEXTS[:20]
    ]
    pairs_df = table(
        spark, [*records, (-1, None, "")], "step int, text string, other string"
    )
    fingerprints_df = lexicon.fingerprint(
        lexicon.fingerprint(pairs_df), "other", "other_print"
    )
    similarity_df = fingerprints_df.withColumn(
        "alike", estimate_jaccard("fingerprint", "other_print")
    )
    empty, identical, lightly_edited, heavily_edited, unrelated = (
        mean for _, mean in sorted(rows(similarity_df.groupBy("step").avg("alike")))
    )
    assert empty == identical == 1 > lightly_edited > heavily_edited > unrelated == 0


def test_broadcast_and_join_produce_same_fingerprints(spark, lexicon):
    texts = [*EDGE_CASE_TEXTS, *TEXTS[:20], TEXTS[0]]
    docs = with_clashing_columns(documents(spark, texts, [None] * len(texts)))
    join_lexicon = Lexicon(documents(spark, TEXTS), *IDF_RANGE, max_broadcast=10)
    broadcast_rows, join_rows = (
        rows(lex.fingerprint(docs), "text", "fingerprint")
        for lex in (lexicon, join_lexicon)
    )
    assert len(broadcast_rows) == len(join_rows) == len(texts)
    assert dict(broadcast_rows) == dict(join_rows)
    assert dict(broadcast_rows)[None] == dict(broadcast_rows)[""] == [0] * NUM_SUBSETS


def test_handles_empty_corpus(spark):
    empty_lexicon = Lexicon(documents(spark, []))
    assert empty_lexicon.fingerprint(documents(spark, [])).isEmpty()
    assert any(
        empty_lexicon.fingerprint(documents(spark, ["some text"])).first().fingerprint
    )
