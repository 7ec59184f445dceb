"""Tests for URL rules, and for likelihood ratios against a pure Python reference language model."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import generate_text, table, with_clashing_columns
from tests.support import row_multiset, rows
from tillstar.llm import url_filter
from tillstar.llm.queries import URL_RULES

RULES = {"good.example/": "allow", "bad.example/": "block"}


def pages(spark, urls: list[str | None]):
    return with_clashing_columns(table(spark, [(url,) for url in urls], "url string"))


def generate_urls(host: str, topic: str, count: int) -> list[str]:
    return [
        f"https://{host}.example/{topic}/{generate_text(n, 2).replace(' ', '-')}/{n}"
        for n in range(count)
    ]


def log_likelihood(training_urls: list[str], url: str, order: int = 4) -> float:
    def iter_ngrams(text: str):
        padded = "\x02" * order + text + "\x03"
        for i in range(order, len(padded)):
            yield [padded[i - size : i] for size in range(order + 1)], padded[i]

    counts_by_context = defaultdict(Counter)
    for contexts, character in (
        ngram for text in training_urls for ngram in iter_ngrams(text)
    ):
        for context in contexts:
            counts_by_context[context][character] += 1
    total = 0.0
    for contexts, character in iter_ngrams(url):
        prob = 1 / url_filter.ALPHABET
        for counts in filter(None, map(counts_by_context.get, contexts)):
            prob = (counts[character] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        total += math.log(prob)
    return total / (len(url) + 1)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.NET/en/a?x=/y#z": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, None),
        "http://example.net?to=http://a.org/fr/": ("example.net", "", None, None),
        "http://example.net:80/": ("example.net:80", "/", None, None),
        "x://org/fr/\n": ("org", "/fr/\n", "org/fr/", "allow"),
        "http://É.example.com/de/": (
            "É.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://planet/": ("planet", "/", None, None),
        "example.net/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = url_filter.apply_url_rules(pages(spark, list(expected)), URL_RULES)
    actual = rows(result_df, "url", "host", "path", "rule", "verdict")
    assert {url: tuple(rest) for url, *rest in actual} == expected
    with pytest.raises(ValueError):
        url_filter.apply_url_rules(pages(spark, []), {"no-path": "block"})


@pytest.mark.parametrize("broadcast_limit", [url_filter.BROADCAST_GRAMS, 0])
def test_scores_are_mean_log_likelihood_ratios(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(url_filter, "BROADCAST_GRAMS", broadcast_limit)
    allowed_urls = generate_urls("good", "science", 15)
    blocked_urls = generate_urls("bad", "casino", 15)
    urls = [
        *allowed_urls,
        *blocked_urls,
        allowed_urls[0],
        None,
        "",
        "no scheme 𝄞\n",
        "http://long/" + "ab" * 20_000,
    ]

    def is_training_url(url: str) -> bool:
        key = hashlib.sha256(url.encode()).digest()[:16]
        return zlib.crc32(key) % url_filter.CALIBRATION_FOLDS != 0

    actual = rows(url_filter.filter_urls(pages(spark, urls), RULES), "url", "score")
    assert Counter(url for url, _ in actual) == Counter(urls)
    for url, score in actual:
        allow_log_likelihood, block_log_likelihood = (
            log_likelihood(list(filter(is_training_url, class_urls)), url or "")
            for class_urls in (allowed_urls, blocked_urls)
        )
        assert score == pytest.approx(
            allow_log_likelihood - block_log_likelihood, abs=1e-8
        )


def test_unmatched_urls_are_classified_like_similar_matched_urls(spark):
    urls = [
        *generate_urls("good", "science/articles", 100),
        *generate_urls("bad", "casino/free-spins", 100),
        *generate_urls("other", "science/articles", 20),
        *generate_urls("other", "casino/free-spins", 20),
    ]
    classified_df = url_filter.filter_urls(pages(spark, urls), RULES)
    assert row_multiset(
        classified_df.selectExpr("host", "path LIKE '/casino%'", "verdict")
    ) == {
        ("good.example", False, "allow"): 100,
        ("bad.example", True, "block"): 100,
        ("other.example", False, "allow"): 20,
        ("other.example", True, "block"): 20,
    }


def test_handles_insufficient_training_data(spark):
    assert url_filter.filter_urls(pages(spark, []), RULES).isEmpty()
    classified_df = url_filter.filter_urls(
        pages(spark, ["https://bad.example/", None]), RULES
    )
    assert row_multiset(classified_df, "score", "verdict") == {
        (0.0, "block"): 1,
        (0.0, "allow"): 1,
    }
