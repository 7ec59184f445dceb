"""Rule-based URL filtering, with a likelihood-ratio classifier for URLs that match no rule.

Two character-level Markov models are trained, one on URLs the rules allow and one on URLs they
block. Witten-Bell smoothing interpolates the n-gram orders, weighting each context by its evidence.
A URL's score is its mean per-character log-likelihood under the allow model minus that under the
block model. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.frames import Workspace, keep, unique_column_name, sanitize_text
from tillstar.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

# Alphabet size of the uniform fallback distribution for unseen characters.
ALPHABET = 256
# One in this many labelled URLs is held out from training to calibrate the threshold.
CALIBRATION_FOLDS = 5
# Step size of the threshold search. Scores are small, so there are a few thousand steps at most.
THRESHOLD_STEP = 0.01
# Maximum number of rows for which the character n-gram table is broadcast.
BROADCAST_GRAMS = 1_000_000

_START, _END = "\x02", "\x03"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def filter_urls(
    pages: DataFrame, rules: Mapping[str, str], order: int = 4
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` for each ``url``.

    A matching rule sets the verdict, as in ``apply_url_rules``. Otherwise, it is "allow" if the
    score, using contexts of up to ``order`` characters, meets the threshold that best separates
    held-out rule-labelled URLs. If that set lacks either class, the threshold is 0. If either
    model has no training URLs, every score is 0, so only the rules block URLs.

    Null URLs are treated as empty strings, and URLs are deduplicated before training. Existing
    columns with the output names are replaced, and other columns pass through.
    """
    labelled = apply_url_rules(pages.drop("score"), rules)
    url_key = F.unhex(F.left(F.sha2(sanitize_text("url"), 256), F.lit(32)))
    with Workspace(pages.sparkSession) as workspace:
        urls = workspace.hold(
            labelled.select(
                url_key.alias("key"), sanitize_text("url").alias("url"), "verdict"
            ).distinct()
        )
        scores = keep(_score_urls(urls, order, workspace))
    threshold = _calibrate_threshold(
        scores.where(_is_calibration_row() & F.col("verdict").isNotNull())
    )

    join_key = unique_column_name(labelled, "key")
    scores = scores.select(F.col("key").alias(join_key), "score")
    predicted_verdict = F.when(F.col("score") >= threshold, ALLOW).otherwise(BLOCK)
    scored = lookup_join(labelled.withColumn(join_key, url_key), scores, join_key).drop(
        join_key
    )
    return scored.withColumn("verdict", F.coalesce("verdict", predicted_verdict))


def apply_url_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the matching ``rule`` and its ``verdict``.

    ``rules`` maps a host and path prefix, such as ``example.org/news/``, to "allow" or "block". A
    rule matches its host and all subdomains. The longest rule takes precedence, with ties broken
    by the longer host. The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII
    letters lower-cased, and the path from there to ``?`` or ``#``. Both are empty if the URL is
    null or has no ``://``.
    """
    if any(
        "/" not in rule or verdict not in (ALLOW, BLOCK)
        for rule, verdict in rules.items()
    ):
        raise ValueError(
            'each rule must be host/path, with the verdict "allow" or "block"'
        )
    host, path = (
        F.regexp_extract(sanitize_text("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    ranked = sorted(rules, key=lambda rule: (len(rule), rule.index("/")), reverse=True)
    null_str = F.lit(None).cast("string")
    matched_rule = F.coalesce(
        *(F.when(_matches_rule(rule), rule) for rule in ranked), null_str
    )
    verdict = F.coalesce(
        *(F.when(F.col("rule") == rule, rules[rule]) for rule in rules), null_str
    )
    parsed = pages.withColumns({"host": host, "path": path})
    return parsed.withColumn("rule", matched_rule).withColumn("verdict", verdict)


def _matches_rule(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    matches_host = F.concat(F.lit("."), "host").endswith(f".{host}")
    return matches_host & F.col("path").startswith(slash + path)


def _is_calibration_row() -> Column:
    return F.crc32("key") % CALIBRATION_FOLDS == 0


def _score_urls(urls: DataFrame, order: int, workspace: Workspace) -> DataFrame:
    """Return the ``key``, rule-based ``verdict`` and ``score`` of each distinct URL."""
    padded = F.concat(F.lit(_START * order), "url", F.lit(_END))
    ngram_array = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."))
    ngrams = urls.select("key", "verdict", F.explode(ngram_array).alias("gram"))
    train_count_exprs = [
        F.count_if((F.col("verdict") == model) & ~_is_calibration_row()).alias(model)
        for model in (ALLOW, BLOCK)
    ]
    counts = workspace.hold(ngrams.groupBy("gram").agg(*train_count_exprs))
    n_ngrams, n_allowed, n_blocked = counts.agg(
        F.count("*"), F.sum(ALLOW), F.sum(BLOCK)
    ).first()
    if not (n_allowed and n_blocked):
        return urls.select("key", "verdict", F.lit(0.0).alias("score"))

    ratios = workspace.hold(_compute_ngram_log_ratios(counts, order))
    if n_ngrams <= BROADCAST_GRAMS:
        ratios = F.broadcast(ratios)
    # Decimal sums are order-independent, so scores do not depend on the partitioning.
    score = F.sum(F.col("ratio").cast("decimal(18,9)")).cast("double") / F.count("*")
    return (
        lookup_join(ngrams, ratios, "gram")
        .groupBy("key", "verdict")
        .agg(score.alias("score"))
    )


def _compute_ngram_log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """Return the allow/block log-likelihood ``ratio`` of each ``gram``'s last character."""
    models = (ALLOW, BLOCK)
    suffixes = F.array(*(F.right("gram", F.lit(size + 1)) for size in range(order + 1)))
    by_order = counts.select("*", F.posexplode(suffixes).alias("order", "ending"))
    suffix_counts = (
        by_order.groupBy("order", "ending")
        .agg(*(F.sum(model).alias(model) for model in models))
        .where(F.col(ALLOW) + F.col(BLOCK) > 0)
    )
    context = F.left("ending", F.col("order")).alias("context")
    contexts = suffix_counts.groupBy(context).agg(
        *(F.sum(model).alias(f"{model}_total") for model in models),
        *(F.count_if(F.col(model) > 0).alias(f"{model}_kinds") for model in models),
    )
    stats = lookup_join(
        by_order.select("gram", "order", "ending", context), contexts, "context"
    )
    stats = lookup_join(stats, suffix_counts.drop("order"), "ending", "left").drop(
        "ending", "context"
    )
    steps = F.sort_array(F.collect_list(F.struct(*stats.drop("gram").columns)))
    log_ratio = F.log(_smoothed_probability(ALLOW)) - F.log(
        _smoothed_probability(BLOCK)
    )
    return (
        stats.groupBy("gram")
        .agg(steps.alias("steps"))
        .select("gram", log_ratio.alias("ratio"))
    )


def _smoothed_probability(model: str) -> Column:
    """Return a model's Witten-Bell probability over the observed contexts in ``steps``."""

    def interpolate(backoff_prob: Column, step: Column) -> Column:
        n_types = step[f"{model}_kinds"]
        numerator = F.zeroifnull(step[model]) + n_types * backoff_prob
        return F.coalesce(
            F.try_divide(numerator, step[f"{model}_total"] + n_types), backoff_prob
        )

    return F.aggregate("steps", F.lit(1 / ALPHABET), interpolate)


def _calibrate_threshold(held_out: DataFrame) -> float:
    """Return the threshold with the best balanced accuracy, midway between adjacent scores."""
    histogram = held_out.groupBy(
        F.floor(F.col("score") / THRESHOLD_STEP).alias("step")
    ).agg(
        *(
            F.count_if(F.col("verdict") == verdict).alias(verdict)
            for verdict in (ALLOW, BLOCK)
        )
    )
    running_window = Window.orderBy("step")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allow_cdf, block_cdf = (
        F.try_divide(
            F.sum(verdict).over(running_window), F.sum(verdict).over(full_window)
        )
        for verdict in (ALLOW, BLOCK)
    )
    midpoint = (F.col("step") + 1 + F.lead("step").over(running_window)) * (
        THRESHOLD_STEP / 2
    )
    cutoffs = histogram.select(
        (block_cdf - allow_cdf).alias("gain"), midpoint.alias("threshold")
    )
    best = cutoffs.where(F.col("gain") > 0).orderBy(F.desc("gain"), "threshold").first()
    return best["threshold"] if best else 0.0
