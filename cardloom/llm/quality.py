"""Quality rules, applied as a cascade that short-circuits on the first rejection.

Each rule's cost and rejection rate are estimated on a sample, and the rules then run in descending
order of rejection rate per unit cost. The order affects performance only, never the result.

Null text is treated as empty. Each row is evaluated independently on its full text, so ids may be
null or duplicated and other columns may have any name. Empty input returns no rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.measures import TextMetrics
from cardloom.llm.tasks import ColumnBatch, map_texts, build_text_predicate


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that maps the metrics of a batch of texts to a rejection mask."""

    name: str
    rejects: Callable[[TextMetrics], np.ndarray]


RULES = (
    QualityRule("too_short", lambda metrics: metrics.n_words < 20),
    QualityRule(
        "repeated_passages",
        lambda metrics: 100 * metrics.n_repeat_words > 30 * metrics.n_words,
    ),
    QualityRule("repeated_lines", lambda metrics: metrics.dup_line_share > 0.3),
    QualityRule(
        "stuttering", lambda metrics: 100 * metrics.n_stutters > 30 * metrics.n_words
    ),
    QualityRule(
        "symbols", lambda metrics: 100 * metrics.n_symbols > 25 * metrics.n_words
    ),
    QualityRule(
        "shouting", lambda metrics: 100 * metrics.n_capitals > 60 * metrics.n_letters
    ),
    QualityRule(
        "few_letters", lambda metrics: 100 * metrics.n_letters < 50 * metrics.word_chars
    ),
)


def profile_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, sample_size: int = 2000
) -> DataFrame:
    """Estimate ``cost`` (CPU seconds per document) and ``rejects`` (rejection rate) per ``rule``.

    Each rule runs independently on a sample of about ``sample_size`` documents.
    """

    def profile_batch(texts: pa.Array) -> ColumnBatch:
        seconds, rejected = [], []
        for rule in rules:
            start_time = time.thread_time()
            rejected.append(rule.rejects(TextMetrics(texts)).sum())
            seconds.append(time.thread_time() - start_time)
        names = [rule.name for rule in rules]
        evaluated = [len(texts)] * len(rules)
        return {
            "rule": names,
            "tried": evaluated,
            "seconds": seconds,
            "rejected": rejected,
        }

    sample = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    stats = map_texts(
        sample, profile_batch, "rule string, tried long, seconds double, rejected long"
    )
    return stats.groupBy("rule").agg(
        F.expr("sum(seconds) / sum(tried) as cost"),
        F.expr("sum(rejected) / sum(tried) as rejects"),
    )


def order_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> list[QualityRule]:
    """Sort rules by descending rejection rate per unit cost; ties keep their input order."""
    estimates = profile_rules(docs, rules).selectExpr(
        "rule", "rejects / greatest(cost, 1e-12)"
    )
    scores = dict(estimates.collect())
    return sorted(rules, key=lambda rule: -scores.get(rule.name, 0))


def evaluate_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, figures: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, the ``TextMetrics`` counts named in ``figures``, and ``kept`` per row.

    The requested metrics are computed for all texts; others only as the cascade needs them.
    """
    ordered_rules = order_rules(docs, rules)

    def evaluate_batch(texts: pa.Array) -> ColumnBatch:
        metrics = TextMetrics(texts)
        metric_cols = {name: getattr(metrics, name) for name in figures}
        return {**metric_cols, "kept": passes_all_rules(ordered_rules, metrics)}

    schema = ", ".join([*(f"{name} long" for name in figures), "kept boolean"])
    return map_texts(docs.select("doc_id", "text"), evaluate_batch, schema)


def filter_quality(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Keep the rows that pass every rule, preserving all columns. Documents are not shuffled."""
    ordered_rules = order_rules(docs, rules)
    predicate = build_text_predicate(
        docs.sparkSession,
        lambda texts: passes_all_rules(ordered_rules, TextMetrics(texts)),
    )
    return docs.filter(predicate)


def passes_all_rules(rules: Sequence[QualityRule], metrics: TextMetrics) -> np.ndarray:
    """Return a mask of the texts that pass all rules; each rule skips texts already rejected."""
    pass_mask = np.ones(len(metrics), bool)
    for rule in rules:
        passed = ~rule.rejects(metrics)
        pass_mask[np.flatnonzero(pass_mask)] = passed
        if not passed.any():
            break
        metrics = metrics.of(passed)
    return pass_mask
