"""Tests for text quality metrics, filter rules and rule ordering."""

import time

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from cardloom.llm.measures import TextMetrics
from cardloom.llm.quality import (
    RULES,
    QualityRule,
    filter_quality,
    evaluate_quality,
    order_rules,
    passes_all_rules,
)
from cardloom.llm.queries import quality_verdicts
from tests.llm.brute_force import compute_quality_metrics
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_records, values

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CLEAN_TEXT = generate_text(60, "clean")
# One synthetic low-quality text per rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(19, 0),
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT[:150]}",
    "repeated_lines": "\n".join(
        f"{generate_text(6, 0)}\n{generate_text(3, n + 1)}" for n in range(9)
    ),
    "stuttering": " ".join(f"{word} {word} {word}" for word in CLEAN_TEXT.split()),
    "symbols": CLEAN_TEXT.replace(" ", " | "),
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": " ".join(map(str, range(1000, 1060))),
}


def test_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        "a\n \n \na\na\r\na",
        "a " * 8,
        "a " * 9,
        *[CLEAN_TEXT] * 2,
    ]
    texts += [generate_text(300, n, vocabulary=2 + n) for n in range(4)]
    evaluated_df = evaluate_quality(
        documents(spark, enumerate(texts)), figures=METRIC_COLUMNS
    )
    expected = [(n, *compute_quality_metrics(text)) for n, text in enumerate(texts)]
    assert values(evaluated_df, "doc_id", *METRIC_COLUMNS) == expected


def test_each_rule_rejects_only_its_target_text():
    metrics = TextMetrics(
        pa.array(
            [
                CLEAN_TEXT,
                "слово и ещё " + generate_text(17, 0),
                *LOW_QUALITY_TEXTS.values(),
            ]
        )
    )
    rejected = {
        rule.name: np.flatnonzero(rule.rejects(metrics)).tolist() for rule in RULES
    }
    assert rejected == {
        name: [index] for index, name in enumerate(LOW_QUALITY_TEXTS, start=2)
    }


def test_rule_evaluates_only_rows_that_passed_earlier_rules():
    batch_sizes = []
    spy_rule = QualityRule(
        "watcher",
        lambda metrics: batch_sizes.append(len(metrics)) or metrics.n_words < 0,
    )
    texts = pa.array([CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()])
    for rules in ([*RULES, spy_rule], [spy_rule, *reversed(RULES)]):
        assert passes_all_rules(rules, TextMetrics(texts)).tolist() == [True] + [
            False
        ] * len(LOW_QUALITY_TEXTS)
    assert batch_sizes == [1, len(texts)]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def slow_predicate(metrics):
        deadline = time.thread_time() + 0.2
        while time.thread_time() < deadline:
            pass
        return metrics.n_words < 90

    rules = [
        QualityRule("idle", lambda metrics: metrics.n_words < 0),
        QualityRule("dear", slow_predicate),
        RULES[0],
    ]
    docs = documents(spark, [(n, generate_text(n, n)) for n in range(100)])
    assert [rule.name for rule in order_rules(docs, rules)] == [
        "too_short",
        "dear",
        "idle",
    ]


def test_filter_keeps_clean_rows_and_preserves_columns(spark):
    clean = [
        (None, CLEAN_TEXT),
        (1, CLEAN_TEXT),
        (1, CLEAN_TEXT),
        (2, EDGE_CASE_TEXTS[-1]),
    ]
    docs = documents(
        spark, [*clean, *enumerate([None, "", *LOW_QUALITY_TEXTS.values()], start=3)]
    )
    assert values(filter_quality(docs), "doc_id", "kept") == [
        (row[0], "extra") for row in clean
    ]
    assert filter_quality(documents(spark, [])).isEmpty()


def test_verdicts_match_sample_labels(spark, large_sample):
    labels = dict(
        values(pq.read_table(f"{large_sample}/labels.parquet"), "doc_id", "quality")
    )
    verdicts = collect_records(quality_verdicts(spark, large_sample))
    assert not any(row["kept"] and row["base_failed"] for row in verdicts)
    eligible_rows = [
        row for row in verdicts if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert (
        np.mean([row["kept"] == labels[row["doc_id"]] for row in eligible_rows]) > 0.995
    )
