"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from strongroom.llm.boosted_trees import BoostedTrees, FeaturePatterns
from strongroom.llm.pii import find_personal_data, train_pii_model
from strongroom.llm.pii_examples import generate_synthetic_examples
from tests.llm import plain
from tests.llm.texts import collect_by_doc_id, corpus


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(generate_synthetic_examples(spark))


def test_calibrated_trees_learn_feature_interaction_and_match_sql_predictions(spark):
    positives = np.array([100, 700, 900, 200])
    patterns = FeaturePatterns(
        np.array([[0, 0], [0, 3], [1, 0], [1, 3]]), positives, 1000 - positives
    )
    trees = BoostedTrees.fit(patterns, trees=4, depth=2).calibrated(patterns)
    assert trees.probabilities(patterns.features) == pytest.approx(
        [0.1, 0.7, 0.9, 0.2], abs=0.02
    )
    features_df = spark.createDataFrame(
        [(row,) for row in patterns.features.tolist()], "features array<int>"
    )
    sql_probabilities = [
        row[0] for row in features_df.selectExpr(trees.sql("features")).collect()
    ]
    assert sql_probabilities == pytest.approx(trees.probabilities(patterns.features))


def test_base_spans_are_valid_leftmost_matches(spark, model):
    rng = random.Random(1)
    fragments = [*"@.._ -+()\né😀", "a", "b.c", "a@b.c", "1.2", "255.0256", "007"]
    fragments += ["4111 1111 1111 1111", "+1 555", "0100199"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)
    ] + [None]
    spans_by_doc = collect_by_doc_id(
        find_personal_data(corpus(spark, texts), model), "spans"
    )
    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in spans_by_doc[doc_id] if span.base
        ] == plain.find_base_spans(text, plain.PII_RULES), text
    assert {
        span.kind for spans in spans_by_doc.values() for span in spans if span.base
    } == set(plain.PII_RULES)


def test_classifies_numbers_by_context(spark, model):
    cases = {
        "😀 Phone: 2025550143, thanks": "😀 Phone: [PHONE], thanks",
        "Tracking id 2025550143, thanks": None,
        "Taxpayer 123456780 paid.": "Taxpayer [SSN] paid.",
        "There are 123456780 of them.": None,
        "I was born 14.03.1975 in a town": "I was born [BIRTH] in a town",
        "Last updated 14.03.1975 in a town": None,
        "ask jo.doe [at] example [dot] org or jo@example.com.": "ask [EMAIL] or [EMAIL].",
        "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
        "hash 00GB82WEST12345698765432 here": None,
        "seen from 2001:db8::8a2e:7334 and +1 (202) 555-0143": "seen from [IP] and [PHONE]",
        "Licensed under CC BY-NC 4.0. We met at 12:30:45.": None,
    }
    redacted = collect_by_doc_id(
        find_personal_data(corpus(spark, cases), model), "redacted"
    )
    assert [redacted[doc_id] for doc_id in range(len(cases))] == [
        expected or text for text, expected in cases.items()
    ]


def test_precision_and_recall_on_held_out_sentences(spark, model):
    sentences = generate_synthetic_examples(spark, 1000, seed=1).collect()
    true_spans = {
        (doc_id, *span) for doc_id, row in enumerate(sentences) for span in row.spans
    }
    spans_by_doc = collect_by_doc_id(
        find_personal_data(corpus(spark, [row.text for row in sentences]), model),
        "spans",
    )
    predicted_spans = {
        (doc_id, *span[:3]): span.base
        for doc_id, doc_spans in spans_by_doc.items()
        for span in doc_spans
    }
    model_spans = {span for span, is_base in predicted_spans.items() if not is_base}
    assert len(true_spans & set(predicted_spans)) >= 0.9 * len(true_spans)
    assert len(true_spans & model_spans) >= 0.93 * len(model_spans)


def test_long_runs_and_many_spans_avoid_quadratic_time_python_udfs_and_shuffles(
    spark, model, tmp_path
):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 50_000,
        "a@" + "b." * 100_000 + "c",
    ]
    texts.append("jo@example.com, " * 10_000)
    corpus(spark, texts).write.parquet(str(tmp_path / "docs"))
    result_df = find_personal_data(spark.read.parquet(str(tmp_path / "docs")), model)
    assert collect_by_doc_id(result_df, "redacted") == {
        **dict(enumerate(texts)),
        3: "[EMAIL]",
        4: "[EMAIL], " * 10_000,
    }
    assert not re.search(
        "Exchange|Python|Arrow|Pandas|RDD",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_untrained_model_selects_only_base_spans(spark):
    untrained_model = train_pii_model(generate_synthetic_examples(spark, 0))
    result_df = find_personal_data(
        corpus(spark, ["Call 202-555-0143 or jo@example.com"]), untrained_model
    )
    assert result_df.first().redacted == "Call 202-555-0143 or [EMAIL]"
