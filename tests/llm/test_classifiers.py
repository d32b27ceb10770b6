"""Test the toxicity, quality and language classifiers on holdout data and synthetic cases."""

import zlib
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from axleyard.llm import language, quality, queries, sampling, toxicity
from axleyard.llm.batches import CodePointBatch
from axleyard.scaling.sizing import metadata_frame
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    documents,
    insulting,
    junk,
    labels,
    prose,
    table,
)


def get_holdout_predictions(result_df, ground_truth, label_col, prediction_col):
    """Return an (actual, predicted) pair for each labeled holdout row."""
    fold, num_folds = queries.HOLDOUT_FOLDS[label_col]
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % num_folds == fold)
        assert 0 <= row.score <= 1
    holdout_rows = [row for row in ground_truth if rows_by_id[row["doc_id"]].held_out]
    return [
        (row[label_col], rows_by_id[row["doc_id"]][prediction_col])
        for row in holdout_rows
    ]


def recall(pairs, label):
    return mean(predicted == label for actual, predicted in pairs if actual == label)


def test_toxicity_holdout_recall(spark, sample):
    result_df = queries.toxicity_scores(spark, sample)
    pairs = get_holdout_predictions(
        result_df, read_rows(sample, "labels"), "toxic", "predicted"
    )
    assert recall(pairs, 1) >= 0.7 and recall(pairs, 0) >= 0.97


def test_quality_holdout_recall(spark, sample):
    result_df = queries.quality_scores(spark, sample)
    pairs = get_holdout_predictions(
        result_df, read_rows(sample, "labels"), "quality", "predicted"
    )
    assert recall(pairs, 0) >= 0.9 and recall(pairs, 1) >= 0.98


def test_language_holdout_recall(spark, sample):
    result_df = queries.predicted_languages(spark, sample)
    pairs = get_holdout_predictions(
        result_df, read_rows(sample, "documents"), "lang", "lang_pred"
    )
    assert all(recall(pairs, lang) >= 0.95 for lang in ("de", "en", "es", "fr"))


def test_training_labels_exclude_holdout(spark):
    labels_df = table(spark, "labels", [(doc_id, 1, 1) for doc_id in range(50)])
    training_ids = [
        row.doc_id for row in queries.get_training_labels(labels_df, "toxic").collect()
    ]
    assert training_ids == [
        n for n in range(50) if zlib.crc32(str(n).encode()) % 3 != 1
    ]


@pytest.mark.parametrize(
    "query",
    [queries.toxicity_scores, queries.quality_scores, queries.predicted_languages],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_sample_is_bounded_balanced_and_deduplicated(spark):
    rows = [(n, prose(min(n, 200), 10)) for n in range(300)] + [(300, LONG_TEXT)]
    labels_df = labels(
        spark, [(n, int(n < 20 or n == 300)) for n, _ in rows] + [(None, 1), (5, None)]
    )
    sampled_rows = sampling.sample_texts(
        documents(spark, rows), labels_df, 30, 1500
    ).collect()
    assert len({row.text for row in sampled_rows}) == len(sampled_rows) <= 30
    assert 1400 < sum(len(row.text.encode()) for row in sampled_rows) <= 1500
    assert 0.3 < mean(row.label for row in sampled_rows) < 0.7


@pytest.mark.parametrize(
    ("rows", "count"), [(0, 5), (3, 5), (50_000, 1), (50_000, 700)]
)
def test_hash_sample_matches_prefix_of_full_sort(spark, rows, count):
    ids_df = spark.range(rows)
    assert sampling.sample_rows_by_hash(ids_df, count, "id") == ids_df.orderBy(
        F.xxhash64("id")
    ).take(count)


def test_word_hashes_are_context_independent():
    hashes, lengths, offsets = CodePointBatch(
        pa.array(["Été, ab", "", "x—ÉTÉ… ba"])
    ).words()
    assert list(offsets) == [0, 2, 2, 5] and list(lengths) == [3, 2, 1, 3, 2]
    assert hashes[0] == hashes[3] and len(set(hashes)) == 4


def test_detects_single_insult_at_end_of_long_text(spark):
    training_docs = [(n, insulting(n) if n % 4 == 0 else prose(n)) for n in range(240)]
    labels_df = labels(
        spark,
        [(n, int(n % 4 == 0)) for n, _ in training_docs] + [(9001, 0), (9002, None)],
    )
    rows = [*training_docs, *EDGE_CASE_DOCS, (500, f"{LONG_TEXT} NITWIT!")]
    docs_df = documents(spark, rows, "toxicity threshold rejected row label place")
    scored_df = toxicity.score_toxicity(
        docs_df, toxicity.fit_toxicity_model(docs_df, labels_df)
    )
    flagged_df = toxicity.flag_toxic(
        scored_df, toxicity.calibrate_thresholds(scored_df, labels_df)
    )
    expected = [(n, n in range(0, 501, 4), "extra") for n, _ in rows]
    assert_same_rows(flagged_df.select("doc_id", "rejected", "row"), expected)
    assert (
        flagged_df.where("doc_id IN (9001, 9002)").select("toxicity").distinct().count()
        == 1
    )


def test_toxicity_requires_multiple_ambiguous_words_or_one_clear_insult(spark):
    def build_text(n, *words):
        return " ".join(
            f"{prose(5 * n + k, 15)} {word}" for k, word in enumerate([*words, "on"])
        )

    def get_ambiguous_words(n, count):
        return [f"zounds{(n // 3 + 7 * k) % 20}" for k in range(count)]

    toxic_texts = [build_text(n, *get_ambiguous_words(n, 3)) for n in range(120)]
    toxic_texts += [build_text(n, "nitwit", "numbskull") for n in range(120, 240)]
    clean_texts = [
        build_text(n, *get_ambiguous_words(n, int(n % 30 == 0)))
        for n in range(240, 1200)
    ]
    training_docs = list(enumerate(toxic_texts + clean_texts))
    labels_df = labels(
        spark, [(n, int(n < len(toxic_texts))) for n, _ in training_docs]
    )
    model = toxicity.fit_toxicity_model(documents(spark, training_docs), labels_df)
    cases = [[], get_ambiguous_words(0, 1), get_ambiguous_words(0, 3), ["nitwit"]]
    test_df = documents(
        spark, [(n, build_text(-1, *words)) for n, words in enumerate(cases)]
    )
    scores = [
        row.toxicity
        for row in toxicity.score_toxicity(test_df, model).sort("doc_id").collect()
    ]
    assert [score >= toxicity.DEFAULT_THRESHOLD for score in scores] == [
        False,
        False,
        True,
        True,
    ]


def test_calibrates_thresholds_per_language(spark):
    cases = [("de", 0.1, 0), ("de", 0.455, 1), ("en", 0.805, 0), ("en", 0.95, 1)] * 10
    cases += [(None, 0.2, 1), ("fr", 0.7, None)]
    rows = [(n, lang, score) for n, (lang, score, _) in enumerate(cases)]
    scored_df = metadata_frame(
        spark, rows, "doc_id bigint, lang string, toxicity double"
    )
    labels_df = labels(spark, [(n, case[2]) for n, case in enumerate(cases)])
    flagged_df = toxicity.flag_toxic(
        scored_df, toxicity.calibrate_thresholds(scored_df, labels_df)
    )
    expected = [
        ("de", 0.45, False),
        ("de", 0.45, True),
        ("en", 0.81, False),
        ("en", 0.81, True),
    ]
    expected += [(None, 0.7, False), ("fr", 0.7, True)]
    assert_same_rows(
        flagged_df.select("lang", "threshold", "rejected").distinct(), expected
    )


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = rng.normal(scale=0.2, size=quality.NUM_FEATURES)
    first, second = rng.normal(size=(2, 20_000, quality.NUM_FEATURES))
    first_wins = (rng.logistic(size=20_000) < (first - second) @ weights)[:, None]
    pairs = np.where(first_wins, first, second), np.where(first_wins, second, first)
    assert (
        np.abs(quality.fit_bradley_terry(*pairs, 1e-7).weights - weights).max() < 0.06
    )


def test_ranker_rejects_low_quality_text_and_handles_edge_cases(spark):
    base_docs = [(n, junk(n) if n % 5 == 0 else prose(n)) for n in range(200)]
    labels_df = labels(
        spark, [(n, int(n % 5 > 0)) for n in range(100)] + [(777, 0), (None, 1)]
    )
    docs_df = documents(
        spark,
        base_docs + EDGE_CASE_DOCS,
        "strength quality rejected features step label",
    )
    ranker = quality.fit_ranker(docs_df, quality.preferences_from_labels(labels_df))
    ranked_df = quality.rank_documents(docs_df, ranker)
    quantiles = quality.StrengthQuantiles(ranked_df, labels_df)
    rows = quality.flag_low_quality(
        ranked_df, quantiles.quantile(quantiles.best_share())
    ).collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows) == len(base_docs + EDGE_CASE_DOCS)
    assert [n for n, _ in base_docs if rows_by_id[n].rejected] == list(range(0, 200, 5))
    assert (
        rows_by_id[9001].quality == rows_by_id[9002].quality
        and not rows_by_id[9004].rejected
    )
    assert all(row.rejected == (row.quality < 0.5) for row in rows)


def test_quantile_threshold_rejects_expected_fraction_without_splitting_ties(spark):
    strengths = [*map(float, range(-30, 30)), *[40.0] * 40]
    ranked_df = metadata_frame(
        spark, enumerate(strengths), "doc_id bigint, strength double"
    )
    thresholds = map(
        quality.StrengthQuantiles(ranked_df).quantile, (0, 0.25, 0.5, 0.8, 1)
    )
    assert [
        sum(value < threshold for value in strengths) for threshold in thresholds
    ] == [0, 25, 50, 60, 100]


def test_language_identification_handles_edge_cases(spark):
    langs = ["en", "de"] * 30
    rows = (
        [(n, prose(n, lang=lang)) for n, lang in enumerate(langs)]
        + EDGE_CASE_DOCS
        + [(70, "1 + 2²")]
    )
    docs_df = documents(spark, rows, "lang_pred lang_score values label")
    model = language.fit_language_model(
        docs_df, labels(spark, enumerate([*langs[:40], None]), "string")
    )
    actual = language.identify_languages(docs_df, model).collect()
    predictions = {row.doc_id: row.lang_pred for row in actual}
    assert len(actual) == len(rows) and [predictions[n] for n in range(60)] == langs
    assert {n for n, prediction in predictions.items() if prediction == "und"} == {
        70,
        9001,
        9002,
        9003,
    }
    assert predictions[9004] == "en"
    assert all(row.lang_score == 0 for row in actual if row.lang_pred == "und")


def test_kernel_counts_shared_ngrams_regardless_of_batching():
    def extract_ngrams(text):
        words = [f" {word} " for word in text.split()]
        return {
            word[i : i + n]
            for word in words
            for n in range(1, 5)
            for i in range(len(word))
        }

    texts = ["the other thing", "über die berge", "another bother"]
    presence = language.compute_ngram_presence(CodePointBatch(pa.array(texts))).astype(
        int
    )
    expected = [
        [len(extract_ngrams(left) & extract_ngrams(right)) for right in texts]
        for left in texts
    ]
    # Allow for hash collisions between distinct n-grams.
    assert np.abs(presence @ presence.T - expected).max() <= 1
    for text, row in zip(texts, presence):
        assert (
            language.compute_ngram_presence(CodePointBatch(pa.array([text]))) == row
        ).all()


def test_empty_labels_yield_no_rejections_and_undetermined_language(spark):
    docs_df = documents(spark, EDGE_CASE_DOCS)
    empty_labels_df = labels(spark, [])
    docs_df = toxicity.score_toxicity(
        docs_df, toxicity.fit_toxicity_model(docs_df, empty_labels_df)
    )
    ranker = quality.fit_ranker(
        docs_df, quality.preferences_from_labels(empty_labels_df)
    )
    docs_df = quality.rank_documents(docs_df, ranker)
    quantiles = quality.StrengthQuantiles(docs_df, empty_labels_df)
    docs_df = quality.flag_low_quality(
        docs_df, quantiles.quantile(quantiles.best_share())
    )
    model = language.fit_language_model(docs_df, labels(spark, [], "string"))
    for row in language.identify_languages(docs_df, model).collect():
        assert row.toxicity < 0.5 and not row.rejected and row.lang_pred == "und"
