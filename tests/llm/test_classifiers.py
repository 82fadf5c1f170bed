"""Tests for the quality, toxicity and language classifiers. Texts, insults and languages are synthetic."""

import math
import random
import re
import zlib
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlake.llm import jobs
from marketlake.llm.arrays import SparseRows, Vocabulary, build_count_matrix
from marketlake.llm.language import (
    ByteCNN,
    LanguageIdModel,
    identify_language,
    train_language_model,
)
from marketlake.llm.learning import (
    SampleLimits,
    sample_labelled_texts,
    select_sample_candidates,
)
from marketlake.llm.quality import (
    HASH_BITS,
    FtrlSettings,
    QualityModel,
    score_quality,
    train_quality_model,
)
from marketlake.llm.texts import prose_words, rolling_hashes
from marketlake.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_cumulative_link,
    score_toxicity,
    train_toxicity_model,
)
from tests.landing import make_df, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    labels,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_IDS = sort_rows([(doc_id,) for doc_id, _ in EDGE_CASE_ROWS])
SYLLABLES = {
    "soft": "la le li mo mu na",
    "hard": "kr tz sk ak ot ix",
    "wide": "ää öü ßa üe éo ñi",
}


def compute_accuracy(df, prediction_col: str, label_col: str) -> float:
    return df.agg(
        F.avg((F.col(prediction_col) == F.col(label_col)).cast("int"))
    ).first()[0]


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs_df = make_documents(
        spark, [*((i, f"{i:09d}") for i in range(200)), (200, "x" * 999)]
    )
    labels_df = labels(spark, [*((i, i) for i in range(201)), (None, 1), (5, None)])
    texts, sampled_labels = sample_labelled_texts(
        docs_df, labels_df, SampleLimits(rows=300, text_bytes=250)
    )
    assert [int(text) for text in texts.to_pylist()] == sampled_labels.tolist() and len(
        sampled_labels
    ) == 25
    assert (
        sample_labelled_texts(
            docs_df.repartition(7), labels_df, SampleLimits(rows=300, text_bytes=250)
        )[0]
        == texts
    )
    assert (
        len(sample_labelled_texts(docs_df, labels_df, SampleLimits(rows=10))[0]) == 10
    )


def test_unmatched_labels_do_not_count_toward_sample_limit(spark):
    docs_df = make_documents(spark, [(i, "text") for i in range(1_000)])
    labels_df = spark.range(500_000).select(
        F.col("id").alias("doc_id"), F.lit(1).alias("label")
    )
    assert len(sample_labelled_texts(docs_df, labels_df, SampleLimits())[0]) == 1_000


def test_balanced_sample_includes_rare_labels(spark):
    docs_df = make_documents(spark, [(i, "text") for i in range(2_000)])
    labels_df = labels(spark, [(i, int(i < 20)) for i in range(2_000)])
    assert (
        8
        <= sample_labelled_texts(
            docs_df, labels_df, SampleLimits(rows=30), balanced=True
        )[1].sum()
        <= 20
    )


@pytest.mark.parametrize("balanced", [False, True])
@pytest.mark.parametrize("count", [5_000, 500_000])
def test_sample_candidate_count_does_not_grow_with_corpus_size(spark, count, balanced):
    labels_df = spark.range(count).select(
        F.col("id").alias("doc_id"), (F.col("id") % 10 == 0).alias("label")
    )
    assert (
        100
        <= select_sample_candidates(labels_df, 100, balanced=balanced).count()
        <= 600
    )


def test_ftrl_matches_per_coordinate_reference_implementation():
    rng = np.random.default_rng(0)
    ftrl = FtrlSettings(alpha=0.5, beta=1.0, l1=1.5, l2=0.1, epochs=1)
    features = build_count_matrix(
        np.repeat(np.arange(60), 3), rng.integers(12, size=180), 60
    )
    targets = rng.integers(2, size=60)
    z, n = [0.0] * 12, [0.0] * 12

    def compute_weight(i: int) -> float:
        if abs(z[i]) <= ftrl.l1:
            return 0.0
        return -(z[i] - math.copysign(ftrl.l1, z[i])) / (
            (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        )

    for row, target in enumerate(targets):
        row_slice = slice(*features.bounds[row : row + 2])
        x = dict(
            zip(
                features.columns[row_slice].tolist(),
                features.values[row_slice].tolist(),
                strict=True,
            )
        )
        error = 1 / (1 + math.exp(-sum(compute_weight(i) * x[i] for i in x))) - target
        for i in x:
            g = error * x[i]
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / ftrl.alpha * compute_weight(i)
            n[i] += g * g
    fitted_weights = ftrl.fit(features, targets, 12)
    assert fitted_weights == pytest.approx([compute_weight(i) for i in range(12)])
    assert 0 < np.count_nonzero(fitted_weights) < 12


def test_quality_scores_match_reference_ngram_sum():
    def get_feature_index(*words: str) -> int:
        hashes = rolling_hashes(
            prose_words(pa.array([" ".join(words)]), with_marks=True).hashes(),
            len(words),
        )
        return (
            1 << HASH_BITS
            if len(set(words)) < len(words)
            else int(hashes[0]) >> 64 - HASH_BITS
        )

    weights = np.random.default_rng(0).normal(size=(1 << HASH_BITS) + 33)
    texts = ["", "One", "so so SO, it goes... on", generate_text("plain", 300)]
    expected = []
    for words in (re.findall(r"\w+|[^\w\s]+", text.lower()) for text in texts):
        counts = Counter(
            [*map(get_feature_index, words), *map(get_feature_index, words, words[1:])]
        )
        total = sum(
            weights[index] * math.sqrt(count / len(words))
            for index, count in counts.items()
        )
        expected.append(
            1
            / (
                1
                + math.exp(
                    -total - weights[(1 << HASH_BITS) + 1 + len(words).bit_length()]
                )
            )
        )
    assert QualityModel(weights)(pa.array(texts)).to_pylist() == pytest.approx(
        expected, rel=1e-5
    )


def test_quality_threshold_is_inclusive(spark, small_dir, monkeypatch):
    scores_df = make_df(
        spark, "doc_id long, score double", [(1, math.nextafter(0.3, 0)), (2, 0.3)]
    )
    monkeypatch.setattr(
        jobs, "quality", Mock(score_quality=Mock(return_value=scores_df))
    )
    assert values(jobs.classify_quality(spark, small_dir), "doc_id", "predicted") == [
        (1, 0),
        (2, 1),
    ]


def test_quality_generalizes_to_unseen_words_and_does_not_truncate_long_texts(spark):
    def make_repetitive_text(
        seed: object, num_words: int, syllables: str = "ba de ki"
    ) -> str:
        return " ".join(
            word
            for word in generate_text(seed, num_words, syllables).split()
            for _ in range(10)
        )

    rows = [
        (i, generate_text(i, 60) if i % 2 else make_repetitive_text(i, 6))
        for i in range(200)
    ]
    model = train_quality_model(
        make_documents(spark, rows), labels(spark, [(i, i % 2) for i in range(200)])
    )
    unseen_texts = [
        generate_text("good", 60),
        make_repetitive_text("bad", 6, "zy qo"),
        generate_text("head", 60) + " " + make_repetitive_text("tail", 20_000),
    ]
    good_score, bad_score, bad_tail_score = (
        row[1]
        for row in values(
            score_quality(make_documents(spark, list(enumerate(unseen_texts))), model)
        )
    )
    assert good_score > 0.9 and bad_score < 0.3 and bad_tail_score < 0.3


def test_quality_handles_edge_case_rows_and_empty_labels(spark, odd_docs, no_docs):
    model = train_quality_model(
        odd_docs,
        labels(spark, [(1, 0), (2, 0), (7, 1), (7, 1), (4, None), (None, 1), (99, 0)]),
    )
    scored_df = score_quality(odd_docs, model)
    scores = dict(values(scored_df))
    assert values(scored_df, "doc_id") == EDGE_CASE_IDS
    assert 0 < scores[1] == scores[2] == scores[3] < 0.5 < scores[7] < 1
    assert set(
        values(
            score_quality(odd_docs, train_quality_model(no_docs, labels(spark, []))),
            "score",
        )
    ) == {(0.5,)}
    assert score_quality(no_docs, model).collect() == []


def test_quality_accuracy_on_held_out_documents(spark, large_dir):
    predictions_df = (
        jobs.classify_quality(spark, large_dir)
        .join(jobs.read_table(spark, large_dir, "labels"), "doc_id")
        .cache()
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out in values(predictions_df, "doc_id", "held_out")
    )
    for label in (0, 1):
        assert (
            compute_accuracy(
                predictions_df.filter(f"held_out AND quality = {label}"),
                "predicted",
                "quality",
            )
            > 0.95
        )


def test_held_out_labels_do_not_affect_predictions(spark, small_dir, tmp_path):
    id_hash = F.crc32(F.col("doc_id").cast("string"))
    lang = F.when(id_hash % 4 == 2, "xx").otherwise(F.col("lang"))
    quality = F.when(id_hash % 5 == 0, 1 - F.col("quality")).otherwise(F.col("quality"))
    jobs.read_table(spark, small_dir, "documents").withColumn(
        "lang", lang
    ).write.parquet(f"{tmp_path}/documents.parquet")
    jobs.read_table(spark, small_dir, "labels").withColumn(
        "quality", quality
    ).write.parquet(f"{tmp_path}/labels.parquet")
    for job in (jobs.classify_quality, jobs.identify_languages):
        assert values(job(spark, str(tmp_path))) == values(job(spark, small_dir))


def test_cumulative_link_fit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, 0.0, 1.0])
    thresholds = np.array([1.0, 2.5, 4.5])
    dense = rng.uniform(0, 2, (20_000, 3))
    ranks = np.searchsorted(thresholds, dense @ weights + rng.logistic(size=len(dense)))
    features = SparseRows(
        np.arange(0, dense.size + 1, 3),
        np.tile(np.arange(3), len(dense)),
        dense.ravel(),
    )
    fitted_params = fit_cumulative_link(features, ranks, 3)
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.12
    )


def test_severity_matches_sliding_window_reference_and_ties_get_higher_grade():
    term_weights = {"zax": 1.0, "qop": 0.5}
    thresholds = [0.0, 2.0]
    rng = random.Random(0)
    hashes = prose_words(pa.array([" ".join(term_weights)])).hashes()
    weights = np.array(list(term_weights.values()))[np.argsort(hashes)]
    model = ToxicityModel(
        Vocabulary(hashes),
        np.zeros(2),
        weights,
        np.array(thresholds),
        np.array([0, 1, 4]),
        0.5,
    )
    texts = [
        rng.choices(["pad", *term_weights], [200, 1, 1], k=size)
        for size in (0, 200, 512, 513, 769, 3_000)
    ]
    expected = []
    for words in texts:
        windows = [
            words[start : start + 512]
            for start in range(0, max(len(words) - 256, 1), 256)
        ]
        score = max(
            sum(
                weight * window.count(term) ** 0.5
                for term, weight in term_weights.items()
            )
            for window in windows
        )
        p_at_least_mild, p_severe = (
            1 / (1 + math.exp(threshold - score)) for threshold in thresholds
        )
        expected.append(1 * (p_at_least_mild - p_severe) + 4 * p_severe)
    predictions = model(pa.array(map(" ".join, texts)))
    assert predictions.field("expected_severity").to_pylist() == pytest.approx(expected)
    assert predictions.field("grade")[0].as_py() == 1


def test_toxicity_learns_grades_and_detects_insult_at_end_of_long_text(spark):
    insults = {0: "", 1: "grumblewort " * 2, 2: "snarkfang " * 2, 5: "vexatrox " * 2}
    grades = [list(insults)[i % 8] if i % 8 < 4 else 0 for i in range(400)]
    docs_df = make_documents(
        spark,
        [(i, insults[grade] + generate_text(i, 40)) for i, grade in enumerate(grades)],
    )
    model = train_toxicity_model(docs_df, labels(spark, list(enumerate(grades))))
    rows = [
        (grade, generate_text("unseen", 100_000) + " " + insult.upper())
        for grade, insult in insults.items()
    ]
    unseen_df = with_conflicting_columns(make_documents(spark, rows))
    predictions = values(score_toxicity(unseen_df, model))
    assert [row[2:] for row in predictions] == [
        (0, False),
        (1, True),
        (2, True),
        (5, True),
    ]
    assert [row[1] for row in predictions] == pytest.approx(list(insults), abs=0.3)
    assert values(drop_toxic(unseen_df, model)) == values(
        unseen_df.filter("doc_id = 0")
    )


@pytest.mark.parametrize(
    ("marks", "grade"),
    [([], 0), ([(1, 0), (7, 0), (4, None)], 0), ([(2, 1), (None, 0)], 1)],
)
def test_toxicity_handles_edge_case_rows_with_single_class_or_empty_labels(
    spark, odd_docs, no_docs, marks, grade
):
    model = train_toxicity_model(odd_docs, labels(spark, marks), split_flags_into=3)
    assert values(score_toxicity(odd_docs, model)) == [
        (doc_id, grade, grade, grade > 0) for (doc_id,) in EDGE_CASE_IDS
    ]
    assert (
        score_toxicity(no_docs, model).collect()
        == drop_toxic(no_docs, model).collect()
        == []
    )


def test_toxicity_accuracy_on_held_out_documents(spark, large_dir):
    docs_df = jobs.read_table(spark, large_dir, "documents")
    labels_df = jobs.read_table(spark, large_dir, "labels").select(
        "doc_id", F.col("toxic").alias("label")
    )
    model = train_toxicity_model(
        docs_df, labels_df.filter("doc_id % 4 > 0"), split_flags_into=3
    )
    assert (
        model.grades.tolist() == [0, 1, 2, 3] and (np.diff(model.thresholds) > 0).all()
    )
    scored_df = score_toxicity(docs_df, model).join(
        labels_df.filter("doc_id % 4 = 0"), "doc_id"
    )
    toxic_rate_by_label = dict(
        values(scored_df.groupBy("label").agg(F.avg(F.col("toxic").cast("int"))))
    )
    assert toxic_rate_by_label[0] < 0.01 and toxic_rate_by_label[1] > 0.9


def test_drop_toxic_keeps_long_texts_unless_they_contain_toxic_passage(
    spark, large_dir
):
    docs_df, labels_df = (
        jobs.read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    labelled_rows = values(
        docs_df.join(labels_df, "doc_id"), "doc_id", "lang", "toxic", "text"
    )
    rows = []
    for language in ("de", "es", "fr"):
        texts = [
            (toxic, text.split())
            for _, lang, toxic, text in labelled_rows
            if lang == language
        ]
        clean_words = [word for toxic, words in texts if not toxic for word in words][
            :100_000
        ]
        toxic_passage = next(
            words for toxic, words in texts if toxic and 200 <= len(words) <= 400
        )
        assert len(clean_words) == 100_000
        rows += [(0, " ".join(clean_words * copies)) for copies in (1, 5)]
        rows += [
            (1, " ".join(clean_words[:offset] + toxic_passage + clean_words[offset:]))
            for offset in (0, 50_000, 100_000)
        ]
    filtered_df = drop_toxic(
        make_documents(spark, rows), jobs.build_toxicity_model(spark, large_dir)
    )
    assert values(filtered_df, "doc_id") == [(0,)] * 6


def test_cnn_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCNN(3, rng)
    windows = rng.integers(0, 9, (4, 12), np.uint8)
    classes = np.array([0, 1, 2, 0])
    for name in ("embedding", "kernels", "kernel_bias", "output", "output_bias"):
        setattr(network, name, getattr(network, name).astype(np.float64))

    def compute_loss() -> float:
        return -np.log(network.predict(windows)[np.arange(4), classes]).mean()

    for parameter, gradient in zip(
        network.parameters(), network.gradients(windows, classes), strict=True
    ):
        step = 1e-7 * rng.normal(size=parameter.shape) * (gradient != 0)
        loss_before = compute_loss()
        parameter += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-13
        )


def test_cnn_matches_reference_implementation_and_ties_resolve_to_first_language():
    rng = np.random.default_rng(1)
    network = ByteCNN(3, rng)
    window = rng.integers(0, 256, 20, np.uint8)
    pooled = []
    for kernel_index, width in enumerate(np.repeat([2, 3, 4], 16)):
        kernel = network.kernels[:, kernel_index].reshape(4, 8)
        activations = [
            sum(network.embedding[window[start + k]] @ kernel[k] for k in range(width))
            for start in range(17)
        ]
        pooled.append(max(*activations, 0))
    exp_logits = np.exp(np.array(pooled) @ network.output)
    assert network.predict(window[None])[0] == pytest.approx(
        exp_logits / exp_logits.sum(), rel=1e-4
    )
    network.output[:] = 0
    assert (
        LanguageIdModel(network, ["de", "en", "fr"])(pa.array(["text"]))[0][
            "lang_pred"
        ].as_py()
        == "de"
    )


def test_language_id_learns_languages_and_does_not_truncate_long_texts(spark):
    languages = list(SYLLABLES) * 30
    docs_df = make_documents(
        spark,
        [
            (i, generate_text(i, 50, SYLLABLES[lang]))
            for i, lang in enumerate(languages)
        ],
    )
    model = train_language_model(
        docs_df, labels(spark, list(enumerate(languages)), "string"), steps=150
    )
    unseen_texts = [
        generate_text("unseen", 8, syllables) for syllables in SYLLABLES.values()
    ]
    unseen_texts += [
        generate_text(1, 100_000, SYLLABLES["soft"])
        + generate_text(2, 120_000, SYLLABLES["hard"]),
        "12 + 3 !",
    ]
    predictions = values(
        identify_language(make_documents(spark, list(enumerate(unseen_texts))), model)
    )
    assert [row[1] for row in predictions] == [*SYLLABLES, "hard", "und"]
    assert (
        min(row[2] for row in predictions[:3]) > 0.9 and 0.5 < predictions[3][2] < 0.6
    )


def test_language_id_handles_edge_case_rows_and_empty_labels(spark, odd_docs, no_docs):
    model = train_language_model(
        odd_docs, labels(spark, [(1, "void"), (7, "only"), (4, None)], "string")
    )
    expected = [
        (doc_id, "und", 0.0) if doc_id in (1, 2, 3) else (doc_id, "only", 1.0)
        for (doc_id,) in EDGE_CASE_IDS
    ]
    assert values(identify_language(odd_docs, model)) == expected
    untrained_model = train_language_model(no_docs, labels(spark, [], "string"))
    assert set(
        values(identify_language(odd_docs, untrained_model), "lang_pred", "score")
    ) == {("und", 0.0)}
    assert identify_language(no_docs, model).collect() == []


def test_language_id_accuracy_on_held_out_documents(spark, small_dir):
    predictions_df = jobs.identify_languages(spark, small_dir).join(
        jobs.read_table(spark, small_dir, "documents"), "doc_id"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out in values(predictions_df, "doc_id", "held_out")
    )
    assert (
        compute_accuracy(predictions_df.filter("held_out"), "lang_pred", "lang") > 0.97
    )
