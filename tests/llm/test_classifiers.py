import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from cladewise.errors import InputError
from cladewise.llm import queries
from cladewise.llm.examples import sample_labelled_texts
from cladewise.llm.quality_ranking import (
    Ranker,
    extract_features,
    fit_ranker,
    preferences_from_labels,
    rank_documents,
)
from cladewise.llm.toxicity import ToxicityModel, fit_toxicity
from cladewise.llm.toxicity_features import Lexicon, compute_features
from tests.comparison import get_executed_plan, rows_of
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_text,
    write_tables,
)

LABEL_SCHEMA = "doc_id long, mark int"


@pytest.mark.parametrize(
    "query, label, threshold, least_recall",
    [
        (queries.toxicity_scores, "toxic", 0.5, 0.7),
        (queries.quality_scores, "quality", 0.3, 0.9),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, corpus, tmp_path, query, label, threshold, least_recall
):
    scores = query(spark, corpus).toPandas().set_index("doc_id").sort_index()
    assert scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= threshold)).all()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.index
    ]

    labels = (
        pq.read_table(f"{corpus}/labels.parquet").to_pandas().join(scores, "doc_id")
    )
    test_set = labels[labels.held_out]
    recalls = (test_set.predicted == test_set[label]).groupby(test_set[label]).mean()
    assert recalls.min() >= least_recall and recalls.max() >= 0.95

    labels.loc[labels.held_out, label] = 1 - test_set[label]
    labels[["doc_id", label]].to_parquet(tmp_path / "labels.parquet")
    texts = pq.read_table(f"{corpus}/documents.parquet", columns=["doc_id", "text"])
    rescored = (
        query(spark, write_tables(tmp_path, documents=texts))
        .orderBy("doc_id")
        .toPandas()
    )
    assert list(rescored.score) == pytest.approx(list(scores.score), abs=1e-12)


def test_sampling_respects_max_examples_and_skips_null_ids_and_labels(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "d"), (4, "e")]
    )
    labels = spark.createDataFrame(
        [(1, 0), (1, 1), (2, 0), (3, None), (None, 1)], LABEL_SCHEMA
    )
    assert rows_of(sample_labelled_texts(docs, labels, "mark")) == [(b"", 0), (b"a", 1)]
    assert sample_labelled_texts(docs, labels, "mark", max_examples=1).count() == 1


def test_toxicity_features_detect_obfuscated_words():
    # "zorg" is a synthetic insult.
    features = compute_features(
        b"YOU are an 1d10t, a stuuupid *zorg*! Zorgling", Lexicon({"zorg"}, {"zorgl"})
    )
    assert (features.insults, features.learned, features.disguised) == (0, 1 / 8, 2 / 8)
    assert (features.hits, features.hits_and_stems, features.mixed_words) == (
        3 / 8,
        4 / 8,
        1 / 8,
    )
    assert (features.aimed_hits, features.nearness) == (1 / 8, 1 / 3)
    assert (
        features.capitals == 4 / 31
        and features.stretched == features.exclamations == 1 / 45
    )
    assert not any(compute_features(b"", Lexicon()))


def test_toxicity_model_learns_new_insults_and_scores_edge_cases(spark, tmp_path):
    # Synthetic insults in a synthetic language.
    insults = ["grumzak", "vorplet", "snurgle"]

    def make_text(n: int) -> str:
        return random_text(n, 60 + n % 50) + f" {insults[n % 3]} {insults[n % 2]}" * (
            n % 4 == 0
        )

    labels = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(300)], LABEL_SCHEMA
    )
    docs = make_documents_df(
        spark, [(n, make_text(n)) for n in range(340)] + edge_case_rows()
    )
    model = fit_toxicity(sample_labelled_texts(docs, labels, "mark"), n_trees=5)
    assert model.lexicon.words >= set(insults)
    scored_df = model.score(docs.where("doc_id IS NULL OR doc_id >= 300"))
    assert "Exchange" not in get_executed_plan(scored_df)
    scores = rows_of(scored_df)
    assert len(scores) == 40 + len(edge_case_rows())
    assert [doc_id for doc_id, score in scores if score >= 0.5] == list(
        range(300, 340, 4)
    )
    assert model.score(make_documents_df(spark, [])).isEmpty()

    model.save(spark, str(tmp_path))
    loaded_model = ToxicityModel.load(spark, str(tmp_path))
    assert (
        rows_of(loaded_model.score(docs.where("doc_id IS NULL OR doc_id >= 300")))
        == scores
    )


@pytest.mark.parametrize(
    "older, newer",
    [(ToxicityModel(0.5), ToxicityModel(0.25)), (Ranker(), Ranker((1 / 3, -2.0)))],
)
def test_loads_latest_saved_model(spark, tmp_path, older, newer):
    with pytest.raises(InputError, match="holds no model"):
        type(newer).load(spark, str(tmp_path))
    for model in (older, newer):
        model.save(spark, str(tmp_path))
        assert type(model).load(spark, str(tmp_path)) == model


@pytest.mark.parametrize("marks, base_rate", [([], 0.0), ([(906, 1), (907, 1)], 1.0)])
def test_scores_are_constant_when_a_class_is_missing(spark, marks, base_rate):
    docs = make_documents_df(spark, edge_case_rows())
    examples = sample_labelled_texts(
        docs, spark.createDataFrame(marks, LABEL_SCHEMA), "mark"
    )
    assert set(rows_of(fit_toxicity(examples).score(docs), "score")) == {(base_rate,)}
    ranker = fit_ranker(preferences_from_labels(examples))
    assert set(rows_of(rank_documents(docs, ranker, examples), "score")) == {(0.5,)}


def test_ranker_orders_unseen_texts_and_applies_quantile_cutoff(spark):
    # Synthetic texts with increasing amounts of noise.
    def make_text(seed: int, noise_level: int) -> str:
        return random_text(seed, 200) + " ###" * (15 * noise_level)

    pairs = [(make_text(n, n % 9), make_text(-n, n % 9 + 1)) for n in range(1, 200)] + [
        (None, None)
    ]
    preferences = spark.createDataFrame(pairs, "a string, b string").select(
        extract_features("a").alias("better"), extract_features("b").alias("worse")
    )
    ranker = fit_ranker(preferences)
    ranked_df = rank_documents(
        make_documents_df(spark, [(n, make_text(500, n)) for n in range(10)]),
        ranker,
        0.3,
    )
    assert [row.doc_id for row in ranked_df.orderBy(desc("score")).collect()] == list(
        range(10)
    )
    assert rows_of(ranked_df.where("score < 0.5"), "doc_id") == [(7,), (8,), (9,)]

    edge_case_scores = rows_of(
        rank_documents(make_documents_df(spark, edge_case_rows()), ranker, 0.5), "score"
    )
    assert len(edge_case_scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for (score,) in edge_case_scores
    )
    assert rank_documents(make_documents_df(spark, []), ranker, 0.5).isEmpty()


def test_ranker_weights_minimise_pairwise_logistic_loss(spark):
    rng, l2_penalty = np.random.default_rng(0), 0.002
    diffs = rng.normal(size=(400, 3))
    diffs *= np.sign(diffs @ [2, -1, 0] + rng.logistic(size=400))[:, None]
    preferences = spark.createDataFrame([(diff, [0.0] * 3) for diff in diffs.tolist()])
    weights = np.zeros(3)
    variances = np.vstack([diffs, -diffs]).var(axis=0, ddof=1)
    for _ in range(3000):
        weights += (
            diffs.T @ (1 / (1 + np.exp(diffs @ weights))) / 400
            - l2_penalty * variances * weights
        )
    ranker = fit_ranker(preferences.toDF("better", "worse"), l2_penalty)
    assert ranker.weights == pytest.approx(weights, abs=1e-3)


def test_scores_do_not_saturate_for_large_logits(spark):
    docs = make_documents_df(spark, [(n, random_text(n, 50 * n)) for n in range(1, 5)])
    n_features = len(docs.select(extract_features("text")).first()[0])
    length_ranker = Ranker((1000.0, *[0.0] * (n_features - 1)))
    scores = [
        score
        for _, score in rows_of(
            rank_documents(docs, length_ranker, 0), "doc_id", "score"
        )
    ]
    assert scores == sorted(set(scores))


def test_toxicity_scores_match_positive_rates_in_calibration_set(spark):
    # A synthetic insult; only some of the texts that contain it are labelled toxic.
    rows = [
        (random_text(n, 40) + " grumzak" * (n % 4), int(n % 4 > n // 4 % 5))
        for n in range(600)
    ]
    examples = spark.createDataFrame(
        [(text.encode(), label) for text, label in rows], ["text", "label"]
    )
    calibration_df = examples.where("pmod(xxhash64(text), 4) = 0").toDF(
        "text", "doc_id"
    )
    scored_df = fit_toxicity(examples, n_trees=3).score(calibration_df)
    score_bins = scored_df.groupBy("score").agg(F.sum("doc_id"), count("*")).collect()
    # Calibration adds one extra example at each end of the score range.
    assert (
        sum(abs(score * n - n_toxic) for score, n_toxic, n in score_bins)
        <= 2
        <= len(score_bins)
    )
