"""Models that predict read properties from sequence alone. Training excludes held-out labels."""

import operator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    exp,
    explode_outer,
    greatest,
    least,
    length,
    lit,
    ln,
    substring,
    tanh,
)

from cladewise.functions import kernels
from cladewise.functions.lineages import ancestor_at_rank
from cladewise.functions.sequences import kmer_codes
from cladewise.storage import materialize_with_metrics

COMPOSITION_KMER_LENGTH = 4
DAMAGED_END_BASES = 4
TYPICAL_LENGTH = 50


def phylum_labels(labels: DataFrame, tree: DataFrame) -> DataFrame:
    """Return ``record_id``, ``held_out`` and the true ``phylum`` for each read that has one."""
    phyla = tree.select("taxid", ancestor_at_rank(lit("phylum")).alias("phylum"))
    return (
        labels.join(phyla, "taxid").select("record_id", "held_out", "phylum").dropna()
    )


def _build_training_set(
    reads: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    training_labels = labels.filter(~col("held_out") & col(label_col).isNotNull())
    return reads.join(training_labels, "record_id").select("seq", label_col)


def fit_phylum_model(reads: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a naive Bayes composition model: the ``count`` of each tetranucleotide per phylum."""
    kmers = explode_outer(kmer_codes("seq", COMPOSITION_KMER_LENGTH)).alias("word")
    training_set = _build_training_set(reads, labels, "phylum")
    return training_set.select("phylum", kmers).groupBy("phylum", "word").count()


def predict_phylum(reads: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each read's maximum-likelihood ``phylum_taxid``, or null if the model is empty.

    The prior over phyla is uniform, regardless of class imbalance in the labels. The model has at
    most 137 rows per phylum, so it is collected and shipped in the UDF closure.
    """
    counts = model.toArrow()
    phyla = np.unique(counts["phylum"])
    counts = counts.drop_null()
    smoothed_counts = np.ones((4**COMPOSITION_KMER_LENGTH, len(phyla)))
    smoothed_counts[counts["word"], np.searchsorted(phyla, counts["phylum"])] += counts[
        "count"
    ]
    log_probs = np.log(smoothed_counts / smoothed_counts.sum(axis=0)).T

    def predict_slice(sequences: pa.Array) -> pa.Array:
        kmers = kernels.canonical_kmers(sequences, COMPOSITION_KMER_LENGTH)
        read_indices = kmers.value_parent_indices().to_numpy()
        codes = kmers.values.to_numpy()
        scores = [
            np.bincount(read_indices, weights.take(codes), len(kmers))
            for weights in log_probs
        ]
        return pa.array(phyla[np.argmax(scores, axis=0)])

    @arrow_udf("long")
    def predict_phylum_udf(sequences: pa.Array) -> pa.Array:
        return kernels.apply_in_slices(predict_slice, sequences)

    prediction = predict_phylum_udf("seq") if len(phyla) else lit(None).cast("long")
    return reads.select("record_id", "sample_id", prediction.alias("phylum_taxid"))


def evaluate_phylum_predictions(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute per-phylum accuracy on the held-out reads."""
    is_correct = col("phylum_taxid").eqNullSafe(col("phylum")).cast("int")
    return (
        predictions.join(labels.filter("held_out"), "record_id")
        .groupBy("phylum")
        .agg(count("*").alias("n_reads"), avg(is_correct).alias("accuracy"))
    )


def _damage_features() -> list[Column]:
    """Build features for ancient DNA damage: short length, 5' C-to-T and 3' G-to-A substitutions."""
    log_length_ratio = ln((length("seq") + 1) / TYPICAL_LENGTH)
    end_features = [
        (substring(col("seq").cast("binary"), sign * position, 1) == base).cast(
            "double"
        )
        for position in range(1, DAMAGED_END_BASES + 1)
        for sign, bases in ((1, (b"C", b"T")), (-1, (b"G", b"A")))
        for base in bases
    ]
    return [
        least(log_length_ratio, lit(0)),
        greatest(log_length_ratio, lit(0)),
        tanh(3 * log_length_ratio),
        *end_features,
    ]


def fit_age_model(
    reads: DataFrame, labels: DataFrame
) -> LogisticRegressionModel | None:
    """Fit a logistic regression of ``ancient`` on read length and terminal bases.

    Return None if there are no training reads.
    """
    training_set = _build_training_set(reads, labels, "ancient").select(
        col("ancient").cast("double").alias("label"),
        array_to_vector(array(*_damage_features())).alias("features"),
    )
    examples, metrics = materialize_with_metrics(training_set, n=count("*"))
    estimator = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=30, tol=1e-4
    )
    return estimator.fit(examples) if metrics["n"] else None


def predict_age(reads: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Predict ``p_ancient``, the probability that each read is ancient DNA; null without a model.

    The model is evaluated as a column expression to avoid building a feature vector per read.
    """
    probability = lit(None).cast("double")
    if model:
        terms = map(
            operator.mul, _damage_features(), model.coefficients.toArray().tolist()
        )
        probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return reads.select("record_id", "sample_id", probability.alias("p_ancient"))


def evaluate_age_predictions(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and mean squared error on the held-out reads."""
    test_labels = labels.filter("held_out").select(
        "record_id", col("ancient").cast("double")
    )
    scored, metrics = materialize_with_metrics(
        predictions.join(test_labels, "record_id").dropna(), n=count("*")
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="p_ancient", labelCol="ancient"
    )
    auc = evaluator.evaluate(scored) if metrics["n"] else None
    return scored.agg(
        count("*").alias("n_reads"),
        lit(auc).cast("double").alias("area_under_roc"),
        avg((col("p_ancient") - col("ancient")) ** 2).alias("mean_squared_error"),
    )
