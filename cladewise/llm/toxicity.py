"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration."""

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    inline,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from cladewise.errors import require
from cladewise.llm.examples import to_sorted_partition, count_labels
from cladewise.llm.text import per_document_udf, to_utf8_bytes
from cladewise.llm.toxicity_features import Lexicon, compute_features, term_counts
from cladewise.storage import VersionedFolder

N_FOLDS = 4
# Thresholds for adding a term to the lexicon: its count in toxic texts, and the ratio of its toxic
# rate to its clean rate. A single text can contribute at most half of the minimum count.
MIN_TOXIC_USES = 4
MIN_RATE_RATIO = 25


@dataclass(frozen=True)
class ToxicityModel:
    """Model fitted by :func:`fit_toxicity`. Without trees, every text scores ``base_rate``."""

    base_rate: float
    lexicon: Lexicon = Lexicon()
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the whole text is toxic.

        The score depends only on the text and needs no shuffle. Null or empty text is scored as
        having no lexicon matches. The calibration curve is flat wherever its examples share a
        label, so ties are common, and tied texts always fall on the same side of a threshold.
        """
        if self.trees is None:
            return docs.select("doc_id", lit(self.base_rate).alias("score"))
        features_df = docs.select("doc_id", _extract_features([self.lexicon], lit(0)))
        return self.calibration.transform(
            _predict_probabilities(self.trees, features_df)
        ).select("doc_id", "score")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as a new version in ``folder``, to score later batches without a refit."""
        metadata = {
            "base_rate": self.base_rate,
            "words": sorted(self.lexicon.words),
            "stems": sorted(self.lexicon.stems),
            "has_trees": self.trees is not None,
        }
        with VersionedFolder(spark, folder).publish(**metadata) as version:
            if self.trees is not None:
                self.trees.save(version / "trees")
                self.calibration.save(version / "calibration")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        """Load the latest committed model version from ``folder``."""
        model_store = VersionedFolder(spark, folder)
        version = model_store.current()
        require(version is not None, f"{folder} holds no model")
        metadata = model_store.facts(version)
        lexicon = Lexicon(frozenset(metadata["words"]), frozenset(metadata["stems"]))
        if not metadata["has_trees"]:
            return cls(metadata["base_rate"], lexicon)
        trees = GBTClassificationModel.load(version / "trees")
        calibration = IsotonicRegressionModel.load(version / "calibration")
        return cls(metadata["base_rate"], lexicon, trees, calibration)


def fit_toxicity(
    examples: DataFrame, n_trees: int = 20, max_depth: int = 3
) -> ToxicityModel:
    """Fit a model on a bounded sample from :func:`cladewise.llm.examples.sample_labelled_texts`.

    The examples are split into folds. Each fold is featurized with an out-of-fold lexicon, so the
    trees learn how well a lexicon generalizes to unseen texts. Fold 0 is held out from tree
    training and used for calibration. No trees are fitted unless the training folds contain both
    labels.
    """
    n_clean, n_toxic = count_labels(examples)
    base_rate = n_toxic / max(n_clean + n_toxic, 1)
    examples = examples.withColumn("fold", pmod(xxhash64("text"), lit(N_FOLDS)))
    if not all(count_labels(examples.filter("fold > 0"))):
        return ToxicityModel(base_rate)

    *fold_lexicons, lexicon = _learn_lexicons(examples, n_toxic / n_clean)
    features_df = examples.select(
        "fold", "label", _extract_features(fold_lexicons, col("fold"))
    )
    features_df = to_sorted_partition(features_df)
    classifier = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        maxBins=128,
        minInstancesPerNode=3,
        seed=0,
    )
    train_df = features_df.filter("fold > 0").withColumn(
        "features", array_to_vector("features")
    )
    trees = classifier.fit(train_df)

    # Anchor points at 0 and 1 preserve the full score range when the calibration fold is small.
    anchors = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id)", "double(id)"
    )
    predictions = (
        _predict_probabilities(trees, features_df.filter("fold = 0"))
        .select("label", "vote")
        .union(anchors)
    )
    calibration = IsotonicRegression(featuresCol="vote", predictionCol="score").fit(
        predictions
    )
    return ToxicityModel(base_rate, lexicon, trees, calibration)


def _extract_features(lexicons: list[Lexicon], lexicon_index: Column) -> Column:
    features_udf = per_document_udf(
        lambda text, i: list(compute_features(text, lexicons[i])), "array<double>"
    )
    return features_udf(to_utf8_bytes("text"), lexicon_index).alias("features")


def _predict_probabilities(
    trees: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    predictions = trees.transform(
        features_df.withColumn("features", array_to_vector("features"))
    )
    return predictions.withColumn("vote", vector_to_array("probability")[1])


def _learn_lexicons(examples: DataFrame, toxic_to_clean_ratio: float) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon learned from all examples.

    Every qualifying term is collected; the cap on the examples also bounds the lexicon size.
    """
    is_toxic = col("label") == 1

    def is_toxic_term(held_out_fold: int) -> Column:
        term_count = when(col("fold") != held_out_fold, col("uses")).otherwise(0)
        toxic_count, clean_count = (
            when(is_toxic == label, term_count).otherwise(0) for label in (True, False)
        )
        has_min_support = (
            F.sum(least(toxic_count, lit(MIN_TOXIC_USES // 2))) >= MIN_TOXIC_USES
        )
        toxic_rate, clean_rate = (
            F.sum(count / col("n_words")) for count in (toxic_count, clean_count)
        )
        return has_min_support & (
            toxic_rate >= MIN_RATE_RATIO * toxic_to_clean_ratio * clean_rate
        )

    term_counts_udf = per_document_udf(
        term_counts,
        "array<struct<term: string, is_stem: boolean, uses: int, n_words: int>>",
    )
    term_rows = (
        examples.select("fold", "label", inline(term_counts_udf("text")))
        .groupBy("term", "is_stem")
        .agg(array(*map(is_toxic_term, range(N_FOLDS + 1))).alias("marks"))
        .filter(array_contains("marks", True))
        .collect()
    )
    return [
        Lexicon(
            words=frozenset(
                row.term for row in term_rows if row.marks[fold] and not row.is_stem
            ),
            stems=frozenset(
                row.term for row in term_rows if row.marks[fold] and row.is_stem
            ),
        )
        for fold in range(N_FOLDS + 1)
    ]
