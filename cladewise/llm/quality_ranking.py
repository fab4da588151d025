"""Rank document quality with a Bradley-Terry model and threshold it at a corpus quantile.

A text's strength is a weighted sum of its features. The probability that one text is preferred to
another is the logistic function of their strength difference, so the weights can be fitted by
logistic regression on the feature differences of preference pairs.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zip_with,
)

from cladewise.errors import require
from cladewise.functions.text import ColumnOrName
from cladewise.llm.examples import to_sorted_partition, count_labels
from cladewise.llm.text import (
    KINDS,
    to_code_points,
    classify_code_points,
    per_document_udf,
    to_utf8_bytes,
)
from cladewise.operators.skew import with_group_row_number
from cladewise.storage import Location, VersionedFolder, materialize

# Histogram bin width and clipping bound. Strengths are log-odds, so the bound is near certainty.
STRENGTH_STEP = 0.01
MAX_STRENGTH = 100.0
N_QUANTILES = 1000
WEIGHTS_FILE = "weights.json"
SHORT_WORD_BYTES = 3
SENTENCE_ENDS = (b".", b"!", b"?", b'"')


def _compute_features(content: bytes) -> np.ndarray:
    """Compute language-agnostic length features and character, word and line ratios.

    Each ratio's square root and square are included so a linear model can fit nonlinear effects.
    """
    code_points = to_code_points(content.decode(errors="replace"))
    words = content.lower().split()
    lines = [stripped for line in content.split(b"\n") if (stripped := line.strip())]
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    char_stats = [
        *np.bincount(classify_code_points(code_points), minlength=len(KINDS)),
        content.count(b"!"),
    ]
    word_stats = [
        len(words) - len(word_counts),
        max(word_counts.values(), default=1) - 1,
        max(len(words) - 2, 0) - len(set(zip(words, words[1:], words[2:]))),
        np.count_nonzero(word_lengths == 1),
        np.count_nonzero(word_lengths <= SHORT_WORD_BYTES),
    ]
    line_stats = [
        len(lines) - len(set(lines)),
        sum(line.endswith(SENTENCE_ENDS) for line in lines),
    ]
    ratios = np.concatenate(
        [
            np.divide(stats, max(len(items), 1))
            for stats, items in (
                (char_stats, code_points),
                (word_stats, words),
                (line_stats, lines),
            )
        ]
    )
    log_lengths = np.log1p(
        [len(words), len(lines), len(code_points) / max(len(words), 1)]
    )
    return np.concatenate(
        [log_lengths, [1 / (1 + len(words))], ratios, np.sqrt(ratios), ratios**2]
    )


def extract_features(text: ColumnOrName) -> Column:
    """Return the document-level features of a text as an array column."""
    return per_document_udf(_compute_features, "array<double>")(to_utf8_bytes(text))


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model. With no weights, every text has a strength of 0."""

    weights: tuple[float, ...] = ()

    def strength(self, text: ColumnOrName) -> Column:
        if not self.weights:
            return lit(0.0)
        weights = np.array(self.weights)
        return per_document_udf(
            lambda content: _compute_features(content) @ weights, "double"
        )(to_utf8_bytes(text))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the weights as a new version in ``folder``, so later batches need no refit."""
        with VersionedFolder(spark, folder).publish() as version:
            Location(spark, version / WEIGHTS_FILE).write_json(self.weights)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Ranker":
        """Load the latest ranker saved in ``folder``."""
        version = VersionedFolder(spark, folder).current()
        require(version is not None, f"{folder} holds no model")
        return cls(tuple(Location(spark, version / WEIGHTS_FILE).read_json()))


def preferences_from_labels(
    examples: DataFrame, pairs_per_example: int = 4
) -> DataFrame:
    """Build ``better``/``worse`` feature pairs by sampling opposite-label examples for each row."""
    label_counts = count_labels(examples)
    features_df = materialize(
        examples.select("label", extract_features("text").alias("features"))
    )
    numbered_df = with_group_row_number(features_df, ["label"], ["features"], "number")
    n_opposite = when(col("label") == 1, max(label_counts[0], 1)).otherwise(
        max(label_counts[1], 1)
    )
    sampled_df = numbered_df.withColumn(
        "draw", explode(lit(list(range(pairs_per_example))))
    ).select(
        col("features").alias("own"),
        (1 - col("label")).alias("label"),
        (pmod(xxhash64("number", "draw"), n_opposite) + 1).alias("number"),
    )
    return sampled_df.join(numbered_df, ["label", "number"]).selectExpr(
        "if(label = 1, features, own) AS better",
        "if(label = 1, own, features) AS worse",
    )


def fit_ranker(preferences: DataFrame, reg_param: float = 0.002) -> Ranker:
    """Fit a ranker to a bounded table of ``better`` and ``worse`` :func:`extract_features` arrays.

    Each pair is used in both orders. Pairs with identical features carry no signal and are dropped.
    """

    def make_example(label: int, left_col: str, right_col: str) -> Column:
        difference = zip_with(left_col, right_col, lambda x, y: x - y)
        return struct(lit(label).alias("label"), difference.alias("features"))

    symmetric_examples = array(
        make_example(1, "better", "worse"), make_example(0, "worse", "better")
    )
    train_df = to_sorted_partition(
        preferences.filter("better != worse").select(inline(symmetric_examples))
    )
    if train_df.isEmpty():
        return Ranker()
    regression = LogisticRegression(fitIntercept=False, regParam=reg_param, maxIter=50)
    model = regression.fit(train_df.withColumn("features", array_to_vector("features")))
    return Ranker(tuple(model.coefficients.toArray().tolist()))


def rank_documents(
    docs: DataFrame,
    ranker: Ranker,
    cutoff: float | DataFrame,
    passing_score: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``strength`` and a 0-1 ``score`` that increases with strength.

    Documents at or above a strength quantile score at least ``passing_score``. ``cutoff`` is either
    that quantile (e.g. 0.2 fails the bottom 20%) or a bounded table of labelled texts, in which
    case the quantile with the fewest misclassifications is used. Ties at the quantile all pass.
    Null and empty texts are ranked normally, using the features of a text with no words.
    """
    require(0 < passing_score < 1, "passing_score must lie between 0 and 1")
    ranked_df = materialize(
        docs.select("doc_id", ranker.strength("text").alias("strength"))
    )
    if isinstance(cutoff, DataFrame):
        thresholds = _compute_quantiles(ranked_df, np.arange(N_QUANTILES) / N_QUANTILES)
        threshold = _select_best_threshold(
            thresholds, cutoff.select(ranker.strength("text"), "label").collect()
        )
    else:
        require(0 <= cutoff < 1, "the quantile must be at least 0 and below 1")
        threshold = _compute_quantiles(ranked_df, np.array([cutoff]))[0]
    # Compress large margins with asinh; otherwise the highest scores would all round to 1 and tie.
    odds_against = exp(asinh(float(threshold) - col("strength"))) * (1 - passing_score)
    return ranked_df.withColumn("score", passing_score / (passing_score + odds_against))


def _compute_quantiles(ranked_df: DataFrame, probabilities: np.ndarray) -> np.ndarray:
    """Compute strength quantiles from a bounded-size histogram, rounded down to a bin edge."""
    clipped_strength = greatest(
        least("strength", lit(MAX_STRENGTH)), lit(-MAX_STRENGTH)
    )
    bin_index = floor(clipped_strength / STRENGTH_STEP).alias("step")
    histogram = sorted(ranked_df.groupBy(bin_index).count().collect())
    bins, counts = np.array(histogram or [(0, 1)]).T
    return (
        bins[np.searchsorted(counts.cumsum(), probabilities * counts.sum(), "right")]
        * STRENGTH_STEP
    )


def _select_best_threshold(
    thresholds: np.ndarray, examples: list[tuple[float, int]]
) -> float:
    """Return the threshold with the fewest misclassifications, taking the middle one on ties."""
    negatives, positives = (
        np.sort([strength for strength, label in examples if label == n])
        for n in (0, 1)
    )
    n_errors = (
        np.searchsorted(positives, thresholds)
        + len(negatives)
        - np.searchsorted(negatives, thresholds)
    )
    best = thresholds[n_errors == n_errors.min()]
    return best[len(best) // 2]
