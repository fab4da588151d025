"""Language identification by rank-order profiles (Cavnar and Trenkle, SDAIR 1994).

A profile lists the most frequent n-grams of one to three characters, in descending frequency.
N-grams come from lower-cased words of letters and marks, padded with a space at both ends. A text
is assigned the language whose profile has the smallest out-of-place distance from its own.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline

from cladewise.errors import require
from cladewise.llm.documents import wrap_rows, unwrap_rows
from cladewise.llm.text import to_code_points, per_document_udf, to_utf8_bytes
from cladewise.operators.skew import top_n_per_group
from cladewise.storage import materialize

UNDETERMINED = "und"
LANGUAGE_NGRAMS = 1000
DOCUMENT_NGRAMS = 400
# All profiles are sent to every task. This limit fits every living language in about 128 MB.
MAX_PROFILE_ROWS = 8_000_000
# Long texts are processed in chunks of this many characters.
CHARS_AT_ONCE = 1 << 20
# A task aggregates and flushes its buffered counts once it has this many.
COUNTS_AT_ONCE = 1 << 21

# An n-gram is packed into one integer with this many bits per code point, so shorter ones sort first.
CODE_POINT_BITS = 21
SPACE = ord(" ")
OTHER, MARK, LETTER = range(3)

NgramCounts = tuple[np.ndarray, np.ndarray]


def learn_profiles(docs: DataFrame, size: int = LANGUAGE_NGRAMS) -> DataFrame:
    """Return a materialized table of the ``size`` most frequent n-grams per ``lang`` over all texts.

    The columns are ``lang``, 0-based ``rank``, ``ngram`` and ``count``. Ties go to the shorter
    n-gram, then by code point order. Rows with a null ``lang`` or no letters are ignored, and
    duplicate rows count each time. Save the table like any other to reuse it on later batches.
    """
    require(size >= 1, "a profile needs at least one n-gram")
    count_ngrams = _make_ngram_counter()

    def count_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = defaultdict(list), 0

        def flush() -> Iterator[pa.RecordBatch]:
            while buffer:
                lang, parts = buffer.popitem()
                codes, counts = _merge_counts(parts)
                langs = pa.repeat(lang, len(codes))
                yield pa.record_batch({"lang": langs, "code": codes, "count": counts})

        for lang, text in (row for batch in batches for row in zip(*batch.columns)):
            codes, counts = count_ngrams(text.as_py())
            buffer[lang.as_py()].append((codes, counts))
            n_buffered += len(codes) + 1
            if n_buffered >= COUNTS_AT_ONCE:
                yield from flush()
                n_buffered = 0
        yield from flush()

    counts = (
        docs.filter(col("lang").isNotNull())
        .select(col("lang").cast("string"), to_utf8_bytes("text").alias("text"))
        .mapInArrow(count_by_language, "lang string, code bigint, count bigint")
        .groupBy("lang", "code")
        .agg(F.sum("count").alias("count"))
    )
    top_ngrams = top_n_per_group(counts, ["lang"], [desc("count"), "code"], size)
    rank = col("place") - 1
    ngram = per_document_udf(_decode_ngram, "string")("code")
    return materialize(
        top_ngrams.select("lang", rank.alias("rank"), ngram.alias("ngram"), "count")
    )


def identify_languages(
    docs: DataFrame, profiles: DataFrame, size: int = DOCUMENT_NGRAMS
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred``, ``score`` and ``margin``, without a shuffle.

    N-grams are counted over the full text, and the ``size`` most frequent are compared with each
    profile. An n-gram's distance is the difference between its two ranks; if the profile lacks it,
    the penalty is the longest profile's length or ``size``, whichever is greater. ``score`` ranges
    from 1 at zero distance to 0 at the maximum, and ``margin`` is the lead over the runner-up. Ties
    go to the language with the most training text, then by name. A text that is null or has no
    letters is UNDETERMINED with a score of 0, as is every text if there are no profiles.
    """
    return docs.select("doc_id", _predict_language(profiles, size))


def with_languages(
    docs: DataFrame, profiles: DataFrame, size: int = DOCUMENT_NGRAMS
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_margin`` columns to the documents.

    The values match :func:`identify_languages` and overwrite existing columns of the same name. This
    lets a corpus be filtered or partitioned by language without a join that would shuffle its texts.
    """
    return unwrap_rows(
        wrap_rows(docs, _predict_language(profiles, size)),
        lang_pred=col("lang_pred"),
        lang_score=col("score"),
        lang_margin=col("margin"),
    )


def _predict_language(profiles: DataFrame, size: int) -> Column:
    """Return the prediction for ``text`` as a generator, so that filters do not re-run the UDF."""
    require(size >= 1, "a profile needs at least one n-gram")
    rank_table = _RankTable.of(profiles)
    count_ngrams = _make_ngram_counter()
    penalty = max(size, int(rank_table.ranks.max(initial=0)) + 1)

    def identify(text: bytes) -> tuple[str, float, float]:
        codes, counts = count_ngrams(text)
        if not (len(codes) and rank_table.names):
            return UNDETERMINED, 0.0, 0.0
        top_ngrams = codes[np.argsort(-counts, kind="stable")[:size]]
        scores = 1 - rank_table.distances(top_ngrams, penalty) / (
            penalty * len(top_ngrams)
        )
        best = scores.argmax()
        runner_up = np.delete(scores, best).max(initial=0)
        return rank_table.names[best], scores[best], scores[best] - runner_up

    prediction = per_document_udf(
        identify, "lang_pred string, score double, margin double"
    )(to_utf8_bytes("text"))
    return inline(array(prediction))


@dataclass(frozen=True)
class _RankTable:
    """Inverted index of all profiles, sorted by n-gram so that lookups touch only matching entries."""

    names: list[str]
    codes: np.ndarray
    languages: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, profiles: DataFrame) -> "_RankTable":
        error_message = f"the profiles have over {MAX_PROFILE_ROWS} rows; is lang really a language?"
        require(profiles.count() <= MAX_PROFILE_ROWS, error_message)
        table = profiles.select("lang", "rank", "ngram", "count").toArrow()
        lang_totals = table.group_by("lang").aggregate([("count", "sum")])
        names = lang_totals.sort_by(
            [("count_sum", "descending"), ("lang", "ascending")]
        )["lang"]
        codes = np.fromiter(
            (_encode_ngram(ngram.as_py()) for ngram in table["ngram"]), np.int64
        )
        order = codes.argsort()
        languages = pc.index_in(table["lang"], names).to_numpy()
        ranks = table["rank"].to_numpy()
        return cls(names.to_pylist(), codes[order], languages[order], ranks[order])

    def distances(self, top_ngrams: np.ndarray, penalty: int) -> np.ndarray:
        """Return the out-of-place distance from a text's ranked n-grams to each language."""
        offsets = self.codes.searchsorted(top_ngrams)
        n_matches = self.codes.searchsorted(top_ngrams, "right") - offsets
        doc_ranks = np.repeat(np.arange(len(top_ngrams)), n_matches)
        entry_idx = (
            np.arange(len(doc_ranks))
            + (offsets + n_matches - n_matches.cumsum())[doc_ranks]
        )
        penalty_reductions = penalty - np.abs(self.ranks[entry_idx] - doc_ranks)
        max_distance = penalty * len(top_ngrams)
        return max_distance - np.bincount(
            self.languages[entry_idx], penalty_reductions, len(self.names)
        )


@cache
def _build_char_class_table() -> np.ndarray:
    class_by_category = {"L": LETTER, "M": MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.array(
        [class_by_category.get(category[0], OTHER) for category in categories], np.uint8
    )


def _make_ngram_counter() -> Callable[[bytes], NgramCounts]:
    """Build a function that returns a text's sorted distinct n-gram codes and their counts."""
    char_class_table = _build_char_class_table()

    def count_ngrams(content: bytes) -> NgramCounts:
        text = f" {content.decode(errors='replace').lower()}  "
        parts, has_letter = [], False
        for start in range(0, len(text) - 2, CHARS_AT_ONCE):
            code_points = to_code_points(text[start : start + CHARS_AT_ONCE + 2])
            char_classes = char_class_table.take(code_points)
            has_letter |= char_classes.max() == LETTER
            in_word = char_classes != OTHER
            code_points = np.where(in_word, code_points, SPACE).astype(np.int64)
            bigrams = code_points[:-2] << CODE_POINT_BITS | code_points[1:-1]
            ngrams = (
                code_points[:-2][in_word[:-2]],
                bigrams[in_word[:-2] | in_word[1:-1]],
                (bigrams << CODE_POINT_BITS | code_points[2:])[in_word[1:-1]],
            )
            parts.append(np.unique(np.concatenate(ngrams), return_counts=True))
        codes, counts = _merge_counts(parts)
        return (codes, counts) if has_letter else (codes[:0], counts[:0])

    return count_ngrams


def _merge_counts(parts: list[NgramCounts]) -> NgramCounts:
    if len(parts) == 1:
        return parts[0]
    codes, counts = map(np.concatenate, zip(*parts))
    groups = pa.table({"code": codes, "count": counts}).group_by(
        "code", use_threads=False
    )
    totals = groups.aggregate([("count", "sum")]).sort_by("code")
    return totals["code"].to_numpy(), totals["count_sum"].to_numpy()


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(char) << CODE_POINT_BITS * i for i, char in enumerate(reversed(ngram))
    )


def _decode_ngram(code: int) -> str:
    shifts = reversed(range(0, code.bit_length(), CODE_POINT_BITS))
    return "".join(chr(code >> shift & (1 << CODE_POINT_BITS) - 1) for shift in shifts)
