"""Index a benchmark as hashed token windows for contamination matching.

Each item has a literal form (its words) and, if it has slots, a template form. Items that share a
form, such as variants of a generated question, are deduplicated on it to avoid join fan-out.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    exists,
    explode,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cladewise.errors import require
from cladewise.llm.templates import (
    LETTERS_PER_WORD,
    UNSPACED_SCRIPTS,
    term_values,
    with_operators,
    with_terms,
)
from cladewise.operators.skew import lookup
from cladewise.storage import materialize, materialize_with_metrics

# Maximum number of words in the anchor used to find candidates for an exact-match item.
ANCHOR_WORDS = 3


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for deciding that a document contains a benchmark item.

    Matching windows of ``window_words`` must cover ``min_words`` words of the item, or a
    ``min_coverage`` fraction of it. The same must hold after excluding spans shared with other
    items, such as a common instruction. ``min_consistency`` is the minimum fraction of a template's
    slot values that must map one-to-one to the document's values.

    An item that is shorter than a window, or has a window that is mostly slots, is matched in full,
    including its operators. A verbatim match is vague if it has fewer than ``min_verbatim`` words
    and operators, unless its words total at least ``min_item_chars`` characters. A match with
    different slot values is vague if it has fewer than ``min_item_words`` words, or fewer than
    ``min_fixed`` literal words and operators.
    """

    window_words: int = 8
    min_words: int = 13
    min_coverage: float = 0.5
    min_item_words: int = 5
    min_consistency: float = 0.75
    min_item_chars: int = 12
    min_fixed: int = 2
    min_verbatim: int = 3

    def __post_init__(self):
        require(
            self.window_words > ANCHOR_WORDS,
            f"a window needs over {ANCHOR_WORDS} words",
        )


@dataclass(frozen=True)
class BenchmarkForms:
    """Materialized ``forms``, their ``windows``, and the ``anchors`` of exact-match windows.

    Each window has the item positions it covers (``places``) and its slot values (``slots``).
    ``is_telling`` marks a form's most selective windows: those that occur in the fewest forms. A
    form's ``shared`` column holds the positions covered by its item's remaining windows.
    ``anchor_kinds`` lists the distinct (array column, width) pairs of the anchors.
    """

    forms: DataFrame
    windows: DataFrame
    anchors: DataFrame
    anchor_kinds: list[tuple[str, int]]

    @classmethod
    def of(cls, benchmark: DataFrame, criteria: MatchCriteria) -> "BenchmarkForms":
        forms = _build_forms(benchmark, criteria)
        width = criteria.window_words
        anchors, metrics = materialize_with_metrics(
            _select_anchors(forms), kinds=collect_set("kind")
        )
        windows = materialize(
            _sliding_windows(forms, width).union(_exact_match_windows(forms))
        )
        form_counts = windows.groupBy("hash").agg(
            count_distinct("form").alias("n_forms")
        )
        n_forms = coalesce("n_forms", lit(1))
        windows = materialize(
            lookup(
                windows,
                materialize(form_counts.filter("n_forms > 1")),
                ["hash"],
                "left",
            )
            .withColumn(
                "is_telling", n_forms == F.min(n_forms).over(Window.partitionBy("form"))
            )
            .drop("n_forms")
        )
        common_windows = windows.filter("NOT is_telling").groupBy("wording")
        shared_positions = materialize(
            common_windows.agg(collect_array_union(col("places")).alias("shared"))
        )
        form_metadata = forms.drop(
            "words", "template", "signs", "cuts", "tokens", "slots"
        )
        form_metadata = materialize(
            lookup(form_metadata, shared_positions, ["wording"], "left")
        )
        return cls(
            form_metadata,
            windows.drop("wording"),
            anchors,
            sorted(map(tuple, metrics["kinds"])),
        )


def window_hash(kind: Column | str, *tokens: Column) -> Column:
    """Hash tokens, passed as separate columns or as one array, namespaced by ``kind``."""
    return xxhash64(lit(kind), *tokens)


def exact_match_hash(tokens: Column, start: Column, width: Column) -> Column:
    """Hash a span of words or placeholders together with the operators between them."""
    operators = array_join(F.slice("signs", start + 2, width - 1), " ")
    return window_hash("whole", F.slice(tokens, start + 1, width), operators)


def collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _build_forms(benchmark: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Return one row per ``form``, with its minimum item as a representative and ``n_items``.

    ``wording`` and ``family`` are the hashes of that item's literal and template forms.
    """
    n_words = array_size("words")
    width = criteria.window_words
    slots = zip_with("words", "template", lambda word, token: when(word != token, word))
    repeat_pattern = transform("values", lambda value: array_position("values", value))
    items = (
        with_terms(with_operators(benchmark.select("item_id", "text")))
        .filter(n_words > 0)
        .withColumn("slots", slots)
        .withColumn("values", array_compact("slots"))
        .withColumn("wording", exact_match_hash(col("words"), lit(0), n_words))
        .withColumn(
            "family",
            xxhash64(
                exact_match_hash(col("template"), lit(0), n_words), repeat_pattern
            ),
        )
    )
    form_hashes = array("wording", when(array_size("values") > 0, col("family")))
    forms = (
        items.select(
            explode(array_compact(form_hashes)).alias("form"), struct("*").alias("item")
        )
        .groupBy("form")
        .agg(F.min("item"), count_distinct(struct("item.item_id", "item.wording")))
        .toDF("form", "item", "n_items")
        .selectExpr("form", "item.*", "n_items", "form = item.wording AS is_literal")
    )

    is_literal = col("is_literal")
    n_operators = length(array_join(F.slice("signs", 2, n_words - 1), ""))
    n_fixed = (
        n_words + n_operators - when(is_literal, 0).otherwise(array_size("values"))
    )
    n_chars = length(array_join("words", ""))
    is_vague = when(
        is_literal,
        (n_fixed < criteria.min_verbatim) & (n_chars < criteria.min_item_chars),
    ).otherwise((n_fixed < criteria.min_fixed) | (n_words < criteria.min_item_words))
    is_slot_heavy = exists(
        "cuts",
        lambda offset: _is_mostly_placeholders(
            F.slice("slots", offset + 1, width), width
        ),
    )
    needs_exact_match = when(is_literal, n_words < width).otherwise(
        (array_size("cuts") <= width) | is_slot_heavy
    )
    n_unspaced_chars = array_size(
        F.filter("words", lambda word: word.rlike(f"^[{UNSPACED_SCRIPTS}]"))
    )
    derived_columns = {
        "tokens": when(is_literal, col("words")).otherwise(col("template")),
        "item_words": n_words,
        "weight": n_words - n_unspaced_chars + n_unspaced_chars / LETTERS_PER_WORD,
        "is_vague": is_vague,
        "is_whole": needs_exact_match,
    }
    return materialize(
        forms.filter(n_fixed > 0).withColumns(derived_columns).drop("values")
    )


def _is_mostly_placeholders(slots: Column, width: int) -> Column:
    return 2 * array_size(array_compact(slots)) > width


def _sliding_windows(forms: DataFrame, width: int) -> DataFrame:
    """Return word windows for literal forms and term windows for template forms.

    Term windows are kept only if at least half of their positions are literal words.
    """

    def window_struct(
        start: Column, hash_col: Column, positions: Column, slots: Column
    ) -> Column:
        fields = {
            "item_start": start,
            "hash": hash_col,
            "places": positions,
            "slots": slots,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def word_window(start: Column) -> Column:
        hash_col = window_hash("words", F.slice("words", start + 1, width))
        empty_slots = array().cast("array<string>")
        return window_struct(
            start, hash_col, sequence(start, start + width - 1), empty_slots
        )

    def term_window(start: Column) -> Column:
        offsets = F.slice("cuts", start + 1, width + 1)
        terms = transform(
            F.slice(offsets, 1, width), lambda offset: get("template", offset)
        )
        values = term_values(
            F.slice("slots", offsets[0] + 1, offsets[width] - offsets[0]), offsets
        )
        slots = transform(values, lambda value: when(value != "", value))
        positions = sequence(offsets[0], offsets[width] - 1)
        return window_struct(start, window_hash("terms", terms), positions, slots)

    def start_indices(last_start: Column) -> Column:
        return when(last_start >= 0, sequence(lit(0), last_start))

    windows = when(
        col("is_literal"),
        transform(start_indices(col("item_words") - width), word_window),
    ).otherwise(transform(start_indices(array_size("cuts") - 1 - width), term_window))
    windows_df = forms.select("form", "wording", inline(windows))
    return windows_df.filter(~_is_mostly_placeholders(col("slots"), width))


def _exact_match_windows(forms: DataFrame) -> DataFrame:
    """Return one full-length window, with a null ``item_start``, per exact-match form."""
    hash_col = exact_match_hash(col("tokens"), lit(0), col("item_words"))
    positions = sequence(lit(0), col("item_words") - 1)
    slots = when(col("is_literal"), array()).otherwise(col("slots"))
    return forms.filter("is_whole").select(
        "form", "wording", lit(None), hash_col, positions, slots
    )


def _select_anchors(forms: DataFrame) -> DataFrame:
    """Anchor each exact-match form on its n-gram with the most literal characters, likely the rarest."""
    width = least("item_words", lit(ANCHOR_WORDS))

    def count_literal_chars(start: Column) -> Column:
        slices = (F.slice(name, start + 1, width) for name in ("tokens", "words"))
        return length(array_join(array_intersect(*slices), ""))

    scores = transform(sequence(lit(0), col("item_words") - width), count_literal_chars)
    array_name = when(col("is_literal"), "words").otherwise("template")
    return (
        forms.filter("is_whole")
        .withColumn(
            "item_start", array_position(scores, array_max(scores)).cast("int") - 1
        )
        .select(
            window_hash(
                array_name, F.slice("tokens", col("item_start") + 1, width)
            ).alias("hash"),
            struct(array_name, width).alias("kind"),
            "item_start",
            "item_words",
            "is_literal",
        )
        .distinct()
    )
