"""Detect benchmark items in documents, including variants with different numbers, names or units.

Document windows are joined to benchmark windows by hash, both verbatim and as templates. A template
match counts only if its slots are filled consistently: a value that repeats in the item must also
repeat in the document. Candidate pairs come only from an item's most selective windows, so an
instruction shared by many items neither flags a document nor causes join fan-out.

Items that are short or mostly slots are located by a short anchor, then compared in full, including
operators, only in the texts that contain the anchor. In that comparison, a substituted value must
have the same number of words as the original.

All logic uses Spark SQL expressions, and documents are joined to the benchmark without a shuffle as
long as its hashes fit within the broadcast limit. For a larger benchmark, a Bloom filter within
that limit removes most windows of clean text before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from cladewise.llm.benchmark_forms import (
    BenchmarkForms,
    MatchCriteria,
    collect_array_union,
    exact_match_hash,
    window_hash,
)
from cladewise.llm.documents import ROW_KEY, wrap_rows, row_key_columns, unwrap_rows
from cladewise.llm.templates import (
    term_values,
    with_operators,
    with_template,
    with_terms,
)
from cladewise.operators.skew import selective_left_join, lookup, sparse_lookup
from cladewise.storage import materialize


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and number of matched items (``n_items``).

    The match with the highest coverage is reported as ``item_id``, ``coverage`` and
    ``reparameterised`` (whether any slot has a different value). Ties go to a verbatim match, then
    to the smallest id. These columns are null for clean documents, which include null and empty
    texts. ``n_vague`` counts additional matches that are too generic to flag a document, such as
    "42" or "Yes".

    The benchmark needs ``item_id`` and ``text`` columns; duplicate rows count once. Every item that
    contains a word or number is searched for verbatim, and also as a template if the template
    retains any literal word or operator.
    """
    match_details = struct("item_id", "coverage", "reparameterised")
    is_specific = ~col("is_vague")
    n_items = col("n_items")

    def count_matched_items(condition: Column) -> Column:
        """Count a family's matched items; a template's count already includes its literal forms."""
        n_literal = F.sum(when(condition & col("is_literal"), n_items))
        return greatest(n_literal, F.max(when(condition, n_items)), lit(0))

    ranked_match = when(
        is_specific,
        struct(-col("coverage"), ~col("is_literal"), match_details.alias("own")),
    )
    match_summary = (
        _find_contaminated_pairs(docs, benchmark, criteria)
        .groupBy(*ROW_KEY, "family")
        .agg(
            count_matched_items(is_specific),
            count_matched_items(lit(True)),
            F.min(ranked_match),
        )
        .toDF(*ROW_KEY, "family", "n_items", "n_all", "best")
        .groupBy(*ROW_KEY)
        .agg(F.sum("n_items"), F.sum(col("n_all") - n_items), F.min("best")["own"])
        .toDF(*ROW_KEY, "n_items", "n_vague", "best")
    )
    joined_df = lookup(
        docs.select("doc_id", *row_key_columns()),
        materialize(match_summary),
        ROW_KEY,
        "left",
    )
    return joined_df.selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "zeroifnull(n_items) AS n_items",
        "best.*",
        "zeroifnull(n_vague) AS n_vague",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return the rows that :func:`detect_contamination` does not flag."""
    contaminated_keys = (
        _find_contaminated_pairs(docs, benchmark, criteria)
        .filter("NOT is_vague")
        .select(*ROW_KEY)
        .distinct()
    )
    clean_df = selective_left_join(
        wrap_rows(docs, *row_key_columns()),
        materialize(contaminated_keys),
        ROW_KEY,
        "left_anti",
    )
    return unwrap_rows(clean_df)


def _hash_windows(
    texts: DataFrame, width: int, anchor_kinds: list[tuple[str, int]]
) -> DataFrame:
    """Emit a ``hash`` for the word window, the term window and each anchor kind at every ``start``.

    ``cuts`` and ``words`` describe the term window. Spark evaluates them only for rows that match
    in the join.
    """
    start = col("start")
    offsets = [get("cuts", start + i) for i in range(width + 1)]
    hashes = [
        window_hash(array_name, *(get(array_name, start + i) for i in range(n)))
        for array_name, n in [("words", width), *anchor_kinds]
    ]
    hashes.append(
        window_hash("terms", *(get("template", offset) for offset in offsets[:-1]))
    )
    last_start = array_size("words") - min([width, *(n for _, n in anchor_kinds)])
    return (
        with_terms(with_template(texts))
        .withColumn(
            "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
        )
        .withColumn("hash", explode(array(*hashes)))
        .select(
            *ROW_KEY,
            "start",
            "hash",
            F.slice("cuts", start + 1, width + 1).alias("cuts"),
            F.slice("words", offsets[0] + 1, offsets[-1] - offsets[0]).alias("words"),
        )
    )


def _exact_match_windows(
    texts: DataFrame, hits: DataFrame, anchors: DataFrame
) -> DataFrame:
    """Return an item-length window around each anchor hit, tokenizing only the texts with a hit."""
    start, width = col("start"), col("item_words")
    span = struct((start - col("item_start")).alias("start"), width, "is_literal")
    spans = materialize(
        lookup(hits, anchors, ["hash"])
        .filter("start >= item_start")
        .groupBy("text_hash")
        .agg(collect_set(span).alias("spans"))
    )
    tokens = when(col("is_literal"), col("words")).otherwise(col("template"))
    return (
        with_operators(sparse_lookup(texts, spans, "text_hash"))
        .select("*", inline("spans"))
        .filter(start + width <= array_size("words"))
        .select(
            *ROW_KEY,
            "start",
            exact_match_hash(tokens, start, width).alias("hash"),
            F.slice("words", start + 1, width).alias("values"),
        )
    )


def _find_matching_windows(
    docs: DataFrame, index: BenchmarkForms, width: int
) -> DataFrame:
    """Return the document windows that also occur in the benchmark, with their term ``values``."""
    texts = docs.select(*row_key_columns(), "text")
    hashes = index.windows.select("hash").union(index.anchors.select("hash"))
    hashes = materialize(hashes.distinct())
    hits = materialize(
        sparse_lookup(_hash_windows(texts, width, index.anchor_kinds), hashes, "hash")
    )
    values = term_values(col("words"), col("cuts"))
    hits = hits.withColumn("values", values).drop("cuts", "words")
    if not index.anchor_kinds:
        return hits
    exact_windows = _exact_match_windows(texts, hits, index.anchors)
    return hits.unionByName(materialize(sparse_lookup(exact_windows, hashes, "hash")))


def _find_contaminated_pairs(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Return one row per (document, form) pair that meets the match criteria."""
    index = BenchmarkForms.of(benchmark, criteria)
    hits = _find_matching_windows(docs, index, criteria.window_words)
    pair_key = [*ROW_KEY, "form"]
    candidates = lookup(
        hits, index.windows.filter("is_telling").select("hash", "form"), ["hash"]
    )
    candidate_windows = lookup(
        materialize(candidates.select(*pair_key).distinct()), index.windows, ["form"]
    )

    def count_distinct_bindings(field: str) -> Column:
        return array_size(array_distinct(f"bindings.{field}"))

    def meets_coverage(n_covered: Column, n_words: Column) -> Column:
        has_min_words = n_covered * col("weight") >= criteria.min_words * col(
            "item_words"
        )
        return has_min_words | (n_covered >= criteria.min_coverage * n_words)

    bindings = F.filter(
        arrays_zip("slots", "values"), lambda binding: binding["slots"].isNotNull()
    )
    n_paired = least(
        count_distinct_bindings("slots"), count_distinct_bindings("values")
    )
    is_changed = exists(
        "bindings", lambda binding: binding["slots"] != binding["values"]
    )
    reparameterised = bool_or(is_changed).alias("reparameterised")
    occurrence_key = (isnull("item_start"), col("start") - zeroifnull("item_start"))
    n_words = col("item_words")
    shared_positions = coalesce("shared", array())
    coverage_df = (
        hits.join(candidate_windows, [*ROW_KEY, "hash"])
        .repartition(*ROW_KEY)
        .groupBy(*pair_key, *occurrence_key)
        .agg(
            collect_array_union(col("places")).alias("places"),
            collect_array_union(bindings).alias("bindings"),
        )
        .filter(n_paired >= criteria.min_consistency * array_size("bindings"))
        .groupBy(*pair_key)
        .agg(collect_array_union(col("places")).alias("places"), reparameterised)
    )
    return (
        lookup(coverage_df, index.forms, ["form"])
        .filter(meets_coverage(array_size("places"), n_words))
        .filter(
            meets_coverage(
                size(array_except("places", shared_positions)),
                n_words - size(shared_positions),
            )
        )
        .withColumn("coverage", array_size("places") / n_words)
    )
