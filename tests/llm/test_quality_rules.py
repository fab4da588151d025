import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from cladewise.llm import queries, statements
from cladewise.llm.quality_rules import (
    METRIC_COLUMNS,
    QualityThresholds,
    apply_rules,
    evaluate_documents,
)
from cladewise.storage import materialize
from tests.comparison import assert_same_table, rows_of
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    edge_case_rows,
    random_text,
    run_sql,
    make_arrow_table,
    write_tables,
)


def test_query_matches_reference_sql(spark, corpus):
    actual = queries.quality_verdicts(spark, corpus).toArrow()
    assert sum(actual["n_lost_lines"].to_pylist()) > 0
    assert_same_table(actual, run_sql(corpus, statements.QUALITY_VERDICTS))


def test_metrics_match_hand_computed_values(spark):
    eight_gram = "a b c d e f g h"
    texts = [
        None,
        "é😀\xa0x\v<#>\n\n \n \nb\nb\nb ",
        "a " * 8,
        "a " * 9,
        f"{eight_gram} x {eight_gram} y",
    ]
    result_df = evaluate_documents(
        make_documents_df(spark, list(enumerate(texts))), QualityThresholds(min_words=5)
    )
    assert rows_of(result_df, "doc_id", *METRIC_COLUMNS, "base_failed", "kept") == [
        (0, 0, 0, 0, 0, 0, True, False),
        (1, 5, 10, 3, 1, 0, False, True),
        (2, 8, 8, 0, 0, 0, False, True),
        (3, 9, 9, 0, 0, 9, True, False),
        (4, 18, 18, 0, 0, 16, True, False),
    ]


def test_removes_boilerplate_per_host_and_drops_depleted_documents(cramped):
    footer = random_text(0, 25)
    rows = [
        (n, f"Page  {n * 7}\n{random_text(n, 40)}\n{footer}", None) for n in range(1, 4)
    ]
    rows += [
        (4, f"{random_text(4, 22)}\n{footer}", None),
        (5, f"PAGE 1\n{random_text(5, 19)}", None),
    ]
    unchanged_rows = [(6, f"page 1\n{random_text(6, 40)}\n{footer}", "elsewhere")]
    unchanged_rows += [(n, random_text(7, 40), None) for n in range(7, 12)]
    docs_df = make_documents_df(
        cramped, rows + unchanged_rows + edge_case_rows()
    ).withColumn("n_chars", lit(-1))
    result_df = materialize(apply_rules(docs_df, QualityThresholds(max_line_docs=2)))
    unchanged_rows += [
        row for row in edge_case_rows() if len((row[1] or "").split()) >= 20
    ]
    expected = [(n, random_text(n, 40), len(random_text(n, 40))) for n in range(1, 4)]
    expected += [(doc_id, text, -1) for doc_id, text, _ in unchanged_rows]
    assert sorted(rows_of(result_df, "doc_id", "text", "n_chars"), key=str) == sorted(
        expected, key=str
    )
    assert_columns_preserved(result_df.drop("n_chars"))


def test_large_host_increases_boilerplate_threshold_only_for_short_lines(
    spark, tmp_path
):
    # Synthetic footers as (line, number of documents containing it, whether it is boilerplate).
    footers = [
        (random_text(-1, 25), 20, True),
        ("All rights reserved.", 5, True),
        ("本网站的所有内容未经许可不得转载", 5, True),
        ("https://example.org/terms-of-use", 5, True),
        (random_text(-2, 10), 4, False),
        ("the.", 50, False),
        ("Read more", 51, True),
    ]
    doc_footers = [
        (line, is_boilerplate)
        for line, n_docs, is_boilerplate in footers
        for _ in range(n_docs)
    ]
    doc_footers += [("", False)] * (10_000 - len(doc_footers))
    rows = [
        (n, f"{random_text(n + 10, 22)}\n{line}", "large")
        for n, (line, _) in enumerate(doc_footers)
    ]
    data_dir = write_tables(tmp_path, documents=make_arrow_table(rows))
    result_df = materialize(queries.quality_verdicts(spark, data_dir))
    assert rows_of(
        result_df.filter("n_lost_lines > 0 OR NOT kept"), "doc_id", "kept"
    ) == [
        (n, n >= 20)
        for n, (_, is_boilerplate) in enumerate(doc_footers)
        if is_boilerplate
    ]
    assert_same_table(
        result_df.toArrow(), run_sql(data_dir, statements.QUALITY_VERDICTS)
    )


def reference_rule_results(
    rows: list[tuple], thresholds: QualityThresholds
) -> list[tuple]:
    """Evaluate the quality rules row by row, using in-memory line counts for all hosts."""

    def split_words(text: str) -> list[str]:
        return re.findall(r"[^ \t-\r]+", text)

    def get_line_keys(text: str) -> list[str]:
        normalised = re.sub("[0-9]+", "0", text.encode().lower().decode())
        return [
            " ".join(split_words(line))
            for line in normalised.split("\n")
            if split_words(line)
        ]

    distinct_docs = {(text, host) for _, text, host in rows}
    host_doc_counts = Counter(host for _, host in distinct_docs)
    line_doc_counts = Counter(
        (host, key) for text, host in distinct_docs for key in set(get_line_keys(text))
    )

    def is_boilerplate(host: str, key: str) -> bool:
        has_few_words = len(split_words(key)) <= thresholds.short_line_words
        is_short = has_few_words and len(key.encode()) <= thresholds.short_line_bytes
        relative_threshold = (
            thresholds.max_line_share * host_doc_counts[host] if is_short else 0
        )
        return line_doc_counts[host, key] > max(
            thresholds.max_line_docs, relative_threshold
        )

    def evaluate_document(text: str, host: str) -> tuple:
        words = split_words(text)
        lines = [line for line in text.split("\n") if split_words(line)]
        ngrams = [words[start : start + 8] for start in range(len(words) - 7)]
        repeat_starts = [
            start for start, ngram in enumerate(ngrams) if ngrams.count(ngram) > 1
        ]
        n_repeat = len(
            {start + offset for start in repeat_starts for offset in range(8)}
        )
        removed_word_counts = [
            len(split_words(key))
            for key in get_line_keys(text)
            if is_boilerplate(host, key)
        ]
        n_words = len(words)
        n_removed = sum(removed_word_counts)
        failed = (
            n_words < thresholds.min_words
            or 100 * n_repeat > thresholds.max_repeat_percent * n_words
        )
        depleted = 100 * n_removed > thresholds.max_lost_percent * n_words
        depleted |= n_removed > 0 and n_words - n_removed < thresholds.min_words
        n_symbols = len(re.findall("[#*$%&|<>]", text))
        metrics = (
            n_words,
            len("".join(words)),
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeat,
        )
        return (
            *metrics,
            failed,
            not (failed or depleted),
            depleted,
            len(removed_word_counts),
            n_removed,
        )

    return [(doc_id, *evaluate_document(text, host)) for doc_id, text, host in rows]


def test_random_documents_match_reference_implementation(cramped):
    rng = random.Random(9)
    suffixes = ["", " {}", "<é>"]
    templates = [
        random_text(n, rng.choice([1, 2, 9, 12])) + rng.choice(suffixes)
        for n in range(60)
    ]

    def random_line() -> str:
        shared_line = (
            rng.choice(templates)
            .format(rng.randrange(999))
            .replace(" ", rng.choice(" \t"))
        )
        return rng.choice(
            [shared_line, shared_line.capitalize(), random_text(rng.random(), 14), " "]
        )

    texts = [
        "\n".join(random_line() for _ in range(rng.randrange(12))) for _ in range(200)
    ]
    rows = [
        (n, rng.choice(texts), rng.choice(["a", "a", "b", None])) for n in range(300)
    ]
    thresholds = QualityThresholds(max_line_share=0.05)
    expected = reference_rule_results(rows, thresholds)
    assert (
        rows_of(evaluate_documents(make_documents_df(cramped, rows), thresholds))
        == expected
    )
    assert all(len(set(column)) > 1 for column in zip(*expected))


def test_empty_input_produces_empty_results(spark):
    evaluated_df = evaluate_documents(make_documents_df(spark, []))
    filtered_df = apply_rules(make_documents_df(spark, []))
    assert (
        evaluated_df.isEmpty()
        and filtered_df.isEmpty()
        and set(METRIC_COLUMNS) < set(evaluated_df.columns)
    )
    assert_columns_preserved(filtered_df)
