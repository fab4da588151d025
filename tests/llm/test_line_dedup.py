import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from cladewise.errors import InputError
from cladewise.llm import line_dedup, queries, statements
from cladewise.llm.line_dedup import LineCountStore, dedup_batch, dedup_corpus
from cladewise.storage import read_bucket_count, materialize
from tests.comparison import assert_same_table, get_executed_plan, rows_of
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    edge_case_rows,
    run_sql,
)


def test_query_matches_reference_sql(spark, corpus):
    actual = queries.deduplicated_lines(spark, corpus).toArrow()
    assert sum(actual["n_dropped"].to_pylist()) > 0
    assert_same_table(actual, run_sql(corpus, statements.DEDUPLICATED_LINES))


def test_deduplicates_by_normalized_line_and_preserves_edge_case_rows(
    cramped, tmp_path
):
    rows = [
        (1, "Menu\nÉcho\n\nown\nown\nown"),
        (2, " \tMENU\r\nécho\n\ntwice"),
        (3, "menu\n" * 50_000 + "écho\n\nme nu"),
        (4, "menu"),
        (None, "twice\nmenu"),
        (None, "twice\nmenu"),
    ]
    expected_texts = [
        "Écho\n\nown\nown\nown",
        "écho\n\ntwice",
        "écho\n\nme nu",
        "",
        "twice",
        "twice",
    ]
    expected_df = make_documents_df(
        cramped,
        [(row[0], text) for row, text in zip(rows, expected_texts)] + edge_case_rows(),
    )
    store = LineCountStore(cramped, str(tmp_path), min_docs=3)
    result_df = materialize(
        dedup_corpus(
            make_documents_df(cramped, rows + edge_case_rows()), store, n_batches=2
        )
    )
    assert rows_of(result_df, "doc_id", "text") == rows_of(
        expected_df, "doc_id", "text"
    )
    assert_columns_preserved(result_df)


def test_batches_deduplicate_against_compacted_history_without_shuffling_it(
    spark, tmp_path
):
    def ingest_batch(batch_id: int, *texts: str) -> list[tuple]:
        store = LineCountStore(spark, str(tmp_path), min_docs=2, fan_in=2)
        batch = make_documents_df(
            spark, [(10 * batch_id + n, text) for n, text in enumerate(texts)]
        )
        return rows_of(
            dedup_batch(batch, store, f"day {batch_id}", count_as="lost"),
            "text",
            "lost",
        )

    assert ingest_batch(1, "a\nb") == [("a\nb", 0)]
    assert ingest_batch(1, "a\nb") == [("a\nb", 0)]
    assert ingest_batch(2, "a\nc") == [("c", 1)]
    assert ingest_batch(3) == []
    assert ingest_batch(4, "a\nb\nd") == [("d", 2)]
    assert ingest_batch(5, "c\nd\ne") == [("e", 2)]

    store = LineCountStore(spark, str(tmp_path), min_docs=2, fan_in=2)
    assert list(map(len, store.levels)) == [1, 0, 1]
    assert "Exchange" not in get_executed_plan(store.repeated())
    compacted_df = spark.read.parquet(f"{tmp_path}/version={store.levels[2][0]}/run")
    assert rows_of(compacted_df, "n_docs") == [(1,), (1,), (2,), (2,)]


def test_new_corpus_is_counted_and_reruns_are_idempotent(spark, tmp_path):
    def ingest_corpus(doc_id: int, text: str, n_batches: int = 1) -> str:
        store = LineCountStore(spark, str(tmp_path), min_docs=2)
        return (
            dedup_corpus(make_documents_df(spark, [(doc_id, text)]), store, n_batches)
            .first()
            .text
        )

    assert (
        ingest_corpus(1, "menu\nfirst")
        == ingest_corpus(1, "menu\nfirst")
        == "menu\nfirst"
    )
    with pytest.raises(InputError, match="another n_batches"):
        ingest_corpus(1, "menu\nfirst", n_batches=2)
    assert ingest_corpus(2, "menu\nsecond") == "second"


def random_texts(seed: int, n: int) -> list[str]:
    """Generate texts from a small pool of lines with random casing and surrounding whitespace."""
    rng = random.Random(seed)
    paddings = ["", " ", "\t\r", "\xa0"]

    def random_line() -> str:
        word = rng.choice([str.upper, str.lower])(
            f"{rng.choice('aé')}{rng.randrange(40)}"
        )
        return rng.choice(paddings) + word * (rng.random() < 0.9) + rng.choice(paddings)

    return [
        "\n".join(random_line() for _ in range(rng.randrange(12))) for _ in range(n)
    ]


def reference_line_dedup(
    texts: list[str], counted_texts: list[str], min_docs: int
) -> list[str]:
    def normalize(line: str) -> bytes:
        return line.encode().strip().lower()

    doc_counts = Counter(
        key
        for text in counted_texts
        for key in set(map(normalize, text.split("\n")))
        if key
    )
    return [
        "\n".join(
            line for line in text.split("\n") if doc_counts[normalize(line)] < min_docs
        )
        for text in texts
    ]


def test_dedup_corpus_matches_python_reference(cramped, tmp_path):
    texts = random_texts(1, 200)
    store = LineCountStore(cramped, str(tmp_path), min_docs=5, fan_in=3)
    result_df = dedup_corpus(
        make_documents_df(cramped, list(enumerate(texts))), store, n_batches=5
    )
    expected = reference_line_dedup(texts, texts, 5)
    assert (
        rows_of(result_df, "doc_id", "text") == list(enumerate(expected))
        and expected != texts
    )
    assert store.repeated().count() == store.repeated().distinct().count()


def test_bucket_count_scales_with_run_size_and_only_the_batch_is_shuffled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(line_dedup, "BUCKET_BYTES", 2000)
    store = LineCountStore(spark, str(tmp_path), min_docs=12, fan_in=2)
    seen = []
    for batch_id, size in enumerate([300, 100, 3]):
        texts = random_texts(batch_id, size)
        batch = make_documents_df(spark, list(enumerate(texts, len(seen))))
        seen += texts
        actual = rows_of(dedup_batch(batch, store, str(batch_id)), "doc_id", "text")
        assert [text for _, text in actual] == reference_line_dedup(texts, seen, 12)

    small_run_buckets, large_run_buckets = (
        read_bucket_count(spark, f"{tmp_path}/version={n}/run") for (n,) in store.levels
    )
    assert small_run_buckets < large_run_buckets
    plan = get_executed_plan(
        store.repeated_among(spark.range(9).selectExpr("binary(string(id)) line_hash"))
    )
    assert plan.count("Bucketed: true") == plan.count("SortMergeJoin") == 2


@pytest.mark.parametrize(("given", "expected"), [(99, 3), ("many", "many"), ([7], [7])])
def test_n_chars_is_recomputed_only_for_integer_columns(
    spark, tmp_path, given, expected
):
    docs = make_documents_df(spark, [(1, "menu\none"), (2, "two\nmenu")])
    docs = docs.withColumn("n_chars", lit(given))
    result_df = dedup_corpus(
        docs, LineCountStore(spark, str(tmp_path), min_docs=2), n_batches=1
    )
    assert rows_of(result_df, "text", "n_chars") == [
        ("one", expected),
        ("two", expected),
    ]
