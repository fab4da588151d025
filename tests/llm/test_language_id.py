"""Test language profiles and distances against a Python reference, and check held-out accuracy."""

import itertools
import unicodedata
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr, lit

from cladewise.errors import InputError
from cladewise.llm import language_id, queries
from cladewise.llm.language_id import identify_languages, learn_profiles, with_languages
from tests.comparison import rows_of
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_text,
    make_arrow_table,
    write_tables,
)

# Synthetic sentences.
TRAINING_ROWS = [
    (1, "The cat sat on the mat, and then the other cat sat there with them.", "en"),
    (1, "The cat sat on the mat, and then the other cat sat there with them.", "en"),
    (2, "Die Katze saß auf der Matte, und dann schlief sie über Nacht ein.", "de"),
    (3, "Кошка сидела на коврике, а потом она уснула.", "ru"),
    (4, "बिल्ली चटाई पर बैठी थी और फिर सो गई।", "hi"),
    (5, "𐌰𐍄𐍄𐌰 𐌿𐌽𐍃𐌰𐍂 𐌸𐌿", "got"),
    (6, "12 34 !", "digits"),
    (7, None, "nothing"),
    (8, "Nobody has said which language this is.", None),
]


def make_labelled_df(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("source", "lang")


def count_ngrams(text: str | None) -> Counter:
    counts = Counter()
    if any(map(str.isalpha, text or "")):
        runs = itertools.groupby(
            text.lower(), lambda char: unicodedata.category(char)[0] in "LM"
        )
        for word in (f" {''.join(run)} " for is_word, run in runs if is_word):
            counts.update(
                word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1)
            )
        del counts[" "]
    return counts


def top_ngrams(counts: Counter, size: int) -> list[str]:
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def reference_profiles(rows: list[tuple], size: int) -> list[tuple]:
    counts_by_lang = defaultdict(Counter)
    for _, text, lang in rows:
        counts_by_lang[lang] += count_ngrams(text)
    return sorted(
        (lang, rank, ngram, counts[ngram])
        for lang, counts in counts_by_lang.items()
        for rank, ngram in enumerate(top_ngrams(counts, size))
        if lang is not None
    )


def reference_prediction(
    text: str | None, profiles: list[tuple], size: int, penalty: int
) -> tuple:
    doc_ngrams = top_ngrams(count_ngrams(text), size)
    if not doc_ngrams:
        return "und", 0, 0
    candidates = []
    for lang, entries in itertools.groupby(profiles, lambda entry: entry[0]):
        _, _, lang_ngrams, counts = zip(*entries)
        distances = (
            abs(lang_ngrams.index(g) - rank) if g in lang_ngrams else penalty
            for rank, g in enumerate(doc_ngrams)
        )
        candidates.append(
            (sum(distances) / (penalty * len(doc_ngrams)), -sum(counts), lang)
        )
    best, second = sorted(candidates)[:2]
    return best[2], round(1 - best[0], 9), round(second[0] - best[0], 9)


@pytest.mark.parametrize(
    ("session_name", "at_once"), [("spark", 1 << 20), ("cramped", 50)]
)
def test_profiles_and_predictions_match_python_reference(
    request, monkeypatch, session_name, at_once
):
    spark = request.getfixturevalue(session_name)
    monkeypatch.setattr(language_id, "CHARS_AT_ONCE", at_once)
    monkeypatch.setattr(language_id, "COUNTS_AT_ONCE", at_once)
    training_rows = TRAINING_ROWS + edge_case_rows()
    profiles = learn_profiles(make_labelled_df(spark, training_rows), size=60)
    expected = reference_profiles(training_rows, 60)
    assert rows_of(profiles) == expected

    texts = ["the other mat", "ÜBER DER KATZE", "она", "𐌿𐌽𐍃", "字", "́", "🙂 42", "İ"]
    rows = [
        (n, text) for n, text in enumerate(texts + [row[1] for row in training_rows])
    ]
    actual = rows_of(
        identify_languages(make_documents_df(spark, rows), profiles, size=25)
    )
    assert [
        (lang, round(score, 9), round(margin, 9)) for _, lang, score, margin in actual
    ] == [reference_prediction(text, expected, 25, 60) for _, text in rows]
    assert [row[1] for row in actual[:7]] == [
        "en",
        "de",
        "ru",
        "got",
        "odd",
        "und",
        "und",
    ]


def test_filters_by_language_in_one_pass_without_shuffle(spark):
    profiles = learn_profiles(make_labelled_df(spark, TRAINING_ROWS))
    conflicting_cols = dict.fromkeys(
        ["row", "score", "margin", "lang_pred"], lit("other")
    )
    docs = make_labelled_df(spark, TRAINING_ROWS + edge_case_rows()).withColumns(
        conflicting_cols
    )
    tagged_df = with_languages(docs, profiles)
    output_cols = ["lang_pred", "lang_score", "lang_margin"]
    assert tagged_df.columns == docs.columns + output_cols[1:]
    assert tagged_df.drop(*output_cols).collect() == docs.drop(*output_cols).collect()
    assert rows_of(tagged_df, "doc_id", *output_cols) == rows_of(
        identify_languages(docs, profiles)
    )
    assert with_languages(docs.limit(0), profiles).isEmpty()

    plan = (
        tagged_df.filter("lang_pred = 'de'")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_prediction_uses_full_text(spark):
    profiles = learn_profiles(make_labelled_df(spark, TRAINING_ROWS))
    text = TRAINING_ROWS[0][1] * 2000 + TRAINING_ROWS[3][1] * 30_000
    result_df = identify_languages(
        make_documents_df(spark, [(None, text)] * 2), profiles, size=50
    )
    assert rows_of(result_df, "doc_id", "lang_pred") == [(None, "ru")] * 2


def test_ties_are_broken_alphabetically(spark):
    profiles = learn_profiles(
        make_labelled_df(
            spark, [(1, random_text(1, 50), "b"), (2, random_text(1, 50), "a")]
        )
    )
    result_df = identify_languages(
        make_documents_df(spark, [(1, random_text(1, 50))]), profiles
    )
    assert rows_of(result_df) == [(1, "a", 1.0, 0.0)]


def test_handles_empty_training_data_and_empty_input(spark):
    profiles = learn_profiles(make_labelled_df(spark, []))
    assert rows_of(
        identify_languages(make_documents_df(spark, [(1, "a")]), profiles)
    ) == [(1, "und", 0, 0)]
    assert identify_languages(make_documents_df(spark, []), profiles).isEmpty()


def test_rejects_profiles_exceeding_row_limit(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_PROFILE_ROWS", 10)
    with pytest.raises(InputError, match="really a language"):
        identify_languages(
            make_documents_df(spark, []),
            learn_profiles(make_labelled_df(spark, TRAINING_ROWS)),
        )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    splits = (
        spark.range(40).selectExpr("id", "crc32(binary(string(id))) % 5 = 0").collect()
    )
    rows = [
        (n, random_text(n, 30), "secret" if is_held_out else "open")
        for n, is_held_out in splits
    ]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    data_dir = write_tables(tmp_path, documents=make_arrow_table(rows, schema))
    result_df = queries.predicted_languages(spark, data_dir)
    assert rows_of(result_df, "doc_id", "held_out", "lang_pred") == [
        (*row, "open") for row in splits
    ]


def test_held_out_accuracy_exceeds_threshold(spark, corpus):
    docs = queries.read_corpus_table(spark, corpus, "documents")
    result_df = queries.predicted_languages(spark, corpus).join(docs, "doc_id")
    eval_df = result_df.filter("held_out AND lang_pred != 'und'")
    assert eval_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] > 0.95
    assert result_df.filter("score BETWEEN 0 AND 1").count() == docs.count()
