import itertools
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq

from cladewise.llm import queries, templates
from cladewise.llm.decontamination import drop_contaminated, detect_contamination
from cladewise.llm.templates import with_template
from tests.comparison import rows_of
from tests.llm.corpora import make_documents_df, edge_case_rows, random_text

ITEM_SCHEMA = "item_id long, text string"
# Synthetic benchmark question.
QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and meets {} there. Later {} gives {} apples away, "
    "and {} keeps the rest. How far has {} walked by the evening?"
)


def test_numbers_names_and_units_become_placeholders(spark):
    text_df = spark.createDataFrame(
        [("The GROẞE Straße: Zoë ran 3.5km, twelve Days!",)], ["text"]
    )
    assert " ".join(with_template(text_df).first().template) == (
        "the große <name> <name> ran <number> <unit> <number> <unit>"
    )


def test_reparameterised_items_match_only_with_consistent_substitutions(cramped):
    item = QUESTION_TEMPLATE.format("Tom", 12, "km", "Ann", "Tom", 5, "Ann", "Tom")
    consistent_variant = QUESTION_TEMPLATE.format(
        "Ida", "3.5", "miles", "Bo", "Ida", "nine", "Bo", "Ida"
    )
    inconsistent_variant = QUESTION_TEMPLATE.format(
        "Ida", 3, "miles", "Bo", "Cy", 3, "Dee", "Eve"
    )
    numeric_item = "Is 1 2 3 4 5 6 7 8 9 sorted?"
    passage = random_text(1, 60)
    items = [
        (1, item),
        (1, item),
        (2, numeric_item),
        (3, "name the longest river here"),
        (4, "too short"),
    ]
    items += [(None, passage), (6, None), (7, "")]
    texts = [
        f"{random_text(2, 30)} {item.upper()}\n{random_text(3, 30)}",
        f"{inconsistent_variant} {consistent_variant.replace(' ', chr(10))}",
        inconsistent_variant,
        "Is 9 8 7 6 5 4 3 2 1 sorted? It is too short.",
        f"{numeric_item} Now: name the longest river, here",
        " ".join(passage.split()[10:25]),
        " ".join(passage.split()[10:22]),
    ]
    docs = make_documents_df(
        cramped, [*enumerate(texts), *edge_case_rows(), (None, item)]
    )
    actual = rows_of(
        detect_contamination(docs, cramped.createDataFrame(items, ITEM_SCHEMA))
    )
    assert [(row[0], row[-1]) for row in actual if row[-1]] == [(3, 1)]
    actual = [row[:-1] for row in actual]
    assert [row for row in actual if row[1]] == [
        (None, True, 1, 1, 1.0, False),
        (0, True, 1, 1, 1.0, False),
        (1, True, 1, 1, 1.0, True),
        (3, True, 1, 2, 1.0, True),
        (4, True, 2, 2, 1.0, False),
        (5, True, 1, None, 0.25, False),
    ]
    assert [row[2:] for row in actual if not row[1]] == [(0, None, None, None)] * 13


def test_placeholder_heavy_items_require_full_match_including_operators(spark):
    # Synthetic benchmark questions.
    items = [(1, "What is 12 + 7 * 3 - 5 / 2?"), (2, "10 20 30 40 50 60")]
    items += [(3, "1 + 2 + 3 + 4 + 5 + 6 + 7 + 8 + 9 + 10 makes what?")]
    texts = [
        f"{random_text(1, 30)} - What is 40+9 × 6 − 1/8? {random_text(2, 30)}",
        "What is 12 + 7 * 3 - 5 / 2?",
        f"so {' + '.join(map(str, range(20, 30)))} makes what",
        "What is 40 - 9 - 6 - 1 - 8?",
        "What is 40 + 9 * 6 - 1",
        "What is 4 + 4 * 4 - 4 / 4?",
        " ".join(map(str, range(100, 200))),
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    contaminated_df = detect_contamination(
        docs, spark.createDataFrame(items, ITEM_SCHEMA)
    ).filter("contaminated")
    assert rows_of(
        contaminated_df, "doc_id", "item_id", "coverage", "reparameterised"
    ) == [
        (0, 1, 1.0, True),
        (1, 1, 1.0, False),
        (2, 3, 1.0, True),
    ]


def test_detects_short_items_and_items_without_spaces(spark):
    # Synthetic benchmark questions.
    items = [
        "中国最长的河流是哪一条，它流经哪些省份？",
        "日本で一番高い山は何ですか",
        "Who wrote Hamlet?",
    ]
    texts = [
        "请回答中国最长的河流是哪一条它流经哪些省份并说明理由",
        "では日本で一番高い山は何ですかと聞いた",
        f"{random_text(1, 30)} who wrote HAMLET",
        "Who wrote Faust?",
        "中国最长的城墙在北方",
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    result_df = detect_contamination(
        docs, spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)
    )
    assert rows_of(result_df, "doc_id", "item_id") == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, None),
        (4, None),
    ]


def test_short_items_are_searched_and_vague_matches_do_not_drop_documents(spark):
    # Synthetic benchmark questions.
    items = ["What is 17 * 23?", "Solve 3x = 12", "42", "What is 18 * 23?", "?!"]
    texts = ["So, what is 17*23", "SOLVE 3 x = 12 now", "What is 17 + 23?"]
    texts += ["at 42", "What is 5 * 6"]
    docs = make_documents_df(spark, list(enumerate(texts)))
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)
    assert rows_of(
        detect_contamination(docs, benchmark), "doc_id", "item_id", "n_items", "n_vague"
    ) == [
        (0, 0, 1, 1),
        (1, 1, 1, 0),
        (2, None, 0, 0),
        (3, None, 0, 1),
        (4, None, 0, 2),
    ]
    assert rows_of(drop_contaminated(docs, benchmark), "doc_id") == [(2,), (3,), (4,)]


def test_shared_instruction_prefix_alone_is_not_flagged(spark):
    prefix_a = random_text(-1, 15)
    prefix_b = random_text(-2, 15)
    questions = [random_text(n, 12) for n in range(10, 60)]
    items = [f"{prefix_a} {question}" for question in questions]
    items += [f"{prefix_b} {n} plus {n + 100}" for n in range(30)]
    texts = [
        f"{prefix_a} {questions[3].split()[0]} {random_text(5, 9)}",
        f"{prefix_b} {random_text(6, 9)}",
    ]
    texts += [items[7], items[55], f"{prefix_b} 77 plus 5"]
    docs = make_documents_df(spark, list(enumerate(texts)))
    result_df = detect_contamination(
        docs, spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)
    )
    assert rows_of(
        result_df, "doc_id", "n_items", "item_id", "coverage", "reparameterised"
    ) == [
        (0, 0, None, None, None),
        (1, 0, None, None, None),
        (2, 1, 7, 1.0, False),
        (3, 30, 55, 1.0, False),
        (4, 30, 50, 1.0, True),
    ]


def reference_terms(text: str, as_template: bool) -> list[tuple[str, str, list[int]]]:
    """Tokenize the text and return (token, value, word positions) for each term."""
    terms = []
    for position, raw_word in enumerate(re.findall(r"[^\W\d]+|\d+(?:\.\d+)?", text)):
        token = word = raw_word.lower()
        if as_template and (word[0].isdigit() or word in templates.NUMBER_WORDS):
            token = templates.NUMBER
        elif as_template and word.removesuffix("s") in templates.UNITS:
            token = templates.UNIT
        elif as_template and raw_word.istitle():
            token = templates.NAME
        if (
            terms
            and token == terms[-1][0]
            and token in (templates.NUMBER, templates.NAME)
        ):
            _, value, positions = terms.pop()
            value = word if token == templates.NAME else f"{value} {word}"
            terms.append((token, value, [*positions, position]))
        else:
            terms.append((token, word, [position]))
    return terms


def reference_coverage(text: str, item: str, as_template: bool) -> float:
    doc_terms = reference_terms(text, as_template)
    item_terms = reference_terms(item, as_template)
    pairs_by_offset = defaultdict(list)
    for doc_start, item_start in itertools.product(
        range(len(doc_terms) - 7), range(len(item_terms) - 7)
    ):
        pairs = list(
            zip(item_terms[item_start : item_start + 8], doc_terms[doc_start:])
        )
        if (
            all(a[0] == b[0] for a, b in pairs)
            and sum(a[0] != a[1] for a, _ in pairs) <= 4
        ):
            pairs_by_offset[doc_start - item_start] += pairs
    covered = set()
    for pairs in pairs_by_offset.values():
        bindings = {(a[1], b[1]) for a, b in pairs if a[0] != a[1]}
        if all(len(set(side)) >= 0.75 * len(bindings) for side in zip(*bindings)):
            covered.update(position for a, _ in pairs for position in a[2])
    n_words = item_terms[-1][2][-1] + 1
    return len(covered) / n_words if len(covered) >= min(13, n_words / 2) else 0


def test_coverage_of_random_variants_matches_python_reference(spark):
    rng = random.Random(3)
    values_by_kind = {
        "N": ["Tom", "Mary Ann", "Bo", "Jean-Luc Roy", "Ida"],
        "#": ["3", "1/2", "twenty-five", "4.5", "one hundred", "12"],
        "U": ["hours", "km", "pound"],
    }

    def fill_template(template: list[str], is_consistent: bool) -> str:
        sampled = {
            kind: rng.sample(values, 3) for kind, values in values_by_kind.items()
        }
        return " ".join(
            (
                sampled[token[0]][int(token[1]) if is_consistent else rng.randrange(3)]
                if token[0] in sampled
                else token
            )
            for token in template
        )

    def random_placeholder() -> str:
        return f"{rng.choice('NN##U')}{rng.randrange(3)}"

    item_templates = [
        [
            random_placeholder() if i % 3 == 1 else word
            for i, word in enumerate(random_text(n, 13 + n).split())
        ]
        for n in range(12)
    ]
    items = [fill_template(template, True) for template in item_templates]
    start_offsets = [0] * 24 + [rng.randint(0, 12) for _ in range(216)]
    texts = [
        f"{random_text(n + 50, 5)} {fill_template(item_templates[n % 12][start:], n < 120)} {random_text(n + 500, 5)}"
        for n, start in enumerate(start_offsets)
    ]
    expected = [
        (
            n,
            max(
                reference_coverage(text, items[n % 12], as_template)
                for as_template in (False, True)
            )
            or None,
        )
        for n, text in enumerate(texts)
    ]
    assert expected[:24] == [(n, 1.0) for n in range(24)]
    assert 20 < sum(coverage is None for _, coverage in expected) < 150
    docs = make_documents_df(spark, list(enumerate(texts)))
    result_df = detect_contamination(
        docs, spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)
    )
    assert rows_of(result_df, "doc_id", "coverage") == expected


def test_empty_input_returns_no_rows(spark):
    assert detect_contamination(
        make_documents_df(spark, []), spark.createDataFrame([(1, "a b c")], ITEM_SCHEMA)
    ).isEmpty()


def test_detects_all_leaks_when_benchmark_exceeds_broadcast_limit(sifting):
    items = [(n, random_text(n, 40)) for n in range(60)]
    rows = [
        (n, f"{random_text(-n - 100, 80)} {item * (n % 3 == 0)}") for n, item in items
    ]
    result_df = detect_contamination(
        make_documents_df(sifting, rows), sifting.createDataFrame(items, ITEM_SCHEMA)
    )
    assert rows_of(result_df, "doc_id", "item_id") == [
        (n, None if n % 3 else n) for n, _ in items
    ]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = detect_contamination(
        make_documents_df(spark, edge_case_rows()),
        spark.createDataFrame([], ITEM_SCHEMA),
    )
    assert rows_of(result_df, "contaminated") == [(False,)] * len(edge_case_rows())


def test_query_flags_documents_containing_benchmark_items(spark, corpus):
    items = pq.read_table(f"{corpus}/benchmark.parquet")["text"].to_pylist()
    docs = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    expected = [
        (
            doc["doc_id"],
            any(item.casefold() in doc["text"].casefold() for item in items),
        )
        for doc in docs
    ]
    assert any(is_leak for _, is_leak in expected)
    result_df = queries.benchmark_leaks(spark, corpus)
    assert rows_of(result_df, "doc_id", "contaminated") == sorted(expected)
