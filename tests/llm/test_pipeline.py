import pyarrow as pa
import pytest

import corpus_pipeline
from cladewise.storage import materialize
from tests.comparison import get_executed_plan, rows_of
from tests.conftest import session_with_settings
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    random_text,
    make_arrow_table,
    write_tables,
)

# Synthetic benchmark item.
BENCHMARK = pa.table({"item_id": [1], "text": [random_text(-1000, 30)]})


@pytest.mark.parametrize("session_name", ["spark", "cramped"])
def test_each_stage_processes_output_of_previous_stage(request, tmp_path, session_name):
    spark = request.getfixturevalue(session_name)
    shared_line = random_text(100, 60)
    base_text = random_text(101, 200)
    rows = [(n, f"{shared_line}\n{random_text(n, 50)}", f"host {n}") for n in range(8)]
    rows += [(10, f"{base_text}\n{shared_line}", "a")]
    rows += [
        (11, apply_random_edits(base_text, 2, 1), "b"),
        (12, shared_line, "c"),
        (13, "too short", "d"),
    ]
    rows += [(14, f"{random_text(14, 50)} {BENCHMARK['text'][0]}", "e")]
    data_dir = write_tables(tmp_path, benchmark=BENCHMARK)
    edge_case_ids = [None, 903, 906, 906, 907, 907]
    expected_ids = {
        "quality_rules": [*range(8), 10, 11, 12, 14, *edge_case_ids],
        "line_dedup": [*range(8), 10, 11, 12, 14, *edge_case_ids],
        "near_dedup": [*range(8), 10, 12, 14, *edge_case_ids],
        "decontamination": [*range(8), 10, 12, *edge_case_ids],
    }
    docs = make_documents_df(spark, rows + edge_case_rows())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        actual_ids = [doc_id for (doc_id,) in rows_of(docs, "doc_id")]
        assert sorted(actual_ids, key=str) == sorted(expected_ids[name], key=str), name
        assert_columns_preserved(docs)
    texts = dict(rows_of(docs, "doc_id", "text"))
    assert (texts[0], texts[10], texts[12]) == (random_text(0, 50), base_text, "")
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert rows_of(pieces.filter("start = 0"), "doc_id") == rows_of(docs, "doc_id")


@pytest.mark.parametrize("name", ["quality_rules", "line_dedup"])
def test_removes_lines_without_shuffling_documents(spark, tmp_path, name):
    docs = materialize(
        make_documents_df(
            spark, [(n, f"{random_text(n, 50)}\nfooter", "a") for n in range(12)]
        )
    )
    cleaned_df = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    assert "hashpartitioning" not in get_executed_plan(cleaned_df)
    assert rows_of(cleaned_df, "doc_id", "text") == [
        (n, random_text(n, 50)) for n in range(12)
    ]


def test_empty_input_returns_no_pieces(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, documents=make_arrow_table([]), benchmark=BENCHMARK
    )
    pieces = corpus_pipeline.run(spark, data_dir)
    assert pieces.isEmpty() and "sequence_id" in pieces.columns


def test_run_leaves_only_stage_outputs_in_checkpoint_dir(spark, tmp_path):
    rows = [(n, random_text(n // 2, 50), "a") for n in range(6)]
    data_dir = write_tables(
        tmp_path, documents=make_arrow_table(rows), benchmark=BENCHMARK
    )
    session = session_with_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    session.conf.set("spark.checkpoint.dir", f"{tmp_path}/shared")
    assert rows_of(corpus_pipeline.run(session, data_dir), "doc_id") == [
        (0,),
        (2,),
        (4,),
    ]
    remaining_outputs = sorted(
        path.name.split("-")[1] for path in (tmp_path / "shared").iterdir()
    )
    assert remaining_outputs == sorted(dict(corpus_pipeline.STAGES))
