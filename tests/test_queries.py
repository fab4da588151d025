"""Every query with a reference SQL statement must return exactly the same rows as that statement.

The supplied study runs with default settings and the edge-case study (`awkward`) with constrained
settings (`cramped`). The empty study verifies that queries handle empty input tables.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cladewise import queries
from cladewise.errors import InputError
from cladewise.queries import sql
from tests.comparison import assert_same_table

QUERIES = queries.get_available_queries()
QUERIES_WITH_SQL = sorted(set(QUERIES) & set(sql.names()))
SESSION_FIXTURES = {"supplied": "spark", "awkward": "cramped", "empty": "spark"}


@pytest.fixture(scope="module")
def results(request):
    """Yield futures for the selected tests' query results, keyed by (study name, query name).

    Small queries spend most of their time waiting, so several run concurrently.
    """

    def run_query(name, session, study):
        return QUERIES[name](session, study.folder).toArrow()

    selected_cases = [
        (item.callspec.params["study_name"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    get_fixture = request.getfixturevalue
    yield {
        (study, name): pool.submit(
            run_query, name, get_fixture(SESSION_FIXTURES[study]), get_fixture(study)
        )
        for study, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("study_name", ["supplied", "awkward"])
def test_query_matches_reference_sql(request, results, study_name, name):
    expected = request.getfixturevalue(study_name).expected(name)
    assert len(expected) > 0
    assert_same_table(results[study_name, name].result(), expected)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - {"batch_outcomes"}))
@pytest.mark.parametrize("study_name", ["empty"])
def test_query_accepts_empty_tables(results, study_name, name):
    assert len(results[study_name, name].result()) == 0


def test_batch_job_rejects_study_without_files(spark, empty):
    with pytest.raises(InputError, match="no .fq.gz files"):
        QUERIES["batch_outcomes"](spark, empty.folder)


def test_loaded_sql_statement_is_self_contained(awkward):
    standalone_sql = sql.load_statement("clade_report").replace("-- uses:", "-- after")
    assert_same_table(
        type(awkward)(awkward.folder).run(standalone_sql),
        awkward.expected("clade_report"),
    )
