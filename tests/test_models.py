"""Check models for label leakage, and clustering and ordination against dense NumPy references."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from cladewise.operators import communities, learning
from cladewise.queries.study import Study
from tests.comparison import rows_of

ESTIMATE_SCHEMA = "sample_id string, taxonomy_id long, new_est_reads long"


def test_held_out_labels_do_not_leak_into_training(study):
    labels = study["read_labels"]
    corrupted_labels = labels.withColumns(
        {
            "ancient": expr("ancient != held_out"),
            "taxid": expr("if(held_out, 100, taxid)"),
        }
    )
    age_coefficients, phylum_models = [], []
    for input_labels in (labels, corrupted_labels):
        age_coefficients.append(
            learning.fit_age_model(study.reads, input_labels).coefficients.toArray()
        )
        input_labels = learning.phylum_labels(input_labels, study.tree)
        phylum_models.append(
            rows_of(learning.fit_phylum_model(study.reads, input_labels))
        )
    assert (
        age_coefficients[0] == pytest.approx(age_coefficients[1])
        and phylum_models[0] == phylum_models[1]
    )


def dense_vectors(study) -> np.ndarray:
    """Return Hellinger-transformed species abundances as a dense matrix.

    There is one row per run and sample in key order, and one column per species in taxid order.
    """
    shares = study.expected("taxon_shares").to_pandas().query("taxon_rank == 'species'")
    matrix = shares.pivot(
        index=["run_id", "sample_id"], columns="taxonomy_id", values="share"
    )
    return np.sqrt(matrix.fillna(0).to_numpy())


def min_kmeans_cost(vectors: np.ndarray, k: int) -> float:
    costs = []
    for seed in range(50):
        centroids = np.random.default_rng(seed).choice(vectors, k, replace=False)
        for _ in range(15):
            squared_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [vectors[assignments == n].mean(axis=0) for n in set(assignments)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("study_name", ["supplied", "awkward"])
def test_ordination_matches_dense_svd(request, spark, study_name):
    study = request.getfixturevalue(study_name)
    centred = dense_vectors(study) - dense_vectors(study).mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    axes = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]]
    ).T
    vectors = communities.build_species_vectors(
        Study(spark, study.folder)["abundance_estimates"]
    )
    samples, loadings = communities.compute_ordination(vectors)
    actual = np.array([row[2:] for row in rows_of(samples)])
    assert actual[:, :2] == pytest.approx(centred @ axes, abs=1e-7)
    assert actual[0, 2:] == pytest.approx(
        singular_values[:2] ** 2 / np.sum(singular_values**2)
    )
    assert np.array([row[1:] for row in rows_of(loadings)]) == pytest.approx(
        axes, abs=1e-7
    )


@pytest.mark.parametrize(
    ("rows", "coordinates"),
    [
        ([("A", 1, 5)], [(0, 0, 0, 0)]),
        ([("A", 1, 5), ("B", 1, 9)], [(0, 0, 0, 0)] * 2),
        ([("A", 1, 5), ("B", 2, 9)], [(0.5**0.5, 0, 1, 0), (-(0.5**0.5), 0, 1, 0)]),
    ],
)
def test_too_few_samples_or_species_give_zeros(spark, rows, coordinates):
    constant_columns = {
        "run_id": lit("r"),
        "taxon_rank": lit("species"),
        "taxon_name": lit("x"),
    }
    estimates = spark.createDataFrame(rows, ESTIMATE_SCHEMA).withColumns(
        constant_columns
    )
    vectors = communities.build_species_vectors(estimates)
    samples, _ = communities.compute_ordination(vectors)
    assert [row[2:] for row in rows_of(samples)] == list(
        map(pytest.approx, coordinates)
    )
    assignments, _ = communities.cluster_communities(vectors, 6)
    assert [row.distance for row in assignments.collect()] == [0] * len(rows)
