"""Whitened embeddings against numpy's eigenvectors of the full covariance matrix."""

import numpy as np
import pytest

from cytolake.llm import whitening
from cytolake.llm.jobs import whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>"


def by_numpy(vectors: dict, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
    x = np.array([[int(np.floor(1024 * float(c))) + 100_000 for c in v] for v in vectors.values()])
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1][:count], directions[:, ::-1][:, :count]
    sums = [int(s) for s in x.sum(axis=0)]
    deviation = [sum((len(x) * int(c) - s) ** 2 for c, s in zip(row, sums)) for row in x]
    return values, centred @ directions / np.sqrt(values), centred, deviation


def test_minres_solves_indefinite_systems_together():
    rng = np.random.default_rng(3)
    matrix = rng.standard_normal((12, 12))
    matrix, right, shift = matrix + matrix.T, rng.standard_normal((12, 3)), np.array([0.1, -0.4, 2.0])
    found = whitening.minres(lambda v: matrix @ v - shift * v, right, 14)
    for k in range(3):
        assert np.allclose(found[:, k], np.linalg.solve(matrix - shift[k] * np.eye(12), right[:, k]), atol=1e-6)


def test_eigenpairs_with_repeated_values_and_restarts():
    rng = np.random.default_rng(4)
    turn, _ = np.linalg.qr(rng.standard_normal((90, 90)))
    true = np.concatenate([[5, 5, 5, 4], 1 / np.arange(1, 87)])
    values, vectors = whitening.leading_eigenpairs(lambda b: (turn * true) @ (turn.T @ b), 90, 6, largest_basis=30)
    assert np.allclose(values, true[:6], atol=1e-12)
    assert np.allclose((turn * true) @ (turn.T @ vectors), vectors * values, atol=1e-11)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table_equals_numpy(spark, data_root, folder):
    found = whitened_embeddings(spark, f"{data_root}/{folder}").toPandas()
    raw = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()
    rows = {i: r["embedding"] for i, r in enumerate(raw)
            if r["embedding"] is not None and all(c is not None and np.isfinite(c) for c in r["embedding"])}
    values, white, centred, deviation = by_numpy(rows, 8)
    assert len(found) == 8 * len(rows) and set(found["n"]) == {len(rows)}
    assert found["identity_error"].max() < 1e-9
    wide = found.pivot_table(index="vec_id", columns="component", values="whitened")
    ids = [raw[i]["vec_id"] for i in rows]
    if len(set(ids)) == len(ids):
        got = wide.loc[ids].to_numpy()
        sign = np.sign((got * white).sum(axis=0))
        assert np.allclose(got * sign, white, atol=1e-8)
        exact = found[found["component"] == 1].set_index("vec_id")["deviation"]
        assert exact.loc[ids].tolist() == deviation
    explained = found.groupby("component")["explained"].first()
    assert np.allclose(explained, values / np.square(centred).sum() * len(rows), rtol=1e-10)


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(1, [0.0, 1.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, []), (5, [None, 1.0]), (6, [inf, 0.0]),
            (7, [nan, 0.0]), (8, [1.0, 2.0, 3.0]), (9, [1e30, 0.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", component string")
    found = whitening.whiten(table).orderBy("vec_id").collect()
    # Both dimensions vary together, so there is one component.
    assert [(r["vec_id"], r["component"], r["n"]) for r in found] == [(1, 1, 3), (2, 1, 3), (2, 1, 3)]
    assert found[0]["explained"] == pytest.approx(1)
    assert [abs(r["whitened"]) for r in found] == pytest.approx([2**0.5, 0.5**0.5, 0.5**0.5])


def test_exact_deviation_of_large_entries(spark):
    table = spark.createDataFrame([(1, [1e6]), (2, [-1e6]), (3, [4e9]), (4, [0.0])], SCHEMA)
    found = {r["vec_id"]: r["deviation"] for r in whitening.whiten(table).collect()}
    x = [int(c * 1024) + 100_000 for c in (1e6, -1e6, 4e9, 0.0)]
    exact = [(4 * v - sum(x)) ** 2 for v in x]
    assert [found[k] for k in (1, 2, 3, 4)] == [v if v < 2**63 else None for v in exact]


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [3.0]), (2, [3.0])], [(1, None)]])
def test_nothing_to_whiten(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
