import numpy as np
import pytest

from landledger.llm import whitening


def orthogonal(size, seed):
    """An orthogonal matrix in extended precision, made of reflections."""
    q = np.eye(size, dtype=np.longdouble)
    for v in np.random.default_rng(seed).normal(size=(size, size)).astype(np.longdouble):
        q = q - 2 * np.outer(v, v @ q) / (v @ v)
    return q


@pytest.mark.parametrize("values", [
    np.arange(1, 21), np.geomspace(1, 1e-6, 20), np.append(np.arange(1, 17), [20, 20 + 1e-7, 20 + 3e-7, 20 + 1e-9]),
    np.linspace(5, 5 + 1e-8, 20)])
def test_eigenvectors_are_right_to_double_precision(values):
    q = orthogonal(len(values), 1)
    found, x = whitening.refined_eigenvectors(q * np.asarray(values, np.longdouble) @ q.T)
    order = np.argsort(-np.asarray(values, float), kind="stable")
    assert np.allclose(found, np.asarray(values)[order], rtol=1e-15)
    # The matrix itself is rounded to 19 digits, which turns eigenvectors by that over the relative gap.
    gap = np.diff(np.sort(values)).min() / np.max(values)
    assert np.abs(np.abs((q[:, order].T @ x).astype(float)) - np.eye(len(values))).max() < 1e-15 + 1e-18 / gap


def test_equal_eigenvalues_give_an_orthonormal_basis():
    q = orthogonal(12, 2)
    values = np.repeat([3.0, 2.0, 0.0], 4)
    found, x = whitening.refined_eigenvectors(q * values.astype(np.longdouble) @ q.T)
    assert np.allclose(found, values, atol=1e-15)
    assert np.abs(x.T @ x - np.eye(12)).max() < 1e-15
    assert np.array_equal(whitening.refined_eigenvectors(np.zeros((3, 3)))[1], np.eye(3))


def table(spark, vectors, kind="bigint"):
    """Vectors in a table with repeated keys and columns whose names the operator might use."""
    rows = [(k // 2, v, 0.5, "x") for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, f"id long, embedding array<{kind}>, value double, place string")


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_whitened_vectors_equal_a_plain_computation(spark, kind):
    x = np.random.default_rng(3).normal(size=(300, 6)) @ np.random.default_rng(4).normal(size=(6, 6)) * 40 + 1e6
    x = np.floor(x) if kind == "bigint" else x
    x[150:] = x[150]  # one very common vector
    data = table(spark, (x.astype(int) if kind == "bigint" else x).tolist(), kind).repartition(7)
    fitted = whitening.fit(data, components=4)
    rows = whitening.whitened(data, fitted).collect()
    assert len(rows) == 300 and rows[0].value == 0.5 and rows[0].place == "x"
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    plain = ((x - x.mean(0)) @ basis / np.sqrt(values))[:, ::-1][:, :4]
    got = np.array([r.embedding for r in sorted(rows, key=lambda r: (r.id, r.embedding))])
    signs = np.sign((basis[:, ::-1][:, :4] * fitted.project).sum(0))
    plain = np.array([v for _, v in sorted((k // 2, list(v)) for k, v in enumerate(plain * signs))])
    assert np.allclose(got, plain, atol=1e-6)
    assert fitted.identity_error < 1e-9
    assert np.allclose(fitted.explained, values[::-1][:4] / values.sum())


def test_odd_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    data = table(spark, [None, [], [1.0, None], [nan, 1.0], [1.0, -inf], [1.0, 2.0], [1.0, 2.0], [3.0, 2.0]], "double")
    kept = whitening.usable(data)
    assert sorted(r.embedding for r in kept.collect()) == [[1.0, 2.0], [1.0, 2.0], [3.0, 2.0]]
    fitted = whitening.fit(kept)
    assert fitted.project.shape == (2, 1)  # the second direction has no variance
    assert np.allclose(sorted(abs(r.embedding[0]) for r in whitening.whitened(kept, fitted).collect()), [0.5 ** 0.5, 0.5 ** 0.5, 2 ** 0.5])


def test_no_vectors_and_equal_vectors(spark):
    assert whitening.fit(table(spark, [])) is None
    data = table(spark, [[4, 4], [4, 4]])
    fitted = whitening.fit(data)
    assert [r.embedding for r in whitening.whitened(data, fitted).collect()] == [[], []]


def test_vectors_of_different_length_are_an_error(spark):
    with pytest.raises(Exception, match="differ in length"):
        whitening.fit(table(spark, [[1, 2], [1, 2, 3]]))
