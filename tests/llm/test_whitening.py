import numpy as np
import pytest

from tarmac.llm import whitening


def table(spark, rows: list):
    return spark.createDataFrame([(i, row, "x") for i, row in enumerate(rows)],
                                 "vec_id long, embedding array<double>, whitened string").repartition(3)


def whitened(vectors, found):
    rows = sorted(whitening.whiten(vectors, found).collect())
    return [r.vec_id for r in rows], np.array([r.whitened for r in rows])


@pytest.mark.parametrize("shift", [0, 1e5])
def test_equals_the_eigenvectors_of_the_covariance(spark, shift):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((200, 12)) @ rng.standard_normal((12, 12)) + shift
    vectors = table(spark, x.tolist())
    found = whitening.fit(vectors, components=5)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1][:5], directions[:, ::-1][:, :5]
    assert np.allclose(found.explained, values / np.cov(x.T, bias=True).trace(), rtol=1e-10)
    _, got = whitened(vectors, found)
    expected = (x - x.mean(0)) @ directions / np.sqrt(values)
    assert np.allclose(got * np.sign((got * expected).sum(0)), expected, atol=1e-7)
    assert whitening.identity_error(whitening.whiten(vectors, found)) < 1e-9


def test_stops_early_with_many_dimensions(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ALL_STEPS", 4)
    steps = []
    summed = whitening.summed
    monkeypatch.setattr(whitening, "summed", lambda *args: steps.append(1) or summed(*args))
    rng = np.random.default_rng(3)
    x = rng.standard_normal((150, 40)) * np.append([50, 20, 9], np.full(37, 0.01))
    found = whitening.fit(table(spark, x.tolist()), components=3)
    assert len(steps) < 2 * 20
    assert np.allclose(found.deviations**2, np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1][:3], rtol=1e-10)


def test_equal_spread_in_several_directions(spark):
    x = np.concatenate([np.eye(4), -np.eye(4)]) * 3
    found = whitening.fit(table(spark, x.tolist()), components=3)
    assert np.allclose(found.deviations**2, 9 / 4)
    assert np.allclose(found.directions @ found.directions.T, np.eye(3))


def test_odd_rows_take_no_part(spark):
    good = [[1.0, 2.0], [3.0, 1.0], [1.0, 2.0], [0.0, 7.0]]
    odd = [None, [1.0, None], [float("nan"), 1.0], [1.0, float("inf")], [], [1.0, 2.0, 3.0]]
    vectors = table(spark, good + odd)
    found = whitening.fit(vectors)
    ids, rows = whitened(vectors, found)
    assert ids == [0, 1, 2, 3] and rows.shape == (4, 2) and (rows[0] == rows[2]).all()
    assert np.allclose(np.cov(rows.T, bias=True), np.eye(2))


@pytest.mark.parametrize("rows", [[], [None], [[]], [[1.5, 2.5]], [[0.1, 0.7]] * 9])
def test_nothing_to_whiten(spark, rows):
    vectors = table(spark, rows)
    found = whitening.fit(vectors)
    assert len(found.deviations) == 0
    result = whitening.whiten(vectors, found)
    assert all(r.whitened == [] for r in result.collect()) and whitening.identity_error(result) == 0


def test_a_direction_without_spread_is_left_out(spark):
    x = np.random.default_rng(4).standard_normal((30, 2)) @ np.array([[1, 0, 1], [0, 1, 1]])
    assert len(whitening.fit(table(spark, x.tolist())).deviations) == 2
