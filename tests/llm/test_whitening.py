import numpy as np
import pyarrow.parquet as pq
import pytest

from halfstar.llm import jobs
from halfstar.llm.whitening import Whitening, fit_whitening, solve_by
from tests.llm.support import VECTORS_SCHEMA


def generate_vectors_with_stddevs(stddevs: np.ndarray, n: int = 400) -> np.ndarray:
    """Generate zero-mean vectors with exactly the given standard deviations along randomly rotated axes."""
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(n, len(stddevs)))
    rotation = np.linalg.qr(rng.normal(size=(len(stddevs),) * 2)).Q
    return np.linalg.qr(noise - noise.mean(axis=0)).Q * stddevs * np.sqrt(n) @ rotation


@pytest.fixture
def vectors(table):
    return lambda matrix: table(
        enumerate(np.asarray(matrix).tolist()), VECTORS_SCHEMA
    ).repartition(3)


def test_triangular_solve_recovers_original_rows():
    rows = generate_vectors_with_stddevs(np.ones(7))
    factor = np.triu(np.random.default_rng(1).normal(size=(7, 7))) + 3 * np.eye(7)
    assert solve_by(rows @ factor, factor) == pytest.approx(rows)


def test_recovers_components_below_covariance_precision(vectors):
    stddevs = np.logspace(0, -11, 12)
    matrix = generate_vectors_with_stddevs(stddevs)
    assert np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[0] != pytest.approx(
        stddevs[-1] ** 2, rel=0.9, abs=0
    )
    whitening = fit_whitening(vectors(matrix))
    assert whitening.spreads * whitening.centre.unit == pytest.approx(
        stddevs, rel=1e-4, abs=0
    )
    assert whitening.identity_error(vectors(matrix)) < 1e-4


@pytest.mark.parametrize("scale", [1, 1e300, 1e-300])
def test_drops_zero_variance_directions_at_any_scale(vectors, scale):
    base = np.round(generate_vectors_with_stddevs(np.array([30.0, 20.0, 20.0])))
    matrix = scale * np.column_stack(
        [base, base[:, 0], np.full(len(base), 7.0), base[:, 1] - base[:, 2]]
    )
    whitening = fit_whitening(vectors(matrix), n_components=5)
    assert whitening.components.shape == (
        6,
        3,
    ) and whitening.explained.sum() == pytest.approx(1)
    assert whitening.identity_error(vectors(matrix)) < 1e-12


def test_invalid_rows_are_excluded_from_fit_and_transform_to_null(table):
    valid = [[2.0, 0.0], [-2.0], [0.0, 1.0], [0.0, -1.0], [0.0, 0.0], [], [], []]
    invalid = [None, [None, 1.0], [float("nan"), 1.0], [float("-inf"), 1.0, 2.0]]
    df = table(
        [(None, embedding, "mine") for embedding in valid + invalid],
        f"{VECTORS_SCHEMA}, whitened string",
    )
    whitened = [row.whitened for row in fit_whitening(df).transform(df).collect()]
    assert np.array(whitened[:8]) == pytest.approx(
        np.array([[2, 0], [-2, 0], [0, 2], [0, -2], *[[0, 0]] * 4])
    )
    assert whitened[8:] == [None] * 4


@pytest.mark.parametrize("n", [0, 1, 5])
def test_identical_vectors_yield_no_components(vectors, n):
    df = vectors([[0.1, 3.0]] * n)
    whitening = fit_whitening(df)
    assert whitening.n == n and whitening.identity_error(df) == 0
    assert [row.whitened for row in whitening.transform(df).collect()] == [[]] * n


@pytest.mark.parametrize("n_fitted", [0, 300])
def test_save_and_load_preserve_transform_of_new_vectors(
    spark, vectors, tmp_path, n_fitted
):
    matrix = 1e6 + generate_vectors_with_stddevs(np.array([5.0, 3.0, 1.0, 1e-4]))
    path = str(tmp_path / "fit [1]")
    fitted = fit_whitening(vectors(matrix[:n_fitted]), n_components=3)
    fitted.save(spark, path)
    loaded = Whitening.load(spark, path)
    unseen_df = vectors(matrix[300:])
    assert loaded.n == n_fitted and np.array_equal(loaded.components, fitted.components)
    assert np.array_equal(loaded.explained, fitted.explained)
    actual, expected = (
        [row.whitened for row in sorted(model.transform(unseen_df).collect())]
        for model in (loaded, fitted)
    )
    assert np.array(actual) == pytest.approx(np.array(expected), abs=1e-12)


def test_job_matches_numpy_svd(spark, data_root):
    source = pq.read_table(data_root / "sf0.01" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    x = (
        np.floor(64 * np.array(source["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    scaled_deviations = len(x) * x - x.sum(axis=0)
    u, singular_values, _ = np.linalg.svd(
        scaled_deviations / len(x), full_matrices=False
    )

    result = (
        jobs.whitened_embeddings(spark, str(data_root / "sf0.01"))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(x), 32)
        for name in result.column_names
    }
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(x)
    ).all()
    assert (actual["deviation"].T == (scaled_deviations**2).sum(axis=1)).all()
    signs = np.sign((actual["whitened"] * u[:, :32]).sum(axis=0))
    assert np.abs(actual["whitened"] - u[:, :32] * signs * np.sqrt(len(x))).max() < 1e-9
    assert actual["explained"][-1] == pytest.approx(
        singular_values[:32] ** 2 / (singular_values**2).sum(), rel=1e-12
    )
    assert actual["identity_error"].max() < 1e-12
