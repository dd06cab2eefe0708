import numpy as np
import pytest
from baobab.plans import wallet_sql as sql
from baobab.sources.tables import wallet_accounts


def _features(spark, data_dir):
    pdf = wallet_accounts(spark, data_dir).toPandas().sort_values("account_id").reset_index(drop=True)
    x = np.column_stack(
        [np.log(pdf.tx_per_month), np.log(pdf.mean_amount_fcfa), pdf.share_received, pdf.share_merchant, pdf.tenure_months, pdf.age]
    )
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    return pdf, z


def test_ward_on_few_points_matches_definition():
    """Ward on four points in two tight pairs: pairs merge first, the last merge joins the pairs."""
    from baobab.operators.clustering import cut_tree, ward_merges

    pts = np.array([[0.0, 0.0], [0.0, 1.0], [10.0, 0.0], [10.0, 1.0]])
    m = ward_merges(pts, np.ones(4))
    assert np.isclose(m[0, 2], 1.0) and np.isclose(m[1, 2], 1.0)
    assert np.isclose(m[2, 2], np.sqrt(2 * 2 * 2 / 4) * 10.0)
    assert list(cut_tree(m, 4, 2)) == [0, 0, 1, 1]


def _dbscan(pts, eps, min_samples):
    """Core points, cluster of each core point, and border points, by comparing all pairs."""
    nb = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(axis=2)) <= eps
    core = nb.sum(axis=1) >= min_samples
    label = -np.ones(len(pts), dtype=int)
    for i in np.where(core)[0]:
        stack = [i] if label[i] == -1 else []
        while stack:
            j = stack.pop()
            if label[j] == -1:
                label[j] = i
                stack.extend(np.where(nb[j] & core & (label == -1))[0])
    return core, label, ~core & (nb & core[None, :]).any(axis=1), nb


def _assert_same_clusters(got, pts, eps, min_samples):
    core, label, border, nb = _dbscan(pts, eps, min_samples)
    clusters = got.cluster.to_numpy()
    assert (got.is_core.to_numpy() == core).all()
    assert ((clusters == -1) == (~core & ~border)).all()
    pairs = {}
    for g, e in zip(clusters[core], label[core]):
        assert pairs.setdefault(g, e) == e
    assert len(set(pairs.values())) == len(pairs)
    for i in np.where(border)[0]:
        assert pairs[clusters[i]] in label[nb[i] & core]


@pytest.mark.parametrize("eps", [0.05, 0.2])
def test_dbscan_with_dense_cells_rings_and_copies(spark, eps):
    from baobab.operators.clustering import dbscan_2d

    draw = np.random.default_rng(2)
    angle = draw.random(500) * 6.3
    ring = np.column_stack([np.cos(angle), np.sin(angle)]) * (1 + 0.02 * draw.normal(size=(500, 1)))
    pts = np.vstack([draw.normal(size=(600, 2)) * 0.08, ring, draw.normal(size=(200, 2)) * 2, np.full((40, 2), -3.0)]).round(3)
    data = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(pts)] + [(9999, None, 1.0)], "id int, x double, y double")
    got = dbscan_2d(data, "id", "x", "y", eps, 8).toPandas().sort_values("id")
    assert got.iloc[-1].cluster == -1
    _assert_same_clusters(got.iloc[:-1], pts, eps, 8)


def test_silhouette_parts_meet_once(spark):
    """Rows in several parts, copies and a label with a single row among them."""
    from baobab.operators.clustering import _distance_sums, silhouette_tiles

    draw = np.random.default_rng(2)
    x = np.vstack([draw.normal(size=(4999, 2)), [[9.0, 9.0]]])
    x[:50] = x[50:100]
    labels = np.append(draw.integers(0, 2, 4999), 2)
    rows = np.column_stack([x, labels, np.arange(5000)]).astype(float)
    a, b = _distance_sums(rows[:3000], rows[3000:], 3)
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    member = labels[:, None] == np.arange(3)
    np.testing.assert_allclose(a, d[:3000, 3000:] @ member[3000:])
    np.testing.assert_allclose(b, d[3000:, :3000] @ member[:3000])

    df = spark.createDataFrame([(i, str(c), *map(float, p)) for i, (p, c) in enumerate(zip(x, labels))], "id int, label string, x double, y double")
    got = silhouette_tiles(df, "id", "label", ["x", "y"]).toPandas().astype({"id": int}).sort_values("id")["s"].to_numpy()
    size = member.sum(0)
    means = np.where(member, d @ member / np.maximum(size - 1, 1), np.inf).min(1), np.where(member, np.inf, d @ member / size).min(1)
    np.testing.assert_allclose(got, np.where(size[labels] > 1, (means[1] - means[0]) / np.maximum(*means), 0), atol=1e-9)
