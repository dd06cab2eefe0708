import numpy as np

from baobab.plans import exams
from baobab.sources.tables import exam_results


def _newton_logistic(x, y, c=1.0, iters=50):
    """Plain Newton solver of 0.5 |w|^2 + C * sum(log-loss), intercept unpenalised."""
    n, p = x.shape
    xb = np.column_stack([x, np.ones(n)])
    w = np.zeros(p + 1)
    pen = np.ones(p + 1)
    pen[-1] = 0.0
    for _ in range(iters):
        mu = 1 / (1 + np.exp(-xb @ w))
        grad = pen * w + c * xb.T @ (mu - y)
        hess = np.diag(pen) + c * (xb.T * (mu * (1 - mu))) @ xb
        w -= np.linalg.solve(hess, grad)
    return w


def test_split_and_folds_are_stratified(spark, sf001):
    split = exams.train_test_split(spark, sf001).toPandas()
    folds = exams.stratified_folds(spark, sf001).toPandas()
    ex = exam_results(spark, sf001).toPandas()[["student_id", "passed"]]
    s = split.merge(ex, on="student_id")
    for _, g in s.groupby("passed"):
        assert (g.split == "test").sum() == int(np.floor(0.25 * len(g) + 0.5))
    f = folds.merge(ex, on="student_id")
    for _, g in f.groupby("passed"):
        sizes = g.fold.value_counts()
        assert sizes.max() - sizes.min() <= 1 and len(sizes) == 5
    assert len(split) == len(ex) and split.student_id.is_unique
