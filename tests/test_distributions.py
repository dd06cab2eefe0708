import math

import pytest

from baobab.functions import distributions as D


@pytest.mark.parametrize("t", [0.3, 1.0, 2.5, 7.0])
def test_t_closed_forms(t):
    # df = 1 is Cauchy; df = 2 has a closed-form tail.
    assert math.isclose(D.t_sf(t, 1), 0.5 - math.atan(t) / math.pi, rel_tol=1e-12)
    assert math.isclose(D.t_sf(t, 2), 0.5 - t / (2 * math.sqrt(2 + t * t)), rel_tol=1e-12)


@pytest.mark.parametrize("x", [0.1, 1.0, 5.0, 30.0])
def test_chi2_two_df_is_exponential(x):
    assert math.isclose(D.chi2_sf(x, 2), math.exp(-x / 2), rel_tol=1e-12)


def test_yates_anchor_p_value():
    assert math.isclose(D.chi2_sf(3.373379, 1), 0.066258, abs_tol=1e-6)
    assert math.isclose(D.chi2_sf(3.729235, 1), 0.053468, abs_tol=1e-6)


@pytest.mark.parametrize("t,df", [(1.7, 10), (2.2, 35), (4.0, 500)])
def test_f_with_one_numerator_df_is_t_squared(t, df):
    assert math.isclose(D.f_sf(t * t, 1, df), 2 * D.t_sf(t, df), rel_tol=1e-10)


@pytest.mark.parametrize("q,df", [(2.0, 8), (3.0, 40), (4.5, 1000)])
def test_studentized_range_two_groups(q, df):
    assert math.isclose(D.ptukey(q, 2, df), 1 - 2 * D.t_sf(q / math.sqrt(2), df), abs_tol=1e-7)


def test_t_quantile_inverts_tail():
    for df in (3, 12, 200):
        q = D.t_ppf(0.975, df)
        assert math.isclose(D.t_sf(q, df), 0.025, rel_tol=1e-9)


def test_fisher_exact_small_table():
    # Tables with the margins of [[3, 1], [1, 3]]: probabilities 1, 16, 36, 16, 1 over 70.
    assert math.isclose(D.fisher_exact_two_sided(3, 1, 1, 3), 34 / 70, rel_tol=1e-12)
    assert math.isclose(D.fisher_exact_two_sided(4, 0, 0, 4), 2 / 70, rel_tol=1e-12)


def test_tiny_p_values_keep_precision():
    assert 0 < D.t_two_sided(40.0, 1000) < 1e-200
