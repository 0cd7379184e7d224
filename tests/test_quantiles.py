"""Distributed exact quantiles against NumPy, with refinement rounds forced."""

import numpy as np
import pytest

from logscope.operators import quantiles


@pytest.mark.parametrize("q", [0.01, 0.5, 0.98])
def test_grouped_exact_quantile(spark, monkeypatch, q):
    monkeypatch.setattr(quantiles, "FINAL_VALUES", 300)
    rng = np.random.default_rng(1)
    vals = np.concatenate([rng.normal(size=4000), np.zeros(2000), [7.5] * 3])
    groups = rng.integers(0, 3, size=len(vals))
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, vals)], "g int, v double")
    got = {r.g: (r.n, r.quantile) for r in quantiles.grouped_exact_quantile(df, "v", q, ["g"]).collect()}
    for g in set(groups.tolist()):
        part = vals[groups == g]
        assert got[g][0] == len(part)
        assert got[g][1] == pytest.approx(float(np.quantile(part, q)), rel=1e-12, abs=1e-12)
    whole, n = quantiles.exact_quantile(df, "v", q)
    assert n == len(vals) and whole == pytest.approx(float(np.quantile(vals, q)), rel=1e-12, abs=1e-12)
    assert quantiles.rank_value(df, "v", q) == (np.sort(vals)[round(q * (n - 1))], n)


def test_ranks_on_neighbouring_tied_values(spark, monkeypatch):
    """Many copies of two neighbouring doubles, with one wanted rank on each."""
    monkeypatch.setattr(quantiles, "FINAL_VALUES", 10)
    for low, high in [(1.0, 2.0), (1.0, float(np.nextafter(1.0, 2.0))), (0.0, 5e-324)]:
        df = spark.createDataFrame([(v,) for v in [-9.0] + [low] * 499 + [high] * 499 + [9.0]], "v double")
        assert quantiles.exact_quantile(df, "v", 0.5) == (low + (high - low) / 2, 1000)
