import math

import pytest


def frame(spark, xs, name="x"):
    return spark.createDataFrame([(float(x),) for x in xs], f"{name} double")


def test_binned_density_within_stated_error(spark, data_dir):
    from fraudlens.plans import views

    exact = {r.i: r.density for r in views.amount_density(spark, f"{data_dir}/sf0.001").collect()}
    approx = {r.i: r.density for r in views.amount_density_binned(spark, f"{data_dir}/sf0.001").collect()}
    top = max(exact.values())
    assert set(exact) == set(approx) == set(range(200))
    assert max(abs(exact[i] - approx[i]) for i in exact) <= 0.001 * top
