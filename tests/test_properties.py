"""Property checks of the distributed rank machinery on random inputs with many ties."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carepulse.functions.ranks import exact_quantiles
from carepulse.operators import evaluation as V

values = st.lists(st.integers(min_value=-5, max_value=5), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values, partitions=st.integers(min_value=1, max_value=9))
def test_quantiles_do_not_depend_on_partitioning(spark, vals, partitions):
    df = spark.createDataFrame([(1, float(v)) for v in vals], "g int, v double")
    got = {r["q"]: r["value"] for r in exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.75], partitions).collect()}
    for q in (0.1, 0.5, 0.75):
        assert got[q] == pytest.approx(float(np.quantile(vals, q)))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(st.integers(0, 4), st.booleans()), min_size=2, max_size=50))
def test_auroc_is_invariant_under_increasing_transforms(spark, pairs):
    rows = [("m", "1", p / 4.0, int(y)) for p, y in pairs]
    df = spark.createDataFrame(rows, "model_name string, model_version string, probability double, y int")
    squashed = df.selectExpr("model_name", "model_version", "probability * probability * 0.5 AS probability", "y")
    a, b = V.auroc(df).first()["auroc"], V.auroc(squashed).first()["auroc"]
    assert (a is None and b is None) or a == pytest.approx(b)
