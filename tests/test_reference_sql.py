"""Jobs over scores, registry and training tables against their reference SQL."""

import pytest
from compare import assert_same_rows, duckdb_rows, spark_rows
from conftest import data_dir

from plantpulse.plans import alerting, registry, training
from plantpulse.sql import reference_sql

JOBS = {}
for module in (alerting, registry, training):
    for name in getattr(module, "REFERENCE_SQL", {}):
        JOBS[name] = getattr(module, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    got = spark_rows(JOBS[name](spark, root))
    want = duckdb_rows(root, reference_sql()[name])
    assert_same_rows(got, want)
