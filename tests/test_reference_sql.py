"""Each job with reference SQL returns exactly what the SQL returns in DuckDB."""

import importlib

import pytest

from tests.support import diff, duck, duck_rows, spark_rows, table_dir

MODULES = ["prediction_log", "corpus", "providers", "queue", "topic", "review"]
CASES = []
for _m in MODULES:
    _mod = importlib.import_module(f"headline_analytics.plans.{_m}")
    CASES += [(_m, a[:-4].lower()) for a in dir(_mod) if a.endswith("_SQL")]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES)
def test_job_equals_reference_sql(spark, dataset, module, name):
    mod = importlib.import_module(f"headline_analytics.plans.{module}")
    folder = table_dir(dataset)
    a = spark_rows(getattr(mod, name)(spark, folder))
    b = duck_rows(duck(folder), getattr(mod, f"{name.upper()}_SQL"))
    assert a == b, diff(a, b)
