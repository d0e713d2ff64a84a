"""Every job that states its result in SQL must match DuckDB over the same tables."""

import importlib
import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same

MODULES = ["prices", "climate", "news", "housing", "studies", "routing", "tracking"]


def _cases():
    cases = []
    for name in MODULES:
        mod = importlib.import_module(f"fuelcast.plans.{name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.lower()[:-4] in dir(mod):
                cases.append((name, attr.lower()[:-4]))
    return cases


CASES = _cases()


def test_cases_found():
    assert len(CASES) >= 30


def _folders():
    root = data_root()
    out = [f"{root}/sf0.01"]
    if os.path.isdir(f"{root}/odd"):
        out.append(f"{root}/odd")
    return out


@pytest.mark.parametrize("folder", _folders(), ids=lambda p: p.rsplit("/", 1)[-1])
@pytest.mark.parametrize("module,job", CASES, ids=[f"{m}.{j}" for m, j in CASES])
def test_job_matches_sql(spark, module, job, folder):
    mod = importlib.import_module(f"fuelcast.plans.{module}")
    df = getattr(mod, job)(spark, folder)
    assert_same(df, getattr(mod, job.upper() + "_SQL"), folder)
