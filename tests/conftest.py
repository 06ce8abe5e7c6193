"""Shared fixtures: one local Spark session and the folder holding the table sets."""

from __future__ import annotations

import importlib
import os

import pytest

from niaga.session import build_session

JOB_MODULES = (
    "niaga.plans.sales.jobs", "niaga.plans.sales.trends", "niaga.plans.sales.advice",
    "niaga.plans.sales.features", "niaga.plans.quality.jobs", "niaga.plans.forms.jobs",
    "niaga.plans.finance.jobs", "niaga.plans.storage.jobs", "niaga.plans.exports.jobs",
    "niaga.plans.marketplace.jobs", "niaga.plans.web.jobs", "niaga.plans.streams.jobs", "niaga.plans.holdings.jobs",
)


def find_job(name: str):
    """The job function called ``name`` in the plan modules."""
    for mod_name in JOB_MODULES:
        try:
            mod = importlib.import_module(mod_name)
        except ModuleNotFoundError:
            continue
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    return None


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="niaga-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]
