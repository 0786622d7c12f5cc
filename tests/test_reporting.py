"""Check that reports over a deployment's stored tables match the reference SQL over the source log."""

from datetime import timedelta

import pytest

from runlens.plans.refresh import incremental_refresh
from runlens.plans.reporting import REPORTS
from runlens.queries.inputs import AS_OF, Inputs
from runlens.queries.sql import build_statement
from runlens.settings import Settings
from runlens.sources.store import Store
from tests.comparison import assert_matches


@pytest.fixture(scope="module")
def deployment(spark, source_dir, tmp_path_factory):
    full_history_settings = Settings(lookback=timedelta(days=365))
    store = Store(
        spark, str(tmp_path_factory.mktemp("deployment")), "week", full_history_settings
    )
    inputs = Inputs(spark, source_dir)
    incremental_refresh(store, inputs.log(), inputs.advisor(), AS_OF)
    return store


@pytest.mark.parametrize("name", REPORTS)
def test_stored_report_matches_reference_sql(deployment, duck, name):
    assert_matches(REPORTS[name](deployment, AS_OF), duck.sql(build_statement(name)))
