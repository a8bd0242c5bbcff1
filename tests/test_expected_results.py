"""Test every exact-result query against its reference SQL on typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tallyforge.catalog import QUERIES
from tests.comparison import assert_matches_sql

# These queries return estimates or fitted models; other test modules verify their guarantees.
QUERIES_WITHOUT_SQL = {
    "approx_active_players",
    "approx_median_imputation",
    "approx_wallet_quantiles",
    "crm_call_plan",
    "crm_doctor_segments",
    "crm_grouping_silhouette",
    "crm_segment_dashboard",
    "crm_segment_fit",
    "crm_segment_profiles",
    "crm_select_segment_count",
    "game_first_offer_targets",
    "game_lifetime_value_model",
    "game_payer_model_report",
    "game_payer_odds_ratios",
    "game_payer_scores",
    "game_play_styles",
    "game_stratified_split",
    "market_valuation_bootstrap",
}

EXPORTED_FACTS = {
    "crm_star_export": "FACT_SCRIPTS",
    "game_star_export": "FACT_DAILY",
    "market_star_export": "FACT_MONTHLY",
}


def expected_sql(name):
    """Return the reference SQL for a query, e.g. ``PRIMARY_REP`` for ``crm_primary_rep``."""
    package = QUERIES[name].__module__.removesuffix(".queries")
    constant_name = EXPORTED_FACTS.get(name, name.partition("_")[2].upper())
    return getattr(import_module(f"{package}.expected_sql"), constant_name)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases in a thread pool, since a single case leaves most cores idle."""

    def check_query(name, data_dir):
        assert_matches_sql(QUERIES[name](spark, data_dir), expected_sql(name), data_dir)

    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, dataset): pool.submit(
            check_query, name, request.getfixturevalue(f"{dataset}_dir")
        )
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
@pytest.mark.parametrize("data", ["sample", "awkward", "degenerate", "empty"])
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
