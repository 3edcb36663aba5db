"""Each job equals its DuckDB reference SQL over the sf0.01 tables and the odd-rows tables."""

import pytest

from kontor.plans import ingest, noise, reports, staging
from tests.oracle import assert_same, duck_connection

CASES = [
    (staging.stage_customers_a, staging.STAGE_CUSTOMERS_A_SQL),
    (staging.stage_customers_b, staging.STAGE_CUSTOMERS_B_SQL),
    (staging.stage_customers_c, staging.STAGE_CUSTOMERS_C_SQL),
    (staging.union_customers, staging.UNION_CUSTOMERS_SQL),
    (staging.stage_contracts, staging.STAGE_CONTRACTS_SQL),
    (staging.normalize_nulls, staging.NORMALIZE_NULLS_SQL),
    (staging.parse_amount_de, staging.PARSE_AMOUNT_DE_SQL),
    (staging.normalize_codes, staging.NORMALIZE_CODES_SQL),
    (reports.contract_portfolio, reports.CONTRACT_PORTFOLIO_SQL),
    (reports.top_customers_by_contract_value, reports.TOP_CUSTOMERS_BY_CONTRACT_VALUE_SQL),
    (reports.contracts_per_customer_histogram, reports.CONTRACTS_PER_CUSTOMER_HISTOGRAM_SQL),
    (reports.customers_without_contracts, reports.CUSTOMERS_WITHOUT_CONTRACTS_SQL),
    (reports.orphan_contracts, reports.ORPHAN_CONTRACTS_SQL),
    (reports.repeated_raw_rows, reports.REPEATED_RAW_ROWS_SQL),
    (reports.delivery_lateness, reports.DELIVERY_LATENESS_SQL),
    (reports.profile_columns, reports.PROFILE_COLUMNS_SQL),
    (reports.check_quality, reports.CHECK_QUALITY_SQL),
    (reports.build_match_truth, reports.BUILD_MATCH_TRUTH_SQL),
    (reports.match_truth_summary, reports.MATCH_TRUTH_SUMMARY_SQL),
    (noise.inject_typos, noise.INJECT_TYPOS_SQL),
    (noise.inject_missing, noise.INJECT_MISSING_SQL),
    (noise.inject_case_noise, noise.INJECT_CASE_NOISE_SQL),
    (noise.vary_street_suffix, noise.VARY_STREET_SUFFIX_SQL),
    (noise.split_with_overlap, noise.SPLIT_WITH_OVERLAP_SQL),
    (noise.assign_source_ids, noise.ASSIGN_SOURCE_IDS_SQL),
    (noise.inject_duplicates, noise.INJECT_DUPLICATES_SQL),
    (noise.assign_daily_batches, noise.ASSIGN_DAILY_BATCHES_SQL),
    (noise.export_customers, noise.EXPORT_CUSTOMERS_SQL),
    (noise.export_contracts, noise.EXPORT_CONTRACTS_SQL),
    (ingest.list_landed_files, ingest.LIST_LANDED_FILES_SQL),
    (ingest.land_raw_files, ingest.LAND_RAW_FILES_SQL),
]


@pytest.fixture(scope="module")
def duck_sf(sf):
    return duck_connection(sf)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck_connection(odd)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, duck_sf, job, sql):
    assert_same(job(spark, sf), duck_sf, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)
