"""Every job that SQL can state is compared with its reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from bytovka.plans import copies, copies_sql, dashboard, dashboard_sql, ingest, ingest_sql, models, models_sql

from .compare import assert_same_rows
from .conftest import duck

CASES = {
    "district_summary": (dashboard.district_summary_report, dashboard_sql.DISTRICT_SUMMARY),
    "data_completeness": (dashboard.completeness_report, dashboard_sql.DATA_COMPLETENESS),
    "serving_cohort": (dashboard.dashboard_cohort, dashboard_sql.SERVING_COHORT),
    "serving_features": (dashboard.dashboard_features, dashboard_sql.SERVING_FEATURES),
    "facet_bounds": (dashboard.slider_bounds, dashboard_sql.FACET_BOUNDS),
    "facet_values": (dashboard.filter_options, dashboard_sql.FACET_VALUES),
    "faceted_search": (dashboard.lift_search, dashboard_sql.FACETED_SEARCH),
    "category_breakdown": (dashboard.condition_and_furnishing_shares, dashboard_sql.CATEGORY_BREAKDOWN),
    "map_points": (dashboard.map_colours, dashboard_sql.MAP_POINTS),
    "heatmap_points": (dashboard.price_heatmap, dashboard_sql.HEATMAP_POINTS),
    "cheapest_listings": (dashboard.cheapest_two_room, dashboard_sql.CHEAPEST_LISTINGS),
    "latest_listings": (dashboard.newest_listings, dashboard_sql.LATEST_LISTINGS),
    "preview_copy": (dashboard.copy_preview, dashboard_sql.PREVIEW_COPY),
    "location_centroids": (dashboard.location_centres, dashboard_sql.LOCATION_CENTROIDS),
    "locate_requests": (models.located_requests, dashboard_sql.LOCATE_REQUESTS),
    "valuation_confidence": (models.valuation_confidence, dashboard_sql.VALUATION_CONFIDENCE),
    "sale_training_features": (models.sale_training_features, models_sql.SALE_TRAINING_FEATURES),
    "rent_training_features": (models.rent_training_features, models_sql.RENT_TRAINING_FEATURES),
    "price_area_points": (models.price_area_points, models_sql.PRICE_AREA_POINTS),
    "top_districts": (models.top_sale_districts, models_sql.TOP_DISTRICTS),
    "top_district_listings": (models.top_district_listings, models_sql.TOP_DISTRICT_LISTINGS),
    "price_distribution": (models.price_distribution, models_sql.PRICE_DISTRIBUTION),
    "flatten_list_pages": (ingest.flatten_list_pages, ingest_sql.FLATTEN_LIST_PAGES),
    "decode_detail_pages": (ingest.decode_detail_pages, ingest_sql.DECODE_DETAIL_PAGES),
    "ingest_sale_runs": (ingest.ingest_sale_runs, ingest_sql.INGEST_SALE_RUNS),
    "ingest_rental_runs": (ingest.ingest_rental_runs, ingest_sql.INGEST_RENTAL_RUNS),
    "ingest_sale_first_pages": (ingest.ingest_sale_first_pages, ingest_sql.INGEST_SALE_FIRST_PAGES),
    "attach_details": (ingest.summaries_with_details, ingest_sql.ATTACH_DETAILS),
    "listing_links": (ingest.listing_links, ingest_sql.LISTING_LINKS),
    "listing_unit_prices": (ingest.listing_unit_prices, ingest_sql.LISTING_UNIT_PRICES),
    "listing_locations": (ingest.listing_locations, ingest_sql.LISTING_LOCATIONS),
    "quarantine_listings": (ingest.quarantined_summaries, ingest_sql.QUARANTINE_LISTINGS),
    "sale_attribute_fields": (ingest.sale_attribute_fields, ingest_sql.SALE_ATTRIBUTE_FIELDS),
    "rental_attribute_fields": (ingest.rental_attribute_fields, ingest_sql.RENTAL_ATTRIBUTE_FIELDS),
    "merged_listing_state": (ingest.merged_listing_state, ingest_sql.MERGED_LISTING_STATE),
    "copy_listing_tables": (copies.copy_tables, copies_sql.COPY_LISTING_TABLES),
    "reconcile_append_copy": (copies.append_and_reconcile, copies_sql.RECONCILE_APPEND_COPY),
    "conform_loose_copy": (copies.conform_round_trip, copies_sql.CONFORM_LOOSE_COPY),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, tables_dir, duck_sf, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir), duck_sf, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)
