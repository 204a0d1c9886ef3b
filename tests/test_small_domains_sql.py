"""Price, survey, transit, question and persona jobs against DuckDB statements."""

import pytest

from plinth.plans import personas, prices, questions, survey, transit
from tests.oracle import assert_matches_sql

CASES = [
    (prices.price_parse_numbers, prices.PRICE_PARSE_NUMBERS_SQL),
    (prices.price_split_adjust, prices.PRICE_SPLIT_ADJUST_SQL),
    (prices.price_fill_incomplete, prices.PRICE_FILL_INCOMPLETE_SQL),
    (prices.price_sliding_windows, prices.PRICE_SLIDING_WINDOWS_SQL),
    (prices.price_standard_scale, prices.PRICE_STANDARD_SCALE_SQL),
    (survey.survey_blood_pressure_band, survey.SURVEY_BLOOD_PRESSURE_BAND_SQL),
    (survey.survey_encode, survey.SURVEY_ENCODE_SQL),
    (survey.survey_kfold, survey.SURVEY_KFOLD_SQL),
    (transit.transit_count_nearby, transit.TRANSIT_COUNT_NEARBY_SQL),
    (transit.transit_within_radius, transit.TRANSIT_WITHIN_RADIUS_SQL),
    (transit.transit_wkt_coordinates, transit.TRANSIT_WKT_COORDINATES_SQL),
    (transit.transit_block_keys, transit.TRANSIT_BLOCK_KEYS_SQL),
    (transit.transit_mobility_job, transit.TRANSIT_MOBILITY_JOB_SQL),
    (questions.question_prompt_job, questions.QUESTION_PROMPT_JOB_SQL),
    (personas.persona_validate_records, personas.PERSONA_VALIDATE_RECORDS_SQL),
    (personas.persona_purchase_scores, personas.PERSONA_PURCHASE_SCORES_SQL),
    (personas.persona_pending_products, personas.PERSONA_PENDING_PRODUCTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, scale):
    data_dir = f"{data_root}/{scale}"
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
