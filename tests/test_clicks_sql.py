"""Click-log jobs against DuckDB statements of the same results."""

import pytest

from plinth.plans import clicks as c
from tests.oracle import assert_matches_sql

CASES = [
    (c.impressions_missing_report, c.IMPRESSIONS_MISSING_REPORT_SQL),
    (c.impressions_class_balance, c.IMPRESSIONS_CLASS_BALANCE_SQL),
    (c.impressions_cast_by_type, c.IMPRESSIONS_CAST_BY_TYPE_SQL),
    (c.impressions_rare_to_other, c.IMPRESSIONS_RARE_TO_OTHER_SQL),
    (c.impressions_winsorize, c.IMPRESSIONS_WINSORIZE_SQL),
    (c.impressions_log_rules, c.IMPRESSIONS_LOG_RULES_SQL),
    (c.impression_hash_split, c.IMPRESSION_HASH_SPLIT_SQL),
    (c.impression_seq_token_counts, c.IMPRESSION_SEQ_TOKEN_COUNTS_SQL),
    (c.impressions_feature_vectors, c.IMPRESSIONS_FEATURE_VECTORS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, scale):
    data_dir = f"{data_root}/{scale}"
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
