"""Trial logs, question prompts and stored cleaning states, against SQL and values worked out by hand."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from plinth.plans import clicks, questions, trials
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trial_logs_and_word_codes_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(trials.model_best_per_family(spark, data_dir), trials.MODEL_BEST_PER_FAMILY_SQL, data_dir)
    assert_matches_sql(trials.model_settings_registry(spark, data_dir), trials.MODEL_SETTINGS_REGISTRY_SQL, data_dir)
    if folder != "odd":
        assert_matches_sql(questions.question_word_encoding(spark, data_dir), questions.QUESTION_WORD_ENCODING_SQL, data_dir)


def test_prompts(spark, tmp_path):
    rows = [("a", "대출 금리는?\n1 높다\n 2 낮다 "), ("b", "  해킹이란?\n1 줄")]
    spark.createDataFrame(rows, "ID string, Question string").write.parquet(str(tmp_path / "exam_questions.parquet"))
    found = {r.ID: (r.category, r.prompt) for r in questions.question_render_prompts(spark, str(tmp_path)).collect()}
    assert found == {
        "a": ("finance", "당신은 금융분석가입니다.\n정답 선택지 번호만 출력하세요.\n\n질문: 대출 금리는?\n선택지:\n1 높다\n2 낮다\n\n답변:"),
        "b": ("security", "당신은 사이버보안 전문가입니다.\n정확하고 간략하게 설명하세요.\n\n질문:   해킹이란?\n1 줄\n\n답변:")}


def test_profile_cleaning(spark, small_dir, tmp_path):
    rows = {r.ID: r for r in clicks.impressions_profile_cleaning(spark, small_dir, str(tmp_path)).collect()}
    source = spark.read.parquet(f"{small_dir}/impressions.parquet").toPandas().set_index("ID")
    assert len(rows) == len(source) and "feat_10" not in next(iter(rows.values())).asDict()
    fit = source[source["clicked"].notna()].astype({f: float for f in clicks.FEATS})
    wanted = {"feat_1": (None, 50, fit["feat_1"].mean()), "feat_2": (1, 100, fit["feat_2"].median()), "feat_3": (2, None, fit["feat_3"].min()),
              "feat_5": (-10, 10, 2.5), "feat_6": (-15, None, fit["feat_6"].max()), "feat_9": (0, None, 0), "feat_11": (None, 200, fit["feat_11"].median())}
    for feature, (low, high, fill) in wanted.items():
        values = source[feature].astype(float).clip(low, high).fillna(fill)
        assert np.allclose(values, [rows[i][feature] for i in source.index]), feature
    rules = spark.read.parquet(str(tmp_path / "rules")).orderBy("step").collect()
    assert [(r.column, r.action) for r in rules[:3]] == [("feat_1", "clip"), ("feat_1", "fillna_mean"), ("feat_2", "clip")]


def test_stored_click_state_outlives_new_labels(spark, small_dir, tmp_path):
    source, out = str(tmp_path / "src"), str(tmp_path / "out")
    rows = spark.read.parquet(f"{small_dir}/impressions.parquet")
    rows.write.parquet(f"{source}/impressions.parquet")
    first = sorted(clicks.click_cleaning_state_job(spark, source, out).collect())
    rows.where("clicked IS NOT NULL").withColumns({"gender": F.lit("0"), "feat_1": F.lit(1e9).cast("float")}).write.mode("append").parquet(
        f"{source}/impressions.parquet")
    assert sorted(clicks.click_cleaning_state_job(spark, source, out).collect()) == first
    levels = sorted({r.gender for r in rows.where("clicked IS NOT NULL AND gender IS NOT NULL").collect()})
    gender = {r.ID: r.gender for r in rows.where("clicked IS NULL").collect()}
    assert all(r.gender == (levels.index(gender[r.ID]) if gender[r.ID] in levels else -1) for r in first)
