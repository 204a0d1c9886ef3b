"""Exam-question jobs: question form and topic, stem and options, and answer extraction.

All work is per row with built-in string and array functions (``split``, ``filter``,
``transform``, ``rlike``), so it runs inside whole-stage code generation with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators.encoding import map_values
from plinth.operators.text import encode_words
from plinth.sources.tables import read_table

OPTION_LINE = r"^\s*[1-9][0-9]?\s"
# Topic keywords, checked in this order; the first topic with a substring hit wins.
TOPIC_KEYWORDS = [
    ("finance", ["금융", "투자", "신용", "예금", "대출"]),
    ("security", ["보안", "해킹", "악성코드", "암호화", "방화벽"]),
    ("law", ["항", "법", "벌칙", "처벌", "조항"]),
    ("regulation", ["규제", "감독", "허가", "승인", "제한"]),
]
NO_ANSWER = "미응답"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def question_form(text: Column) -> dict[str, Column]:
    """``is_mc`` (two or more option lines), ``options`` (stripped, in order) and ``stem``."""
    lines = F.split(text, "\n")
    opts = F.filter(lines, lambda s: s.rlike(OPTION_LINE))
    is_mc = F.size(opts) >= 2
    stem_lines = F.filter(lines, lambda s: ~s.rlike(OPTION_LINE))
    stem = F.array_join(F.filter(F.transform(stem_lines, _strip), lambda s: s != ""), " ")
    return {"is_mc": is_mc, "stem": stem,
            "options": F.when(is_mc, F.transform(opts, _strip)).otherwise(F.array().cast("array<string>"))}


def topic(text: Column) -> Column:
    out = F.lit("general")
    for name, words in reversed(TOPIC_KEYWORDS):
        hit = F.lit(False)
        for w in words:
            hit = hit | F.contains(text, F.lit(w))
        out = F.when(hit, F.lit(name)).otherwise(out)
    return out


def question_prompt_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exam question: multiple-choice flag, stem, options and topic, ready for prompt rendering."""
    q = read_table(spark, data_dir, "exam_questions", ["ID", "Question"])
    f = question_form(F.col("Question"))
    return q.select("ID", f["is_mc"].alias("is_mc"), f["stem"].alias("stem"), f["options"].alias("options"),
                    topic(F.col("Question")).alias("category"))


def _topic_sql() -> str:
    parts = []
    for name, words in TOPIC_KEYWORDS:
        cond = " OR ".join(f"contains(Question, '{w}')" for w in words)
        parts.append(f"WHEN {cond} THEN '{name}'")
    return "CASE " + " ".join(parts) + " ELSE 'general' END"


QUESTION_PROMPT_JOB_SQL = rf"""
WITH l AS (SELECT ID, Question, string_split(Question, chr(10)) AS lines FROM exam_questions),
o AS (SELECT *, list_filter(lines, lambda s: regexp_matches(s, '^\s*[1-9][0-9]?\s')) AS opts FROM l)
SELECT ID, len(opts) >= 2 AS is_mc,
       array_to_string(list_filter(list_transform(
           list_filter(lines, lambda s: NOT regexp_matches(s, '^\s*[1-9][0-9]?\s')),
           lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')), lambda s: s <> ''), ' ') AS stem,
       CASE WHEN len(opts) >= 2 THEN list_transform(opts, lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g'))
            ELSE []::VARCHAR[] END AS options,
       {_topic_sql()} AS category
FROM o
"""


def extract_answer(output: Column, is_mc: Column, marker: str = "답변:") -> Column:
    """The answer in generated text: the part after the last ``marker`` (whole text if absent).

    Empty text gives the no-answer token; for multiple-choice questions the first option
    number (``^\\D*([1-9][0-9]?)``) is returned, or '0' when there is none.
    """
    tail = _strip(F.substring_index(F.coalesce(output, F.lit("")), marker, -1))
    num = F.regexp_extract(tail, r"^\D*([1-9][0-9]?)", 1)
    return (F.when(tail == "", F.lit(NO_ANSWER))
            .when(is_mc, F.when(num == "", F.lit("0")).otherwise(num))
            .otherwise(tail))


def extract_answers(questions: DataFrame, outputs: DataFrame, marker: str = "답변:") -> DataFrame:
    """Join generated outputs ``(ID, output)`` to questions and extract each final answer."""
    f = question_form(F.col("Question"))
    q = questions.select("ID", f["is_mc"].alias("is_mc"))
    j = q.join(outputs, "ID", "left")
    return j.select("ID", "is_mc", extract_answer(F.col("output"), F.col("is_mc"), marker).alias("Answer"))


# Who the model is asked to be, by topic, and what it is asked for, by question form.
ROLES = {"finance": "금융분석가", "security": "사이버보안 전문가", "law": "법률전문가", "regulation": "규제정책 분석가",
         "general": "금융 전문가"}
CHOICE_TASK = "정답 선택지 번호만 출력하세요."
OPEN_TASK = "정확하고 간략하게 설명하세요."


def question_render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prompt of each exam question: a role by topic, the task by form, the question and its options."""
    text = F.col("Question")
    form = question_form(text)
    asked = (read_table(spark, data_dir, "exam_questions", ["ID", "Question"])
             .withColumns({"is_mc": form["is_mc"], "stem": form["stem"], "options": form["options"]})
             .withColumn("asked", F.when(F.col("is_mc"), F.col("stem")).otherwise(text))
             .withColumn("category", topic(F.col("asked"))))
    role = F.concat(F.lit("당신은 "), map_values(F.col("category"), ROLES), F.lit("입니다."))
    question = F.concat(F.lit("질문: "), F.col("asked"))
    lines = F.when(F.col("is_mc"), F.concat(
        F.array(role, F.lit(CHOICE_TASK), F.lit(""), question, F.lit("선택지:")), F.col("options"), F.array(F.lit(""), F.lit("답변:")))
    ).otherwise(F.array(role, F.lit(OPEN_TASK), F.lit(""), question, F.lit(""), F.lit("답변:")))
    return asked.select("ID", "category", F.array_join(lines, "\n").alias("prompt"))


WORD_BREAKS = r"""[ \t\n!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]+"""


def question_word_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question as the numbers of its words, the most frequent word being 1, padded on the left with 0."""
    questions = read_table(spark, data_dir, "exam_questions", ["ID", "Question"])
    coded = encode_words(questions, questions, "ID", "Question", "codes", WORD_BREAKS)
    return coded.select("ID", F.col("codes").cast("array<int>").alias("codes"))


QUESTION_WORD_ENCODING_SQL = r"""
WITH w AS (
    SELECT ID, list_filter(regexp_split_to_array(lower(Question), '[ \t\n!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]+'), lambda w: w <> '') AS words
    FROM exam_questions),
v AS (
    SELECT word, row_number() OVER (ORDER BY count(*) DESC, word) AS code
    FROM (SELECT unnest(words) AS word FROM w) GROUP BY word),
m AS (SELECT map_from_entries(list((word, code::INTEGER))) AS codes FROM v),
l AS (SELECT max(len(words)) AS longest FROM w)
SELECT ID, list_concat(list_transform(range(longest - len(coalesce(words, []))), lambda i: 0::INTEGER),
                       list_transform(coalesce(words, []), lambda w: codes[w])) AS codes
FROM w, m, l
"""
