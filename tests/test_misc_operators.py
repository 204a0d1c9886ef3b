"""Discriminant projection, sensor repair, file readers and prompt rendering on test-built inputs."""

import json
import random

import numpy as np
from pyspark.sql import functions as F

from plinth.operators import text
from plinth.sources import files


def test_first_available_and_json_records(spark, tmp_path):
    # a made-up Korean CSV written in the legacy charset for the test
    legacy = tmp_path / "legacy.csv"
    legacy.write_bytes("이름,값\n가나,1\n다라,2\n".encode("cp949"))
    df = files.read_first_available(spark, [str(tmp_path / "missing.csv"), str(legacy)])
    assert df.columns == ["이름", "값"] and [r[0] for r in df.orderBy("값").collect()] == ["가나", "다라"]
    # long made-up files: one whose first Korean text comes late, one in UTF-8 with Korean all over
    late = tmp_path / "late.csv"
    late.write_bytes(b"a,b\n" + b"x,1\n" * 30_000 + "가나,2\n".encode("cp949"))
    assert files.read_first_available(spark, [str(late)]).where("b = 2").first()["a"] == "가나"
    long = tmp_path / "long.csv"
    long.write_bytes(("a,b\n" + "가나다,1\n" * 30_000).encode())
    assert files.read_first_available(spark, [str(long)]).where("a = '가나다'").count() == 30_000
    utf = tmp_path / "utf.csv"
    utf.write_bytes("﻿a,b\n1,2\n".encode("utf-8"))
    assert files.read_first_available(spark, [str(utf)]).columns == ["a", "b"]
    recs = spark.createDataFrame([("p1", "x", 0.5), ("p1", "y", 0.2), ("p2", "z", 1.0)], "pid string, name string, p double")
    out = files.write_json_records(recs, str(tmp_path / "recs"), "pid")
    back = files.read_json_records(spark, out)
    assert sorted(tuple(r) for r in back.select("pid", "name", "p").collect()) == sorted(tuple(r) for r in recs.collect())
    arrays = tmp_path / "arrays"
    arrays.mkdir()
    # made-up stored responses for the test, one array of records per product
    (arrays / "P100.json").write_text(json.dumps([{"persona_id": "a", "w": 1.0}, {"persona_id": "b", "w": 2.0}]))
    (arrays / "P200.json").write_text("[]")
    got = files.read_json_arrays(spark, str(arrays), "persona_id string, w double", key="product_id")
    rows = sorted((r.product_id, r.persona_id) for r in got.collect())
    assert rows == [("P100", "a"), ("P100", "b"), ("P200", None)]


def test_render_prompts(spark):
    df = spark.createDataFrame([("q1", "mc", "law", "What?"), ("q2", "open", "math", "Why?"), ("q3", "other", "x", "?")],
                               "ID string, form string, cat string, stem string")
    templates = spark.createDataFrame([("mc", "law", "Law examples:\n{examples}\nQ: {stem}"),
                                       ("open", None, "Answer {ID}: {record}")], "form string, category string, template string")
    examples = spark.createDataFrame([("law", 2, "second"), ("law", 1, "first")], "category string, n int, text string")
    got = {r.ID: r.prompt for r in text.render_prompts(df, templates, "form", "cat", examples, ["ID", "stem"]).collect()}
    assert got["q1"] == "Law examples:\n1. first\n2. second\nQ: What?"
    assert got["q2"] == 'Answer q2: {"ID":"q2","stem":"Why?"}'
    assert got["q3"] is None
