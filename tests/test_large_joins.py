"""How tables lie in joins and fits: large ones are shuffled, small ones need few tasks."""

import pytest

from plinth.operators import models
from plinth.operators.graphs import convolve, distinct_neighbours
from plinth.plans import clicks


def planned(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_graph_convolution_broadcasts_no_atoms(spark, capsys):
    nodes = spark.createDataFrame([("g", 0, 1.0), ("g", 1, 2.0), ("g", 2, 4.0)], "graph_id string, node_id int, v double")
    edges = spark.createDataFrame([("g", 0, 1), ("g", 1, 2)], "graph_id string, src int, dst int")
    after = convolve(nodes, distinct_neighbours(nodes, edges), ["v"], [], 1)
    assert "Broadcast" not in planned(after, capsys)
    assert {row.node_id: row.v for row in after.collect()} == {0: 3.0, 1: 7.0, 2: 6.0}


class Reached(Exception):
    """Ends a job at its fit; carries the rows that it was to learn from."""


def caught(rows, *args, **options):
    raise Reached(rows)


def test_click_fit_learns_from_stored_rows(spark, small_dir, monkeypatch, capsys):
    monkeypatch.setattr(models, "fit_gbt_classifier", caught)
    with pytest.raises(Reached) as reached:
        clicks.click_model_job(spark, small_dir)
    assert "Join" not in planned(reached.value.args[0], capsys)
