"""Molecule jobs against DuckDB statements of the same results."""

import pytest

from plinth.plans import molecules as m
from tests.oracle import assert_matches_sql

CASES = [
    (m.molecule_quarantine, m.MOLECULE_QUARANTINE_SQL),
    (m.molecule_descriptors, m.MOLECULE_DESCRIPTORS_SQL),
    (m.molecule_node_features, m.MOLECULE_NODE_FEATURES_SQL),
    (m.molecule_directed_edges, m.MOLECULE_DIRECTED_EDGES_SQL),
    (m.molecule_composition_formula, m.MOLECULE_COMPOSITION_FORMULA_SQL),
    (m.molecule_padded_adjacency, m.MOLECULE_PADDED_ADJACENCY_SQL),
    (m.molecule_neighbour_mean, m.MOLECULE_NEIGHBOUR_MEAN_SQL),
    (m.molecule_pool_graph, m.MOLECULE_POOL_GRAPH_SQL),
    (m.molecule_node_sequence, m.MOLECULE_NODE_SEQUENCE_SQL),
    (m.molecule_char_encoding, m.MOLECULE_CHAR_ENCODING_SQL),
    (m.molecule_voxel_occupancy, m.MOLECULE_VOXEL_OCCUPANCY_SQL),
    (m.molecule_induced_subgraph, m.MOLECULE_INDUCED_SUBGRAPH_SQL),
    (m.molecule_drop_correlated, m.MOLECULE_DROP_CORRELATED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, scale):
    data_dir = f"{data_root}/{scale}"
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
