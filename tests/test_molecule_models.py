"""Molecule model jobs: out-of-fold honesty and the blend and stack quality laws."""

import json
from plinth.plans import molecules as m


def test_a_rejected_run_keeps_no_files(spark, small_dir, tmp_path):
    m.molecule_ensemble_job(spark, small_dir, out_dir=str(tmp_path / "out"), accept_score=1.1).count()
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["runs"]


def test_descriptor_rankings_match_pandas(spark, sf_dir):
    import numpy as np

    d = m.molecule_descriptors(spark, sf_dir).toPandas()
    mol = spark.read.parquet(f"{sf_dir}/molecules.parquet").select("ID", "Inhibition").toPandas()
    j = mol.dropna(subset=["Inhibition"]).merge(d, left_on="ID", right_on="graph_id")
    cols = [c for c in d.columns if c != "graph_id"]
    got = {r.feature: r for r in m.molecule_target_correlation(spark, sf_dir).collect()}
    for c in cols:
        x, y = j[c].astype(float), j["Inhibition"].astype(float)
        want = 0.0 if x.std(ddof=0) == 0 else float(np.corrcoef(x, y)[0, 1])
        assert abs(got[c].r - want) < 1e-9, c
    assert sorted(r.rank for r in got.values()) == list(range(1, len(cols) + 1))
    order = j.sort_values(["Inhibition", "ID"]).reset_index(drop=True)
    k = int(len(order) * 0.2)
    tail = {r.feature: r.contrast for r in m.molecule_tail_contrast(spark, sf_dir).collect()}
    for c in cols:
        want = order[c].iloc[len(order) - k:].astype(float).mean() - order[c].iloc[:k].astype(float).mean()
        assert abs(tail[c] - want) < 1e-9, c
