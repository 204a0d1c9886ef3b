"""Edge tables, token encodings, blend searches and fallback scoring on test-built frames."""

import math
import random
from collections import Counter

from plinth.operators import graphs, text


def test_edge_features_and_adjacency(spark):
    bonds = spark.createDataFrame([("g", 0, 1, 1.5, True, None, "STEREOE"), ("g", 1, 2, 2.0, None, True, "STEREONONE")],
                                  "graph_id string, src int, dst int, bond_order double, conjugated boolean, "
                                  "in_ring boolean, stereo string")
    got = [r.asDict() for r in graphs.edge_features(bonds).orderBy("src").collect()]
    assert (got[0]["conjugated"], got[0]["in_ring"], got[0]["stereo_e"], got[0]["stereo_none"]) == (1, 0, 1, 0)
    assert (got[1]["conjugated"], got[1]["in_ring"], got[1]["stereo_none"]) == (0, 1, 1)
    adj = spark.createDataFrame([("g", [[0, 1, 0], [1, 0, 1], [0, 1, 0]], [[0.0, 1.5, 0.0], [1.5, 0.0, 2.0], [0.0, 2.0, 0.0]]),
                                 ("h", [[0]], [[0.0]])], "gid string, adj array<array<int>>, w array<array<double>>")
    e = sorted((r.gid, r.src, r.dst, r.weight) for r in graphs.adjacency_to_edges(adj, "gid", "adj", "w").collect())
    assert e == [("g", 0, 1, 1.5), ("g", 1, 0, 1.5), ("g", 1, 2, 2.0), ("g", 2, 1, 2.0)]


def test_token_and_word_encodings(spark):
    fit = spark.createDataFrame([(1, ["b", "a"]), (2, ["c"]), (3, [])], "id int, toks array<string>")
    df = spark.createDataFrame([(1, ["a", "zz", "c", "a"]), (2, []), (3, None)], "id int, toks array<string>")
    got = {r.id: r.toks_idx for r in text.encode_tokens(fit, df, "id", "toks").collect()}
    assert got[1] == [0, -1, 2, 0] and got[2] == [] and got[3] in (None, [])
    # made-up sentences for the test
    docs = [(1, "The cat, the DOG."), (2, "a dog; a cat! the end"), (3, "")]
    d = spark.createDataFrame(docs, "id int, body string")
    enc = {r.id: r.body_ids for r in text.encode_words(d, d, "id", "body").collect()}
    words = [w for _, t in docs for w in "".join(c if c.isalnum() else " " for c in t.lower()).split()]
    rank = {w: i + 1 for i, (w, _) in enumerate(sorted(Counter(words).items(), key=lambda kv: (-kv[1], kv[0])))}
    assert enc[1] == [0, 0] + [rank[w] for w in ["the", "cat", "the", "dog"]]
    assert enc[2] == [rank[w] for w in ["a", "dog", "a", "cat", "the", "end"]]
    assert enc[3] == [0] * 6


def _score(ys, ps):
    n = len(ys)
    rmse = math.sqrt(sum((p - y) ** 2 for p, y in zip(ps, ys)) / n)
    my, mp = sum(ys) / n, sum(ps) / n
    cov = sum((y - my) * (p - mp) for y, p in zip(ys, ps)) / n
    vy, vp = sum((y - my) ** 2 for y in ys) / n, sum((p - mp) ** 2 for p in ps) / n
    r = cov / math.sqrt(vy * vp) if vy > 1e-12 and vp > 1e-12 else 0.0
    return 0.5 * (1 - min(rmse / (max(ys) - min(ys)), 1)) + 0.5 * min(max(r, 0), 1)
