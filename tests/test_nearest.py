"""The nearest points agree with comparing every pair, also around the poles and longitude 180."""

import math
import random

from plinth.operators.nearest import nearest_points
from plinth.plans import transit
from tests.oracle import assert_matches_sql


def test_nearest_service_matches_sql(spark, data_root):
    for scale in ("sf0.01", "sf0.1"):
        folder = f"{data_root}/{scale}"
        assert_matches_sql(transit.transit_nearest_service_job(spark, folder), transit.TRANSIT_NEAREST_SERVICE_SQL, folder)


def _metres(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def test_anywhere_on_earth(spark, tmp_path):
    rng = random.Random(8)

    def spot():
        return rng.choice([(rng.uniform(-90, 90), rng.uniform(-180, 180)), (rng.uniform(89.9, 90), rng.uniform(-180, 180)),
                           (rng.uniform(-0.01, 0.01), rng.choice([-1, 1]) * rng.uniform(179.99, 180)), (37.5, 127.0)])

    points = [(n, rng.choice("ab"), *spot()) for n in range(150)] + [(500, "c", 0.0, 180.0), (400, "c", 0.0, -180.0)]
    places = [(n, *spot()) for n in range(60)]
    got = {(r.place, r.kind): r for r in nearest_points(
        spark.createDataFrame(places, "place int, latitude double, longitude double"),
        spark.createDataFrame(points, "point int, kind string, latitude double, longitude double"),
        "place", "point", "kind", str(tmp_path / "cubes")).collect()}
    assert len(got) == len(places) * 3
    for place, *at in places:
        for kind in "abc":
            away = {p[0]: _metres(at, p[2:]) for p in points if p[1] == kind}
            least = min(away.values())
            found = got[place, kind]
            assert abs(found.metres - least) < 1e-3
            assert found.nearest_id == min(n for n, metres in away.items() if metres <= least + 0.001)
