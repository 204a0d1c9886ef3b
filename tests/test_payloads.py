"""Map-service and route responses parsed into columns and rows."""

import json

from plinth.functions import payloads


def test_json_payloads(spark):
    # made-up service responses for the test
    region = json.dumps({"documents": [{"region_type": "B", "region_2depth_name": "X", "region_3depth_name": "b"},
                                       {"region_type": "H", "region_2depth_name": "Gu", "region_3depth_name": "Dong"}]})
    geo = json.dumps({"documents": [{"x": "127.1", "y": "37.5", "road_address": None},
                                    {"x": "0", "y": "0", "road_address": {"address_name": "later"}}]})
    places = json.dumps({"documents": [
        {"place_name": "A", "road_address_name": "", "address_name": "lot 1", "x": "127", "y": "37", "category_name": "c"},
        {"place_name": "B", "road_address_name": "road 2", "address_name": "lot 2", "x": "128", "y": "38", "category_name": "d"}]})
    df = spark.createDataFrame([(1, region, geo, places), (2, '{"documents": []}', "not json", None)],
                               "k int, region string, geo string, places string")
    regions = {r.k: r.area for r in df.select("k", payloads.region_from_json(df.region).alias("area")).collect()}
    assert regions == {1: "Gu_Dong", 2: None}
    g = {r.k: (r.road_address, r.lat, r.lon) for r in payloads.geocode_from_json(df, "geo").collect()}
    assert g == {1: ("", 37.5, 127.1), 2: (None, None, None)}
    p = [(r.k, r.place_name, r.address) for r in payloads.places_from_json(df, "k", "places").orderBy("place_name").collect()]
    assert p == [(1, "A", "lot 1"), (1, "B", "road 2")]


def test_route_xml(spark):
    # a made-up route-by-station response for the test
    xml = ("<ServiceResult><msgHeader><headerCd>0</headerCd></msgHeader><msgBody>"
           "<itemList><busRouteNm>N13</busRouteNm><routeType>6</routeType></itemList>"
           "<itemList><busRouteNm>740</busRouteNm><routeType>3</routeType></itemList>"
           "</msgBody></ServiceResult>")
    df = spark.createDataFrame([("11001", xml)], "ars_id string, body string")
    got = sorted((r.ars_id, r.route_name, r.route_type) for r in payloads.routes_from_xml(df, "ars_id", "body").collect())
    assert got == [("11001", "740", "3"), ("11001", "N13", "6")]
