"""Feed payload shapes, quarantine reasons and the station merge."""

from datetime import datetime

from fleetlens.operators import ingest as ing
from fleetlens.sources import feeds
from fleetlens.sources.tables import OBSERVATIONS, PAYLOADS, STATIONS

T = datetime(2026, 6, 7, 23, 52)

# Made-up feed responses for the test, one per shape plus broken ones.
BODIES = [
    (1, 0, "free_bike_status", '{"data":{"bikes":[{"bike_id":"0101","lat":52.5,"lon":13.4},'
                               '{"bike_id":"x","lat":52.5,"lon":13.4},{"lat":52.5,"lon":13.4},'
                               '{"bike_id":"102","lat":null,"lon":13.4}]}}'),
    (2, 1, "booking_proposals", '{"items":[{"rentalObject":{"providerRentalObjectId":202},'
                                '"position":{"coordinates":[13.41,52.51]}},'
                                '{"rentalObject":{"providerRentalObjectId":0},"position":{"coordinates":[13.4,52.5]}},'
                                '{"rentalObject":{"providerRentalObjectId":""},"position":{"coordinates":[13.4,52.5]}}]}'),
    (3, 1, "booking_proposals", '{"size":0}'),
    (4, 2, "nearby_bikes", '{"code":0,"bike":[{"distId":"A8610000000970","distX":13.35,"distY":52.45}]}'),
    (5, 2, "nearby_bikes", '{"code":5,"bike":[{"distId":"A861","distX":13.35,"distY":52.45}]}'),
    (6, 3, "map_view", '{"data":{"attributes":{"bikes":[{"id":"ab1","attributes":{"latitude":52.4,"longitude":13.3}}]}}}'),
    (7, 0, "free_bike_status", '<html>502 Bad Gateway</html>'),
    (8, 0, "free_bike_status", '{"data":{"bikes":[{"bike_id":"101","lat":52.6,"lon":13.5}]}}'),
    (9, 9, "free_bike_status", '{"data":{"bikes":[{"bike_id":"7","lat":52.6,"lon":13.5}]}}'),
]


def payloads(spark, bodies=BODIES):
    return spark.createDataFrame([(i, p, f, T, T, b) for i, p, f, b in bodies], PAYLOADS)


def test_vehicle_items_and_new_rows(spark):
    items = feeds.vehicle_items(payloads(spark))
    reasons = sorted((r.feed, r.reason) for r in items.filter("reason is not null").collect())
    assert ("free_bike_status", "not_integer_id") in reasons and ("free_bike_status", "missing_id") in reasons
    assert ("free_bike_status", "null_coordinate") in reasons and ("free_bike_status", "unparseable_body") in reasons
    assert reasons.count(("booking_proposals", "zero_or_empty_id")) == 2
    assert ("nearby_bikes", "error_response") in reasons
    providers = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c"), (3, "d")], "provider_id int, name string")
    history = spark.createDataFrame([(5, "202", 1, T, 52.0, 13.0)], OBSERVATIONS)
    fresh, rejected = ing.new_sightings(items, providers, history)
    got = sorted((r.provider_id, r.vehicle_id, r.lat, r.lon) for r in fresh.collect())
    # Vehicle 101 comes from payload 1 (lowest id), not payload 8; 202 is already stored.
    assert got == [(0, "101", 52.5, 13.4), (2, "8610000000970", 52.45, 13.35), (3, "ab1", 52.4, 13.3)]
    assert rejected.filter("reason = 'unknown_provider'").count() == 1
    new = ing.assign_ids(fresh.checkpoint(), history)
    assert min(r.obs_id for r in new.collect()) > 5
    assert len({r.obs_id for r in new.collect()}) == 3


def test_station_merge_is_idempotent(spark):
    stations = spark.createDataFrame([(1000, 52.5, 13.4, datetime(2026, 5, 1), datetime(2026, 5, 2), "Old", "7000", 10)],
                                     STATIONS)
    body = ('{"data":{"stations":[{"station_id":"1000","name":"New","lat":1.0,"lon":2.0},'
            '{"station_id":"2000","name":" Padded ","short_name":"7001","lat":52.6,"lon":13.5,"capacity":5},'
            '{"station_id":"abc","name":"Bad","lat":52.6,"lon":13.5}]}}')
    p = spark.createDataFrame([(1, 0, "station_information", T, T, body)], PAYLOADS)
    listings = feeds.station_listings(p)
    once = ing.merge_stations(stations, listings)
    rows = {r.station_id: r for r in once.collect()}
    assert rows[1000].name == "Old" and rows[1000].last_listed == T and rows[1000].lat == 52.5
    assert rows[2000].name == " Padded " and rows[2000].first_listed == T and rows[2000].capacity == 5
    assert set(rows) == {1000, 2000}
    twice = ing.merge_stations(once, listings)
    assert sorted(once.collect()) == sorted(twice.collect())
