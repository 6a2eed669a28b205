"""Round trips through the file sinks."""

import json
import os
from datetime import datetime

from fleetlens.sources import files, layers


def test_stage_csv_round_trip(spark, tmp_out):
    schema = "id long, ts timestamp_ntz, x double, geometry array<array<double>>, label string"
    rows = [(1, datetime(2026, 5, 4, 1, 2, 3, 456789), 1.5, [[13.4, 52.5], [13.5, 52.6]], "a,b"),
            (2, None, None, None, None)]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(tmp_out, "stage")
    files.write_stage_csv(df, path)
    back = files.read_stage_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)


def test_geojson_collection(spark, tmp_out):
    df = spark.createDataFrame([("s1", "Stop", 52.5, 13.4, 3)], "stop_id string, stop_name string, lat double, "
                                                                "lon double, n_starts long")
    path = os.path.join(tmp_out, "layer")
    files.write_geojson(files.geojson_features(df, files.point_geometry(), ["stop_id", "n_starts"]), path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.startswith("part-"))
    doc = json.loads(text)
    assert doc["type"] == "FeatureCollection"
    assert doc["features"][0]["geometry"]["coordinates"] == [13.4, 52.5]
    assert doc["features"][0]["properties"] == {"stop_id": "s1", "n_starts": 3}


def test_map_layers(spark, tmp_out):
    ring = [[13.1, 52.5], [13.25, 52.5], [13.2, 52.61234567890123], [13.1, 52.5]]
    names = {"gml_id": "a.1", "PLRNAME": "Nord \"Alt\"", "BEZNAME": None}
    areas = [{"type": "Feature", "properties": {"spatial_name": "0101", **names}, "geometry": {"type": "Polygon", "coordinates": [ring]}},
             {"type": "Feature", "properties": {"spatial_name": "0102", **names}, "geometry": {"type": "MultiPolygon", "coordinates": [[ring], [ring, ring]]}}]
    stops = [{"type": "Feature", "properties": {"ID": "007", "Bauwerk Name": " Süd "}, "geometry": {"type": "Point", "coordinates": [13, 52.5]}},
             {"type": "Feature", "properties": {"ID": "008", "Bauwerk Name": ""}, "geometry": None}]
    paths = [os.path.join(tmp_out, name) for name in ("zones.geojson", "stops.geojson", "pois.csv")]
    for path, features in zip(paths, (areas, stops)):
        with open(path, "w") as out:
            json.dump({"type": "FeatureCollection", "features": features}, out, indent=1)
    with open(paths[2], "w") as out:
        out.write('id,name,lat,lon\n1," Kita ""A"",\nHof",52.5,13.4\n2,"",,\n3,,52.1,13.1\n')
    found = {(r.layer, r.feature_id): r[2:] for r in layers.map_layers(spark, *paths).collect()}
    none = (None, None)
    assert found == {
        ("zones", "0101"): ('Nord "Alt"', "a.1", None, *none, [[ring]]),
        ("zones", "0102"): ('Nord "Alt"', "a.1", None, *none, [[ring], [ring, ring]]),
        ("stops", "007"): (" Süd ", *none, 52.5, 13.0, None),
        ("stops", "008"): ("", *none, *none, None),
        ("pois", "1"): (' Kita "A",\nHof', *none, 52.5, 13.4, None),
        ("pois", "2"): ("", *none, *none, None),
        ("pois", "3"): (None, *none, 52.1, 13.1, None),
    }
