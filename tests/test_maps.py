"""Map layers are written as one GeoJSON Feature per line."""

from __future__ import annotations

import json

import pytest

from cuenca.plans import geometry
from cuenca.session import work_dir


@pytest.mark.parametrize("job", [geometry.availability_map, geometry.consumption_map, geometry.feasibility_map, geometry.storage_gap_map])
def test_written_features_hold_the_layer(spark, sf_small, job):
    layer = job(spark, sf_small)
    path = work_dir(spark, "map")
    geometry.write_map(layer, path)
    features = [json.loads(r["value"]) for r in spark.read.text(f"{path}/layer.geojsonl").collect()]
    assert {f["type"] for f in features} == {"Feature"}
    assert sorted(f["properties"]["neighborhood_id"] for f in features) == sorted(r["neighborhood_id"] for r in layer.collect())
    assert all(f["geometry"]["coordinates"] for f in features)
