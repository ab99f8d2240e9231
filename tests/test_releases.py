"""Releases: readers see whole ones only, and the manifest accounts for every raw row."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from cuenca.plans import inputs, profile, release
from cuenca.session import work_dir
from cuenca.sources.releases import finish_release, latest, read_released, start_release

MEASURES = {
    "readings": (["reading_id"], "loaded_at", lambda r: (r["volume_l"] or 0) < 0 or (r["use_type"] or "").strip().lower() not in ("residential", "non_residential", "mixed")),
    "drought": (["municipality_id", "observed_on"], "published_at", lambda r: False),
}


def test_an_unfinished_release_is_never_seen(spark):
    target = work_dir(spark, "releases")
    assert latest(spark, target) is None
    with pytest.raises(FileNotFoundError):
        read_released(spark, target, "t")
    for n in (1, 2):
        folder = start_release(target)
        spark.range(n).write.parquet(f"{folder}/t")
        assert n == 1 or read_released(spark, target, "t").count() == 1
        finish_release(spark, target, folder)
        assert read_released(spark, target, "t").count() == n
    spark.range(9).write.parquet(f"{start_release(target)}/t")  # a run that broke off before it finished
    assert read_released(spark, target, "t").count() == 2 and latest(spark, target)[0] == 2


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_manifest_accounts_for_every_row(spark, tables):
    root, target = os.path.join(os.environ["TEST_DATA_DIR"], tables), work_dir(spark, "dataset")
    manifest = {r["table_name"]: r.asDict() for r in release.publish_clean_dataset(spark, root, target).collect()}
    assert list(manifest) == list(release.OWNERS)
    assert manifest == {r["table_name"]: r.asDict() for r in release.publish_clean_dataset(spark, root, target).collect()}
    for name, (key, version, breaks_rule) in MEASURES.items():
        rows = [r.asDict() for r in inputs.raw(spark, root, name).collect()]
        distinct = {tuple(r.values()): r for r in rows}.values()
        passing = [r for r in distinct if not breaks_rule(r)]
        newest = {}
        for r in passing:
            k = tuple(r[c] for c in key)
            newest[k] = max(newest.get(k, r), r, key=lambda x: x[version])
        want = {"rows_in": len(rows), "repeated": len(rows) - len(distinct), "rejected": len(distinct) - len(passing), "superseded": len(passing) - len(newest), "rows_out": len(newest)}
        assert {c: manifest[name][c] for c in want} == want
        assert read_released(spark, target, name).count() == len(newest)
        reasons = Counter(r["reason"] for r in read_released(spark, target, f"rejected/{name}").collect())
        assert reasons["superseded"] == want["superseded"] and sum(reasons.values()) == want["superseded"] + want["rejected"]


def test_profile_takes_the_place_of_the_former_one(spark, sf_small):
    target = work_dir(spark, "profile")
    first = profile.water_profile(spark, sf_small, target)
    kept = first.count()
    second = profile.water_profile(spark, sf_small, target)
    assert latest(spark, target)[0] == 2 and read_released(spark, target, "profile").count() == kept
    assert first.count() == kept and sorted(map(str, first.collect())) == sorted(map(str, second.collect()))
