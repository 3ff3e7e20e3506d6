"""Key checks that are updated by deliveries, against checks of all rows at once."""

import glob

import pytest
from pyspark.sql import functions as F

from footfall.jobs import key_checks
from footfall.plans import quality
from footfall.sources.tables import RawTables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_deliveries_equal_one_check(spark, request, tmp_path, folder):
    raw = RawTables(spark, request.getfixturevalue(folder))
    full = {r.entity: r for r in quality.key_uniqueness({n: raw[n] for n in quality.ENTITY_KEYS}).collect()}
    for name, key in quality.ENTITY_KEYS.items():
        rows = quality.key_rows(raw[name], name)
        part = F.pmod(F.xxhash64(*rows.columns), F.lit(3))
        for i in (0, 1, 1, 2):
            found = key_checks.update_key_check(spark, rows.where((part == i) | (part == 0)), key, name, str(tmp_path))
        assert found.collect() == [full[name]]


def test_repeats_and_case_collisions_across_deliveries(spark, tmp_path):
    schema, out = "id string, name string", str(tmp_path)

    def check(*rows):
        return key_checks.update_key_check(spark, spark.createDataFrame(rows, schema), "id", "place", out).first()[2:]

    assert check() == (0, 0, 0, True)
    assert check(("a", "x"), ("b", "y"), (None, "z")) == (2, 2, 2, True)
    state = sorted(glob.glob(f"{out}/keys_place/*"))
    assert check(("a", "x"), (None, "z")) == (2, 2, 2, True) and sorted(glob.glob(f"{out}/keys_place/*")) == state
    assert check(("A", "x"), ("c", None)) == (4, 4, 3, False)  # differs from a stored key in case only
    assert check(("a", "other"), ("C", None), ("c", None)) == (6, 5, 3, False)
