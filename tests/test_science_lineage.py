"""Ancestor chains of the field-of-science tree."""

import pytest

from allocstar.operators.catalog import science_lineage


def _fields(spark, parents):
    return spark.createDataFrame([("fos_type", i, f"f{i}", p) for i, p in parents], "kind string, code_id long, name string, parent_id long")


def test_a_long_chain_resolves_to_its_root(spark):
    rows = {r["code_id"]: r for r in science_lineage(_fields(spark, [(i, i - 1 if i else None) for i in range(70)])).collect()}
    assert all((r["depth"], r["root_id"]) == (i, 0) for i, r in rows.items())
    assert rows[69]["path"] == " > ".join(f"f{i}" for i in range(70))


def test_parents_in_a_circle_fail(spark):
    with pytest.raises(ValueError, match="circle"):
        science_lineage(_fields(spark, [(1, 2), (2, 3), (3, 1), (4, None)])).collect()
