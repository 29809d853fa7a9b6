"""Usage of fields of science against sums over all their descendants, in plain Python."""

from collections import defaultdict

import pytest

from allocstar.operators.catalog import science_ancestors
from allocstar.operators.staging import process_abbreviation
from allocstar.plans import jobs
from allocstar.sources.tables import Tables


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_every_field_counts_all_fields_below(spark, which, request):
    tables_dir = request.getfixturevalue(which)
    t = Tables(spark, tables_dir)
    fields = {r["code_id"]: r for r in t.lookup_codes.where("kind = 'fos_type'").collect()}

    def above(code):
        while code in fields:
            yield code
            code = fields[code]["parent_id"]

    projects = defaultdict(set)
    for r in t.alloc_requests.where("process_abbr = 'NAIRR' and request_number is not null").collect():
        for code in r["fos_type_ids"]:
            projects[r["request_number"].lower()].update(above(code))
    expected = {code: [set(), 0, 0.0, 0.0] for code in [*fields, -1]}
    for j in jobs.job_facts(spark, tables_dir).where("wall_seconds > 0").collect():
        account = j["account"] and j["account"].lower()
        for code in projects.get(account) or [-1]:
            total = expected[code]
            total[0].add(account)
            total[1] += 1
            total[2] += (j["cores"] or 0) * j["wall_seconds"] / 3600
            total[3] += (j["gpus"] or 0) * j["wall_seconds"] / 3600
    got = {r["code_id"]: r for r in jobs.science_subtree_usage(spark, tables_dir).collect()}
    assert set(got) == set(expected)
    for code, (accounts, n, cores, gpus) in expected.items():
        row = got[code]
        assert row["name"] == (fields[code]["name"] if code in fields else "Unknown")
        assert (row["projects"], row["jobs"]) == (len(accounts - {None}), n)
        assert (row["core_hours"], row["gpu_hours"]) == (pytest.approx(cores), pytest.approx(gpus))


def test_ancestors_of_a_deep_tree(spark):
    rows = [("fos_type", i, i - 1 if i else None) for i in range(40)] + [("fos_type", 100, 999), ("other", 999, None)]
    pairs = {tuple(r) for r in science_ancestors(spark.createDataFrame(rows, "kind string, code_id long, parent_id long")).collect()}
    assert pairs == {(i, j) for i in range(40) for j in range(i + 1)} | {(100, 100)}


def test_a_process_is_known_by_abbreviation_id_and_name(spark, sf01):
    codes = Tables(spark, sf01).lookup_codes
    (row,) = codes.where("kind = 'allocations_process' and display_name = 'NAIRR'").collect()
    assert {process_abbreviation(codes, p) for p in ("NAIRR", row["code_id"], str(row["code_id"]), row["name"])} == {"NAIRR"}
    with pytest.raises(ValueError):
        process_abbreviation(codes, "nobody")
