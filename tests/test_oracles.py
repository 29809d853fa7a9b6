"""Spark jobs against DuckDB statements over the small table sets."""

import pytest

from allocstar.plans import allocations, jobs
from allocstar.plans.oracles import drill_through_sql, export_raw_records_sql
from tests.oracle_compare import duck, rows_of_duck, rows_of_spark


# Ranges inside the allocation data, so the reports are compared on real rows.
DRILL_RANGES = [("2023-08-01", "2023-08-31", (400,)), ("2023-06-01", "2023-11-30", (400, 401, 402))]
EXPORT_RANGES = [("2023-09-01", "2023-09-30"), ("2023-07-05", "2023-07-05"), ("2023-07-17", "2023-07-17")]


@pytest.mark.parametrize("first_day, last_day, statuses", DRILL_RANGES)
def test_drill_through_matches_sql_over_a_range(spark, sf01, first_day, last_day, statuses):
    df = allocations.drill_through(spark, sf01, first_day, last_day, statuses)
    expected = rows_of_duck(duck(sf01), drill_through_sql(first_day, last_day, statuses), df.columns)
    got = rows_of_spark(df)
    assert got and got == expected


@pytest.mark.parametrize("first_day, last_day", EXPORT_RANGES)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_export_raw_records_matches_sql_over_a_range(spark, which, first_day, last_day, request):
    tables_dir = request.getfixturevalue(which)
    df = allocations.export_raw_records(spark, tables_dir, first_day, last_day)
    expected = rows_of_duck(duck(tables_dir), export_raw_records_sql(first_day, last_day), df.columns)
    got = rows_of_spark(df)
    assert got and got == expected
