"""People behind made-up accounts, and connected parts of made-up graphs."""

import random

from allocstar.operators.people import connected_nodes, unify_people
from allocstar.plans import catalog


def groups(df):
    found = {}
    for r in df.collect():
        found.setdefault(r["person"], set()).add(r["username"])
        assert r["accounts"] >= 1
    return sorted(map(sorted, found.values()))


def test_usernames_orcids_and_spellings_fall_into_the_right_groups(spark):
    rows = [
        ("jdoe", "Jane", "Doe", "Upper College", None, None), ("JDoe ", None, None, None, "jane@upper.example", None),
        ("jane2", None, None, None, "Jane@Upper.example", None), ("site_jd", None, None, None, None, "0000-0001-2345-678x"),
        ("jane2", None, None, None, None, "000000012345678X"),
        ("mmuell", "Märta", "Müllersen", "Lower  College", None, None), ("marta", "MARTA", "Mullerson", "Lower College", None, None),
        ("marta9", "Marta", "Mullersen", "Other College", None, None),  # a namesake elsewhere
        ("lee1", "Kim", "Lee", "Upper College", None, "0000-0000-0000-0001"), ("lee2", "Kim", "Lee", "Upper College", None, "0000-0000-0000-0002"),
        ("lee3", "Kim", "Lee", "Upper College", None, None),  # could be either
        ("solo", None, None, None, None, None), (None, "No", "Name", "Upper College", None, None)]
    df = spark.createDataFrame(rows, "username string, first_name string, last_name string, organization string, email string, orcid string")
    assert groups(unify_people(df)) == [["jane2", "jdoe", "site_jd"], ["lee1"], ["lee2"], ["lee3"], ["marta", "mmuell"], ["marta9"], ["solo"]]
    assert unify_people(df.limit(0)).count() == 0


def test_connected_nodes_of_chains_and_random_links(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(90), rng.randrange(90)) for _ in range(50)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r["node"]: r["root"] for r in connected_nodes(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == root


def test_every_username_has_one_person(spark, sf01):
    people = catalog.unify_people(spark, sf01).collect()
    usernames = {r["username"].strip().lower() for r in catalog.Tables(spark, sf01).alloc_people.collect()}
    assert usernames <= {r["username"] for r in people}
    assert len({r["username"] for r in people}) == len(people)
