"""Usual paths of requests against all ordered patterns of each request."""

from collections import Counter, defaultdict
from itertools import combinations

from allocstar.plans import allocations
from allocstar.sources.tables import Tables


def test_paths_equal_a_count_of_all_patterns(spark, sf01):
    t = Tables(spark, sf01)
    names = {r["code_id"]: r["name"] for r in t.lookup_codes.where("kind = 'action_type'").collect()}
    live = {r["request_id"] for r in t.alloc_requests.where("process_abbr = 'NAIRR' and not is_deleted").collect()}
    steps = defaultdict(list)
    for a in sorted(t.alloc_actions.where("not is_deleted").collect(), key=lambda a: (a["entry_date"], a["action_id"])):
        if a["request_id"] in live:
            steps[a["request_id"]].append(names.get(a["action_type_id"], "Unknown"))
    shown = Counter(p for types in steps.values() for p in {c for n in range(1, 7) for c in combinations(types, n)})
    expected = {" > ".join(p): n for p, n in shown.items() if n >= 0.05 * len(steps)}
    got = allocations.request_paths(spark, sf01).collect()
    assert {r["path"]: r["requests"] for r in got} == expected and len(got) == len(expected) > 5
    assert all(abs(r["share"] - r["requests"] / len(steps)) < 1e-9 for r in got)
