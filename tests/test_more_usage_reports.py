"""Public, restated and session usage against plain Python over the job facts."""

import datetime as dt
from collections import defaultdict

import pytest

from allocstar.plans import jobs
from allocstar.sources.tables import Tables


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_public_figures_rest_on_five_people(spark, which, request):
    tables_dir = request.getfixturevalue(which)
    science = {(r["resource"], r["job_id"], r["submit"]): r["top_science"] for r in jobs.attach_science_levels(spark, tables_dir).collect()}
    left = [[[j["resource"], j["end"].year * 100000 + j["end"].month, j["queue"] or "Unknown" if j["queue"] != "" else "", science[j["resource"], j["job_id"], j["submit"]]],
             j["user"], (j["cores"] or 0) * j["wall_seconds"] / 3600, (j["gpus"] or 0) * j["wall_seconds"] / 3600]
            for j in jobs.job_facts(spark, tables_dir).where("wall_seconds > 0").collect()]
    expected = {}
    for merged in (None, 2, 3, 0):
        groups = defaultdict(list)
        for row in left:
            if merged is not None:
                row[0][merged] = "*"
            groups[tuple(row[0])].append(row)
        left = []
        for key, rows in groups.items():
            if len({r[1] for r in rows} - {None, ""}) >= 5:
                expected[key] = (len(rows), pytest.approx(sum(r[2] for r in rows)), pytest.approx(sum(r[3] for r in rows)))
            else:
                left += rows
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.public_usage_table(spark, tables_dir).collect()}
    assert got and got == expected
    assert tuple(jobs.unpublished_usage(spark, tables_dir).first()) == (len(left), pytest.approx(sum(r[2] for r in left)), pytest.approx(sum(r[3] for r in left)))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_restatements_equal_a_count_for_every_date(spark, which, request):
    tables_dir = request.getfixturevalue(which)
    copies = jobs.typed_jobs(Tables(spark, tables_dir)).collect()
    dates = sorted({c["file_date"] for c in copies} - {None})
    copies.sort(key=lambda c: (c["file_date"] or dt.date.min, c["seq"], c["source_file"]))
    month_start = lambda t: dt.datetime(t.year, t.month, 1)
    best, state, last, expected, waiting = {}, defaultdict(lambda: [0] * 4), {}, [], list(copies)

    def count(job, sign):
        if job["start"] and job["end"] and job["end"] > job["start"]:
            at = month_start(job["start"])
            while at < job["end"]:
                after = month_start(at + dt.timedelta(days=32))
                seconds = int((min(job["end"], after) - max(job["start"], at)).total_seconds())
                total = state[job["resource"], at.year * 100000 + at.month]
                for i, n in enumerate((1, (job["cores"] or 0) * seconds, (job["gpus"] or 0) * seconds, seconds)):
                    total[i] += sign * n
                at = after

    for date in dates:
        while waiting and (waiting[0]["file_date"] or dates[0]) <= date:
            job = waiting.pop(0)
            key = job["resource"], job["job_id"], job["submit"]
            if key in best:
                count(best[key], -1)
            best[key] = job
            count(job, 1)
        for key, total in state.items():
            if total != last.get(key, [0] * 4):
                expected.append((*key, date, total[0], *[round(t / 3600, 6) for t in total[1:]]))
                last[key] = list(total)
    got = sorted((*r[:4], *[round(x, 6) for x in r[4:]]) for r in map(tuple, jobs.usage_restatements(spark, tables_dir).collect()))
    assert got == sorted(expected)


def test_sessions_equal_a_walk_over_each_users_jobs(spark, sf01):
    by_user = defaultdict(list)
    for j in jobs.job_facts(spark, sf01).where("wall_seconds >= 0 and user is not null").collect():
        by_user[j["user"]].append(j)
    expected = []
    for user, mine in by_user.items():
        mine.sort(key=lambda j: j["start"])
        session = []
        for j in [*mine, None]:
            if session and (j is None or j["start"] > max(s["end"] for s in session) + dt.timedelta(minutes=120)):
                expected.append((user, session[0]["start"], max(s["end"] for s in session), len(session), len({s["resource"] for s in session}),
                                 round(sum((s["cores"] or 0) * s["wall_seconds"] for s in session) / 3600, 5),
                                 round(sum((s["gpus"] or 0) * s["wall_seconds"] for s in session) / 3600, 5)))
                session = []
            session.append(j)
    got = [(*r[:5], round(r[5], 5), round(r[6], 5)) for r in map(tuple, jobs.work_sessions(spark, sf01).collect())]
    assert sorted(got) == sorted(expected)
