"""Conversation repairs against all edit sequences of short conversations. All turns are made up for the tests."""

import hashlib
import random
import re
from itertools import groupby, product

from allocstar.llm.conversation_repair import cheapest_edits, repair_conversations, repair_report

SPACE = "\x20\x09-\x0D"


def outcomes(signs, most_insertions=4):
    """Every way to edit a string of signs: cost, edits and resulting role initials."""
    ways = [(0, "", "")]
    for sign in [*signs, None]:
        for _ in range(most_insertions):
            ways += [(c + 3, e + "I", r + x) for c, e, r in ways for x in "ua" if e.count("I") < most_insertions]
            ways = list(dict.fromkeys(ways))
        if sign:
            kept = [] if sign == "d" else [(0, "K", sign.lower()), (3, "R", "u"), (3, "R", "a")]
            extra = 3 if sign.isupper() else 0
            ways = [(c + 4, e + "D", r) for c, e, r in ways] + [(c + d + extra, e + x, r + role) for c, e, r in ways for d, x, role in kept]
        ways = [w for w in ways if re.fullmatch(r"s?(ua)*u?", w[2])]
    return ways


def test_edits_are_the_cheapest_of_all():
    strings = sorted(("".join(s) for n in range(1, 4) for s in product("suaxSUAXd", repeat=n)), key=lambda s: s[::-1])
    random.Random(5).shuffle(sample := strings[:])
    for signs in sample[:60]:
        best = min((c, e) for c, e, r in outcomes(signs, 3) if re.fullmatch("(s?(ua)+)?", r))
        assert list(cheapest_edits([signs])) == [best], signs
    # strings that share their ends get what they get alone
    assert list(cheapest_edits(strings)) == [next(cheapest_edits([s])) for s in strings]


def best_edits(turns):
    """Cheapest cost and edits, worked out backwards over whole strings."""
    follow = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    best = {"": (0, ""), "a": (0, ""), "u": (3, "I"), "s": (6, "II")}
    for sign in reversed(turns):
        new = {}
        for s in best:
            ways = [(4 + best[s][0], "D" + best[s][1])]
            if sign != "d":
                extra = 3 * sign.isupper()
                ways += [(3 + extra + best[t][0], "R" + best[t][1]) for (a, r), t in follow.items() if a == s and r in "ua"]
                ways += [(extra + best[t][0], "K" + best[t][1]) for (a, r), t in follow.items() if a == s and r == sign.lower()]
            new[s] = min(ways)
        for _ in range(3):
            for (a, r), t in follow.items():
                if r in "ua":
                    new[a] = min(new[a], (3 + new[t][0], "I" + new[t][1]))
        best = new
    return best[""]


def expected(rows):
    """Report of one conversation, from its turns as (turn, role, text)."""
    rows = sorted(((t, r or " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
    seen, signs, counts = set(), "", {"d": 0, "blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        written = re.sub(f"[{SPACE}]+$", "", text)
        fault = "blank" if not written else "duplicate" if (role, text) in seen else "truncated" if written[-1] not in ".!?" else "d"
        seen.add((role, text))
        counts[fault] += 1
        sign = role[0] if role[0] in "sua" else "x"
        signs += "d" if fault in ("blank", "duplicate") else sign.upper() if fault == "truncated" else sign
    cost, audit = best_edits(signs)
    out, todo = [], iter(rows)
    for edit in audit:
        turn = None if edit == "I" else next(todo)
        given = "assistant" if out and out[-1][0].startswith("u") else "user"
        if edit != "D":
            out.append((turn[1] if edit == "K" else given, turn[2] if turn else ""))
    numbers = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    lines = "\n".join(f"{r}:{x}" for r, x in out)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, counts["blank"], counts["duplicate"], counts["truncated"], illegal,
            cost, audit, hashlib.sha256(lines.encode()).hexdigest()), out


def test_reports_equal_a_plain_version(spark):
    rng = random.Random(11)
    texts = ["Fine.", "Good!", "cut of", "", " \n", "Really?  ", None, "x" * 50_000 + ".", "…", "Ça va."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    rows = [(c, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts), 1, "k") for c in range(150) for _ in range(rng.choice([1, 2, 3, 5, 9, 30]))]
    rows += [(None, 0, "user", "Hi.", 1, "k"), (None, 1, "assistant", "Yes.", 1, "k")] + [(900, 3, "user", "Same.", 1, "k")] * 40
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int, audit string").repartition(5)
    ids = df.select("conv_id").union(spark.createDataFrame([(901,)], "conv_id long"))
    got = {r[0]: tuple(r)[1:] for r in repair_report(df, ids).collect()}
    by_conversation = {k: [r[1:4] for r in g] for k, g in groupby(sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)), key=lambda r: r[0])}
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {901: empty, **{k: expected(v)[0] for k, v in by_conversation.items()}}
    repaired = {}
    for r in sorted(repair_conversations(df).collect(), key=lambda r: (str(r["conv_id"]), r["place"])):
        repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert repaired == {k: expected(v)[1] for k, v in by_conversation.items() if expected(v)[1]}


def test_no_conversations(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(df, df).count() == 0
    assert repair_conversations(df).count() == 0
