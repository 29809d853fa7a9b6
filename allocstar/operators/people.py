"""Find the one person behind several usernames, ORCIDs and spellings of a name.

Usernames, mail addresses, ORCIDs and names within an organization are the nodes of a
graph. An account is tied to what it states, so a value that many accounts share adds one
link each and no pairs. Names of one organization that differ by a letter or so are tied
too; only names that sound alike are compared. A person is a connected part of the graph.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Latin letters with an accent, and what they are without it.
_ACCENTED = {c: unicodedata.normalize("NFD", c)[0] for c in map(chr, range(0xC0, 0x250)) if unicodedata.decomposition(c)}

#: Names may differ by one letter, and by one more for each so many letters.
LETTERS_PER_TYPO = 12


def folded(text: Column) -> Column:
    """Lower-case text without accents, punctuation and extra blanks; null if nothing is left."""
    plain = F.translate(text, "".join(_ACCENTED), "".join(_ACCENTED.values()))
    return F.nullif(F.trim(F.regexp_replace(F.lower(plain), r"[^\p{L}\p{N}]+", " ")), F.lit(""))


def connected_nodes(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) of a graph given as two columns of links.

    In each pass a node takes the smallest root among its neighbours, and then the root
    of that root, so long chains shrink by half each time.
    """
    a, b = links.columns
    both = links.select(F.col(a).alias("node"), F.col(b).alias("other")).union(links.select(F.col(b), F.col(a))).distinct().checkpoint()
    roots = both.groupBy("node").agg(F.min("other").alias("root")).select("node", F.least("node", "root").alias("root")).checkpoint()
    while True:
        of = lambda name: roots.select(F.col("node").alias(name), F.col("root").alias("_root"))
        near = both.join(of("other"), "other").groupBy("node").agg(F.min("_root").alias("near"))
        lower = roots.join(near, "node").select("node", F.col("root").alias("before"), F.least("root", "near").alias("root"))
        moved = lower.join(of("root"), "root").select("node", "before", F.least("root", "_root").alias("root")).checkpoint()
        roots = moved.select("node", "root")
        if moved.where("root <> before").isEmpty():
            return roots


def _similar_names(names: DataFrame) -> DataFrame:
    """Pairs of different spellings of a name within an organization."""
    parts = names.select("node", "name", "organization", "orcid", F.explode(F.array_distinct(F.array(
        F.concat_ws(" ", F.substring("name", 1, 1), F.soundex(F.substring_index("name", " ", -1))),
        F.concat_ws(" ", F.substring_index("name", " ", 1), F.substring(F.substring_index("name", " ", -1), 1, 1))))).alias("sound"))
    other = parts.select("organization", "sound", *[F.col(c).alias(f"other_{c}") for c in ("node", "name", "orcid")])
    typos = 1 + F.floor(F.least(F.length("name"), F.length("other_name")) / LETTERS_PER_TYPO)
    return (parts.join(other, ["organization", "sound"]).where(F.col("node") < F.col("other_node"))
            .where((F.levenshtein("name", "other_name") <= typos) & F.coalesce(F.col("orcid") == F.col("other_orcid"), F.lit(True)))
            .select("node", "other_node"))


def unify_people(accounts: DataFrame) -> DataFrame:
    """The person behind each username, known by the smallest of their usernames.

    ``accounts`` has ``username``, ``first_name``, ``last_name``, ``organization``, ``email`` and
    ``orcid``, any of them null, and any number of rows for a username. A common username, mail address or ORCID
    makes two accounts one person, and so does a common or similar name within an organization,
    unless that name belongs to several ORCIDs.
    """
    tagged = lambda kind, value: F.concat(F.lit(f"{kind}:"), value)
    user, name = F.nullif(F.lower(F.trim("username")), F.lit("")), folded(F.concat("first_name", F.lit(" "), "last_name"))
    stated = accounts.where(user.isNotNull()).select(
        tagged("user", user).alias("user"), name.alias("name"), folded(F.col("organization")).alias("organization"),
        F.nullif(F.lower(F.trim("email")), F.lit("")).alias("email"), F.nullif(F.regexp_replace(F.upper("orcid"), "[^0-9X]", ""), F.lit("")).alias("orcid")).distinct()
    orcids = stated.where("orcid is not null").select("user", F.col("orcid").alias("own")).distinct()
    named = (stated.where("name is not null and organization is not null").select("user", "name", "organization").distinct()
             .withColumn("node", F.concat_ws("|", F.lit("name:"), "organization", "name")))
    names = (named.join(orcids, "user", "left").groupBy("node", "name", "organization")
             .agg(F.min("own").alias("orcid"), F.max("own").alias("last_orcid")).where("orcid is null or orcid = last_orcid").drop("last_orcid"))
    keys = F.array(tagged("mail", F.col("email")), tagged("orcid", F.col("orcid")))
    links = (stated.select("user", F.explode(keys).alias("other")).where("other is not null")
             .union(stated.select("user", F.col("user")))
             .union(named.join(names, "node", "left_semi").select("user", "node"))
             .union(_similar_names(names)))
    people = connected_nodes(links).where(F.col("node").startswith("user:")).select(F.substring("node", 6, 1 << 30).alias("username"), "root")
    groups = people.groupBy("root").agg(F.min("username").alias("person"), F.count("*").alias("accounts"))
    return people.join(groups, "root").select("person", "username", "accounts")
