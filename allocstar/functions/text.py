"""Text columns: slugs, delimited-record tokenising, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slug(name) -> Column:
    """Resource code from a name.

    The text before the first ``(`` (the whole text when it starts with ``(``),
    with every character other than a Unicode letter, digit or ``_`` turned into
    ``-``. No trimming, so ``Big Iron (GPU)`` gives ``Big-Iron-``.
    """
    name = _col(name)
    head = F.when(name.startswith("("), name).otherwise(F.substring_index(name, "(", 1))
    return F.regexp_replace(head, r"[^\p{L}\p{N}_]", "-")


def code_label(code) -> Column:
    """Display label of a resource code: hyphens read as spaces."""
    return F.replace(_col(code), F.lit("-"), F.lit(" "))


def split_plain(line, delimiter: str = "|") -> Column:
    """Split on every delimiter, keeping empty fields (Python ``str.split``)."""
    return F.split(_col(line), "\\" + delimiter if delimiter in "|.^$*+?()[]{}\\" else delimiter, -1)


# A field is either a CSV-quoted token ending at a delimiter or the end of the
# line, or plain text up to the next delimiter.
_QUOTED_FIELD = r'(?<=^|\|)("(?:[^"]++|"")*+"(?=\||$)|[^|]*+)'


def split_quoted(line) -> Column:
    """Split a pipe-separated line CSV-style: ``|`` inside double quotes is data.

    Quoting is removed and ``""`` becomes ``"``. Lines without any quote take the
    plain split, which gives the same fields faster.
    """
    line = _col(line)
    tokens = F.transform(F.regexp_extract_all(line, F.lit(_QUOTED_FIELD), 1), _unquote)
    return F.when(line.contains('"'), tokens).otherwise(F.split(line, r"\|", -1))


def _unquote(x: Column) -> Column:
    quoted = x.rlike(r'^"(?:[^"]|"")*"$')
    inner = F.substring(x, F.lit(2), F.length(x) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)


def csv_field(x: Column) -> Column:
    """Quote a field the way a minimal-quoting CSV writer does for ``|`` data."""
    needs = x.contains("|") | x.contains('"') | x.contains("\n") | x.contains("\r")
    return F.when(needs, F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(x)


def join_fields(fields, quoted: bool) -> Column:
    """Render an array of fields as one pipe-separated line."""
    fields = _col(fields)
    if quoted:
        fields = F.transform(fields, lambda x: csv_field(F.coalesce(x, F.lit(""))))
    return F.array_join(fields, "|", "")


def get_field(fields, index: int) -> Column:
    """0-based field access that gives null when the record is too short."""
    return F.get(_col(fields), index)
