"""Find and collapse periodic runs of words: boilerplate that repeats a phrase many times in a row.

A run is a stretch of words with smallest period q that repeats at least four times. The
words of a text are compared on grids, one for each period: a long run covers several
neighbouring grid points. How far two places of a text agree is answered by an index over
a difference cover: only suffixes that start at 4 of every 13 places are sorted. Any two
places reach such a pair after at most 12 words, and the rest is a range minimum over the
common lengths of neighbours in the sorted order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words, and repeats its period at least so often.
LEAST_WORDS, LEAST_REPEATS = 6, 4
#: Every difference modulo 13 is one between two members of the cover.
MODULUS, COVER = 13, np.array([0, 1, 3, 9])
#: Words of texts that are worked on together (a longer text is on its own).
WORDS_AT_ONCE = 1 << 18
#: Pairs of places that are compared in one go.
PAIRS_AT_ONCE = 1 << 20

RUNS = "array<struct<start:long,length:long,period:long>>"


class CommonExtensions:
    """How many numbers agree from two places of a sequence on.

    The sequence has to end with a number that occurs nowhere else in it.
    """

    def __init__(self, sequence: np.ndarray):
        self.sequence = np.concatenate([sequence, np.full(2 * MODULUS, -1, dtype=sequence.dtype)])
        blocks = -(-len(sequence) // MODULUS)
        samples = (np.arange(blocks)[:, None] * MODULUS + COVER).ravel()
        samples = samples[:np.searchsorted(samples, len(sequence))]
        inside = np.isin(np.arange(MODULUS), COVER)
        self.place = np.cumsum(inside) - 1  # of a cover member in its block
        a, b, t = np.ogrid[:MODULUS, :MODULUS, :MODULUS]
        self.shift = (inside[(a + t) % MODULUS] & inside[(b + t) % MODULUS]).argmax(axis=2)
        self._sort(samples)

    def _sort(self, samples: np.ndarray) -> None:
        """Order the sampled suffixes by their first 13, 26, 52, ... numbers until all differ."""
        windows = self.sequence[samples[:, None] + np.arange(MODULUS)]
        order = np.lexsort(windows.T[::-1])
        changes = (windows[order[1:]] != windows[order[:-1]]).any(axis=1)
        levels = []  # ranks by the first 13 * 2**k numbers
        while True:
            rank = np.empty(len(samples), dtype=np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(changes)])
            levels.append(rank.astype(np.int32))
            if changes.all():
                break
            step = len(COVER) << len(levels) - 1
            later = np.concatenate([rank[step:] + 1, np.zeros(min(step, len(rank)), dtype=np.int64)])
            key = rank * (len(samples) + 1) + later
            order = np.argsort(key, kind="stable")
            changes = np.diff(key[order]) != 0
        self.rank = levels[-1]
        left, right = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(left), dtype=np.int32)
        for k in reversed(range(len(levels) - 1)):
            same = levels[k][left] == levels[k][right]
            common[same] += MODULUS << k
            left[same] += len(COVER) << k
            right[same] += len(COVER) << k
        common += np.logical_and.accumulate(
            self.sequence[samples[left][:, None] + np.arange(MODULUS)] == self.sequence[samples[right][:, None] + np.arange(MODULUS)],
            axis=1).sum(axis=1, dtype=np.int32)
        self.lowest = [common]  # over 2**k neighbours
        while 2 << len(self.lowest) - 1 <= len(common):
            half, last = 1 << len(self.lowest) - 1, self.lowest[-1]
            self.lowest.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Numbers that agree from each place i and each other place j on."""
        parts = range(0, len(i), PAIRS_AT_ONCE)
        return np.concatenate([self._agree(i[k:k + PAIRS_AT_ONCE], j[k:k + PAIRS_AT_ONCE]) for k in parts] or [i])

    def _agree(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        ahead = self.shift[i % MODULUS, j % MODULUS]
        found = ahead.copy()
        going = np.arange(len(i))
        for t in range(MODULUS - 1):
            going = going[ahead[going] > t]
            same = self.sequence[i[going] + t] == self.sequence[j[going] + t]
            found[going[~same]] = t
            going = going[same]
        synced = np.flatnonzero(found == ahead)
        a, b = (self.rank[p // MODULUS * len(COVER) + self.place[p % MODULUS]] for p in (i[synced] + ahead[synced], j[synced] + ahead[synced]))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for k in np.unique(level):
            at = level == k
            found[synced[at]] += np.minimum(self.lowest[k][low[at]], self.lowest[k][high[at] - (1 << int(k))])
        return found


def _grid_hits(flow: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places i and periods p where i, i + p, i + 2p and i + 3p hold the same word, i a multiple of p.

    ``flow`` holds texts by falling length, each with an end mark; a period only concerns
    the texts that are long enough for it.
    """
    ends = np.cumsum(lengths + 1)
    places, periods, held = [], [], 0
    for p in range(1, int(lengths[0]) // LEAST_REPEATS + 1):
        texts = np.searchsorted(-lengths, -max(LEAST_WORDS, LEAST_REPEATS * p), side="right")
        if not texts:
            break
        grid = flow[:ends[texts - 1]:p]
        same = grid[1:] == grid[:-1]
        hits = np.flatnonzero(same[:-2] & same[1:-1] & same[2:])
        if len(hits):
            places.append(hits * p)
            periods.append(np.full(len(hits), p))
            held += len(hits)
        if held > PAIRS_AT_ONCE:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Runs of each text, given as word numbers from 0: rows of start, length and period, by start and period."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    found = [np.empty((0, 3), dtype=np.int64)] * len(texts)
    long_enough = np.flatnonzero(lengths >= LEAST_WORDS)
    order = long_enough[np.argsort(-lengths[long_enough], kind="stable")]
    if not len(order):
        return found

    def joined(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marked = [x for k, text in enumerate(chosen) for x in (texts[text], [-2 - k])]
        return np.concatenate(marked).astype(np.int32), np.concatenate([[0], np.cumsum(lengths[chosen] + 1)])

    flow, starts = joined(order)
    hits = _grid_hits(flow, lengths[order])
    first = next(hits, None)
    if first is None:
        return found
    if len(flow) <= 2 * WORDS_AT_ONCE and len(first[0]) <= PAIRS_AT_ONCE:  # all hits are here: leave out texts without any
        i, p = first
        owner = np.searchsorted(starts, i, side="right") - 1
        inside = i + 3 * p < starts[owner + 1]  # other hits lie in different texts
        i, p, owner = i[inside], p[inside], owner[inside]
        if not len(i):
            return found
        kept, new_owner = np.unique(owner, return_inverse=True)
        old_starts, order = starts, order[kept]
        flow, starts = joined(order)
        first = (i - old_starts[owner] + starts[new_owner], p)
    agree, runs = CommonExtensions(flow), []
    while first is not None:
        i, p = first
        length = agree(i, i + p)
        whole = length > 2 * p  # a run reaches at least so far from its first grid point
        i, p, end = i[whole], p[whole], (i + p + length)[whole]
        by_run = np.lexsort((i, end, p))
        i, p, end = i[by_run], p[by_run], end[by_run]
        new = np.ones(len(i), dtype=bool)
        new[1:] = (np.diff(end) != 0) | (np.diff(p) != 0)
        i, p, end = i[new], p[new], end[new]
        back, beyond = np.zeros(len(i), dtype=np.int64), np.minimum(p, i + 1)  # the run starts less than a period before i
        while (open_ := beyond - back > 1).any():
            half = (back + beyond)[open_] // 2
            reaches = agree(i[open_] - half, i[open_] - half + p[open_]) >= half
            back[open_], beyond[open_] = np.where(reaches, half, back[open_]), np.where(reaches, beyond[open_], half)
        runs.append(np.stack([i - back, end - i + back, p], axis=1))
        first = next(hits, None)
    runs = np.concatenate(runs)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_REPEATS * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.ones(len(runs), dtype=bool)  # a multiple of a period covers the same stretch
    smallest[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    runs = runs[smallest]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    runs[:, 0] -= starts[owner]
    owners, firsts = np.unique(owner, return_index=True)
    for k, part in zip(owners, np.split(runs, firsts[1:])):
        found[order[k]] = part
    return found


def repeated_words(runs: np.ndarray, length: int) -> np.ndarray:
    """Which words of a text lie in a run beyond its first period."""
    steps = np.zeros(length + 1, dtype=np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(steps[:-1]) > 0


def _word_groups(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """The words of neighbouring texts, about ``WORDS_AT_ONCE`` at a time."""
    group, held = [], 0
    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").split()  # on bytes: ASCII white space only
        if group and held + len(words) > WORDS_AT_ONCE:
            yield group
            group, held = [], 0
        group.append(words)
        held += len(words)
    if group:
        yield group


def collapse_runs(text: Column) -> Column:
    """Runs of each text, and the text with every run cut to its first period.

    Returns a struct of ``runs`` (start and period in words, by start and period) and
    ``collapsed`` (the other words joined by single spaces). Words end at ASCII white
    space. Null and empty texts have no runs and an empty collapsed text.
    """

    @F.pandas_udf(f"runs {RUNS}, collapsed string")
    def collapsed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for group in _word_groups(texts):
            numbers = {}
            flow = np.fromiter((numbers.setdefault(w, len(numbers)) for words in group for w in words), dtype=np.int32)
            cuts = list(accumulate(map(len, group)))[:-1]
            for words, runs in zip(group, find_runs(np.split(flow, cuts))):
                if len(runs):
                    words = [words[i] for i in np.flatnonzero(~repeated_words(runs, len(words)))]
                spans = [{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()]
                rows.append((spans, b" ".join(words).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return collapsed(text)


def run_report(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text, one row for each document.

    Of runs of equal length, the first one counts, then the one with the smallest period; without runs it is null.
    """
    found = df.select(F.col(id_col), collapse_runs(F.col(text_col)).alias("found")).select(id_col, "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")])), "\n")
    return (found.withColumn("longest", longest)
            .select(id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
                    (-F.col("longest.period")).alias("period"),
                    F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
                    F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
