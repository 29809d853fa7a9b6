"""Extract the article of web pages with a recurrent block labeller.

A bidirectional LSTM reads the blocks of a page in order, each as a vector of its
elements' names and hashed words, and tells article text from everything around it. No
labelled pages exist, so it learns from made-up layouts.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allocstar.llm.common import read_table
from allocstar.llm.page_blocks import ARTICLE_MARK, NAME_PARTS, Block, made_up_page, read_blocks

NAME_SLOTS, WORD_SLOTS, SHAPE = 512, 64, 4
HIDDEN = 16
TRAIN_PAGES, TRAIN_STEPS, BATCH = 2400, 260, 64
#: Blocks labelled at once, padding included (a longer page is on its own).
BLOCKS_AT_ONCE = 1 << 15


@cache
def _path_slots(path: tuple[str, ...]) -> tuple[int, ...]:
    """Slots of the names on a block's path: tags with their words, and the innermost tag again."""
    names = set()
    for element in path:
        tag, words = element.split(" ", 1)
        names |= {f"{tag}>", *NAME_PARTS.findall(words)}
    if path:
        names.add(f"in {tag}")
    return tuple(sorted({zlib.crc32(name.encode()) % NAME_SLOTS for name in names}))


def _dense(block: Block, text: str) -> np.ndarray:
    """Hashed words of a whole block as shares, its length, the share of linked text and a constant."""
    words = np.fromiter(map(zlib.crc32, text.lower().encode("utf-8", "surrogatepass").split()), dtype=np.int64)
    shares = np.bincount(words % WORD_SLOTS, minlength=WORD_SLOTS) / max(1, len(words))
    linked = min(1.0, block.linked / max(1, len(text)))
    return np.concatenate([shares, [np.log1p(len(words)) / 3, linked, len(words) < 4, 1.0]]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Labeller:
    """Weights of the bidirectional LSTM; arrays are shaped (time, page, unit)."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        start = lambda *shape: (rng.normal(size=shape) * 0.15).astype(np.float32)
        self.weights = {"out": start(2 * HIDDEN, 1), "bias": np.zeros(1, np.float32)}
        for way in ("on", "back"):
            self.weights |= {f"{way}_{part}": start(size, 4 * HIDDEN)
                             for part, size in (("names", NAME_SLOTS), ("dense", WORD_SLOTS + SHAPE), ("loop", HIDDEN))}

    def _inputs(self, way: str, names: np.ndarray, dense: np.ndarray) -> np.ndarray:
        return names @ self.weights[f"{way}_names"] + dense @ self.weights[f"{way}_dense"]

    def _run(self, way: str, x: np.ndarray, mask: np.ndarray, taped: bool = True) -> tuple[np.ndarray, list]:
        """Hidden states, and the tape of all steps for training; outside the mask the state stays zero, so padding has no effect."""
        loop = self.weights[f"{way}_loop"]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, tape = np.empty((*x.shape[:2], HIDDEN), np.float32), []
        order = range(len(x)) if way == "on" else range(len(x) - 1, -1, -1)
        for t in order:
            gates = x[t] + h @ loop
            i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
            g, keep = np.tanh(gates[:, 3 * HIDDEN:]), mask[t][:, None]
            before = (h, c)
            c = (f * c + i * g) * keep
            squashed = np.tanh(c)
            h = o * squashed * keep
            states[t] = h
            if taped:
                tape.append((t, i, f, o, g, squashed, keep, *before))
        return states, tape

    def probabilities(self, on: np.ndarray, back: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Chance that each block is article text, from the two ways' inputs."""
        states = np.concatenate([self._run("on", on, mask, False)[0], self._run("back", back, mask, False)[0]], axis=2)
        return _sigmoid(states @ self.weights["out"] + self.weights["bias"])[..., 0]

    def gradients(self, names: np.ndarray, dense: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy by back-propagation through time."""
        runs = {way: self._run(way, self._inputs(way, names, dense), mask) for way in ("on", "back")}
        states = np.concatenate([runs["on"][0], runs["back"][0]], axis=2)
        error = ((_sigmoid(states @ self.weights["out"] + self.weights["bias"])[..., 0] - labels) * mask / mask.sum())[..., None]
        found = {"out": np.einsum("tbh,tbo->ho", states, error), "bias": error.sum(axis=(0, 1))}
        to_states = np.split(error @ self.weights["out"].T, 2, axis=2)
        for (way, (_, tape)), to_state in zip(runs.items(), to_states):
            loop = self.weights[f"{way}_loop"]
            to_gates, to_loop = np.zeros((*mask.shape, 4 * HIDDEN), np.float32), np.zeros_like(loop)
            dh = dc = np.zeros((mask.shape[1], HIDDEN), np.float32)
            for t, i, f, o, g, squashed, keep, h, c in reversed(tape):
                dh = (dh + to_state[t]) * keep
                dc = (dc + dh * o * (1 - squashed ** 2)) * keep
                to_gates[t] = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f),
                                              dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
                to_loop += h.T @ to_gates[t]
                dh, dc = to_gates[t] @ loop.T, dc * f
            flat = to_gates.reshape(-1, 4 * HIDDEN)
            found |= {f"{way}_loop": to_loop, f"{way}_names": names.reshape(len(flat), -1).T @ flat,
                      f"{way}_dense": dense.reshape(len(flat), -1).T @ flat}
        return found


def _padded(pages: list[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Stack the block vectors of pages to (time, page, vector), with a mask of real blocks."""
    longest = max(map(len, pages))
    out, mask = np.zeros((longest, len(pages), len(pages[0][0])), np.float32), np.zeros((longest, len(pages)), np.float32)
    for p, blocks in enumerate(pages):
        out[:len(blocks), p], mask[:len(blocks), p] = blocks, 1
    return out, mask


@cache
def trained_labeller(seed: int = 0) -> Labeller:
    """Fit the labeller to made-up pages by Adam steps; the same seed gives the same weights."""
    rng, model = random.Random(seed), Labeller(seed)
    pages = [[(list(_path_slots(b.path)), _dense(b, b.text[1:]), np.array([b.text[0] == ARTICLE_MARK])) for b in blocks]
             for _ in range(TRAIN_PAGES) if (blocks := read_blocks(made_up_page(rng)))]
    moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in model.weights.items()}
    for step in range(1, TRAIN_STEPS + 1):
        chosen = rng.sample(pages, BATCH)
        dense, mask = _padded([[b[1] for b in page] for page in chosen])
        labels, _ = _padded([[b[2] for b in page] for page in chosen])
        names = np.zeros((*mask.shape, NAME_SLOTS), np.float32)
        for p, page in enumerate(chosen):
            for t, (slots, _, _) in enumerate(page):
                names[t, p, slots] = 1
        rate = 0.02 * min(1.0, 2 * (1 - step / (TRAIN_STEPS + 1)))
        for key, gradient in model.gradients(names, dense, mask, labels[..., 0]).items():
            first, second = moments[key]
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient ** 2 - second)
            model.weights[key] -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return model


def article_texts(model: Labeller, pages: list[str | None]) -> list[str]:
    """The article of each page: its blocks joined by a blank line, or an empty text."""
    texts = [""] * len(pages)
    read = [(n, blocks) for n, page in enumerate(pages) if (blocks := read_blocks(page))]
    read.sort(key=lambda x: len(x[1]))  # pages of like length share a batch
    projected: dict[tuple[str, ...], np.ndarray] = {}
    both = np.concatenate([model.weights["on_names"], model.weights["back_names"]], axis=1)
    to_dense = np.concatenate([model.weights["on_dense"], model.weights["back_dense"]], axis=1)
    while read:
        longest = len(read[-1][1])
        some = read[-max(1, BLOCKS_AT_ONCE // longest):]
        del read[-len(some):]
        shown = [[b.text for b in blocks] for _, blocks in some]
        for _, blocks in some:
            for b in blocks:
                if b.path not in projected:
                    projected[b.path] = both[list(_path_slots(b.path))].sum(axis=0)
        names, mask = _padded([[projected[b.path] for b in blocks] for _, blocks in some])
        dense, _ = _padded([[_dense(b, t) for b, t in zip(blocks, own)] for (_, blocks), own in zip(some, shown)])
        on, back = np.split(names + dense @ to_dense, 2, axis=2)
        good = model.probabilities(on, back, mask) >= 0.5
        for p, ((n, _), own) in enumerate(zip(some, shown)):
            texts[n] = "\n\n".join(t for t, keep in zip(own, good[:, p]) if keep)
    return texts


def extract_main_text(df: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the article of each page, and ``n_chars``, its length in code points.

    Menus, headers, footers, sidebars, notices, adverts, forms and reader comments go, as
    do scripts and styles. White space inside a block becomes one space, and blocks are
    joined by a blank line. Null and empty pages give an empty text. Existing columns
    named ``text`` or ``n_chars`` are replaced.
    """
    model = trained_labeller()

    @F.pandas_udf("string")
    def extracted(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield pd.Series(article_texts(model, batch.to_list()), dtype="object")

    return df.withColumn("text", extracted(F.col(html_col))).withColumn("n_chars", F.length("text").cast("long"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")
