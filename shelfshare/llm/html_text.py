"""Main text of web pages by a recurrent labeller of page blocks.

A page is cut into blocks of text at block-level tags. A bidirectional LSTM
reads the blocks in page order, each as hashed tags and class names of its
ancestors, hashed words, and a few sizes, and labels every block as main text
or not, with the whole page as context. The network is small, is written in
numpy, and is trained on made-up page layouts with known labels.
"""

from __future__ import annotations

import html
import random
import re
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

PATH_SLOTS, WORD_SLOTS = 1024, 2048
PATH_SIZE, WORD_SIZE, HIDDEN = 16, 8, 16
SIZES = 3
INPUT = PATH_SIZE + WORD_SIZE + SIZES
LAYOUTS, PASSES, BATCH = 900, 5, 30  # training pages, rounds over them, pages per step
# Quotes count only right after an equals sign; a stray one does not hide the end of its tag.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)(?:>|\Z)|<[!?][^>]*>|[^<]+|<", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN_TAGS = set("head script style noscript template title svg math iframe object textarea select".split())
RAW = {t: re.compile(rf"</{t}\s*>", re.I) for t in ("script", "style", "title", "textarea", "template", "iframe", "noscript", "svg")}


def blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """(ancestors' tags and names, text, characters inside links) of each block with text."""
    out, text, stack, linked, at = [], [], [], 0, 0

    def close() -> None:
        nonlocal linked
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            out.append((tuple(x for _, names in stack for x in names), words, linked))
        text.clear()
        linked = 0

    while match := TOKEN.match(page, at):
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            if match[0][:2] not in ("<!", "<?"):
                text.append(match[0])
                if any(t == "a" for t, _ in stack):
                    linked += len(match[0])
            continue
        if tag not in INLINE:
            close()
        if match[1]:
            if any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag in HIDDEN_TAGS and tag in RAW and not (tag == "svg" and match[3].endswith("/")):  # of these, only svg can close itself
            end = RAW[tag].search(page, at)
            at = end.end() if end else len(page)
        elif tag == "head" or tag in VOID or match[3].endswith("/"):
            continue
        else:
            if tag in ("p", "li", "td", "th", "tr", "dd", "dt", "option") and stack:
                while stack and stack[-1][0] in INLINE:
                    stack.pop()
                if stack and stack[-1][0] == tag:
                    stack.pop()
            names = [n for m in NAMES.finditer(match[3]) for n in re.findall(r"[a-z]+", "".join(filter(None, m.groups())).lower())]
            stack.append((tag, [tag, *("." + n for n in names)]))
    close()
    return out


def _features(page: list[tuple[tuple[str, ...], str, int]]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    path = [np.array(sorted({crc32(p.encode()) % PATH_SLOTS for p in names}) or [0]) for names, _, _ in page]
    words = [np.array([crc32(w) % WORD_SLOTS for w in set(text.lower().encode("utf-8", "replace").split())]) for _, text, _ in page]
    sizes = np.array([(np.log1p(len(text)) / 5 - 1, linked / len(text), text[-1] in ".!?:;") for _, text, linked in page], dtype=np.float32)
    return path, words, np.minimum(sizes, 3.0)


def _means(table: np.ndarray, slots: list[np.ndarray]) -> np.ndarray:
    counts = np.array([len(s) for s in slots])
    return np.add.reduceat(table[np.concatenate(slots)], np.append(0, np.cumsum(counts)[:-1]), axis=0) / counts[:, None]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(x: np.ndarray, mask: np.ndarray, w: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states of an LSTM over (time, page, input); masked steps pass the state on."""
    steps, n, _ = x.shape
    h = c = np.zeros((n, HIDDEN), np.float32)
    out = np.empty((steps, n, HIDDEN), np.float32)
    for t in range(steps):
        z = np.concatenate([x[t], h, np.ones((n, 1), np.float32)], axis=1)
        gates = z @ w
        i, f, o = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
        g = np.tanh(gates[:, 3 * HIDDEN :])
        new = f * c + i * g
        m = mask[t][:, None]
        if keep is not None:
            keep.append((z, i, f, o, g, c, np.tanh(new), m))
        c = m * new + (1 - m) * c
        h = m * o * np.tanh(new) + (1 - m) * h
        out[t] = h
    return out


def _backward(grad: np.ndarray, kept: list, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the weights and inputs, given those of all hidden states."""
    dw, dx = np.zeros_like(w), np.empty((*grad.shape[:2], INPUT), np.float32)
    dh = dc = np.zeros(grad.shape[1:], np.float32)
    for t in range(len(kept) - 1, -1, -1):
        z, i, f, o, g, c, tanh, m = kept[t]
        dh = dh + grad[t]
        dnew = m * (dc + dh * o * (1 - tanh**2))
        gates = np.concatenate([dnew * g * i * (1 - i), dnew * c * f * (1 - f), m * dh * tanh * o * (1 - o), dnew * i * (1 - g**2)], axis=1)
        dw += z.T @ gates
        dz = gates @ w.T
        dx[t] = dz[:, :INPUT]
        dh = (1 - m) * dh + dz[:, INPUT : INPUT + HIDDEN]
        dc = (1 - m) * dc + dnew * f
    return dw, dx


def _padded(pages: list, model: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs (time, page, input), mask, and the (time, page) places of all blocks."""
    counts = np.array([len(p[0]) for p in pages])
    flat = np.concatenate([_means(model["path"], [s for p in pages for s in p[0]]), _means(model["word"], [s for p in pages for s in p[1]]), np.concatenate([p[2] for p in pages])], axis=1)
    page = np.repeat(np.arange(len(pages)), counts)
    time = np.arange(len(page)) - np.repeat(np.cumsum(counts) - counts, counts)
    x = np.zeros((counts.max(), len(pages), INPUT), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    x[time, page], mask[time, page] = flat, 1
    return x, mask, np.stack([time, page])


def _layout(rng: random.Random) -> tuple[str, list[bool]]:
    """A made-up page and, for each of its blocks, whether it is main text."""
    kind = lambda *names: rng.choice(names)
    plain = lambda a, b: " ".join("".join(rng.choice("abcdefghilmnoprstuvéüñ") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(a, b)))
    labels: list[bool] = []

    def part(opening: str, items: list[str], tag: str, main: bool) -> str:
        labels.extend([main] * len(items))
        end = re.match(r"<(\w+)", opening)[1]
        return opening + "".join(f"<{tag}>{t}</{tag.split()[0]}>" for t in items) + f"</{end}>"

    def other(where: str) -> str:
        lines = lambda a, b, n: [plain(a, b) + rng.choice(["", "."]) for _ in range(rng.randint(1, n))]
        if where == "top":
            return kind(
                lambda: part(kind("<nav>", "<nav class='menu'>", "<div class='navbar'>", "<ul class='menu'>", "<div id='navigation'>"), [f"<a href='/x'>{t}</a>" for t in lines(1, 2, 9)], "li", False),
                lambda: part(kind("<header>", "<div class='header'>", "<div id='masthead'>", "<div class='banner'>"), lines(1, 8, 2), kind("div", "h1", "p"), False),
                lambda: part(kind("<div class='notice'>", "<div class='cookie-banner'>", "<div class='alert'>", "<div role='alert'>", "<div id='cookies'>", "<div class='popup'>"), lines(3, 30, 2), "p", False),
                lambda: part(kind("<div class='ad'>", "<div class='ads'>", "<div class='advert'>", "<div class='sponsored'>", "<aside class='promo'>"), lines(2, 40, 2), kind("p", "div"), False),
            )()
        return kind(
            lambda: part(kind("<footer>", "<div class='footer'>", "<div id='footer'>", "<div class='copyright'>"), ["© " + t for t in lines(2, 25, 3)], kind("p", "div"), False),
            lambda: part(kind("<aside>", "<aside class='sidebar'>", "<div class='sidebar'>", "<div class='related'>", "<section class='widget'>"), lines(1, 30, 5), kind("p", "li", "h3"), False),
            lambda: part(kind("<div class='comments'>", "<section id='comments'>", "<ol class='commentlist'>", "<div class='comment'>", "<section class='comments'>", "<div class='replies'>", "<div class='discussion'>"), lines(3, 80, 6), kind("p", "li", "div"), False),
            lambda: part(kind("<form>", "<form class='newsletter'>", "<form id='search'>", "<form class='login'>"), lines(1, 12, 4), kind("label", "p", "button"), False),
            lambda: part(kind("<div class='ad'>", "<div class='advertisement'>", "<div class='share'>", "<div class='social'>", "<div class='subscribe'>"), lines(2, 40, 2), kind("p", "div"), False),
        )()

    page = "".join(other("top") for _ in range(rng.randint(0, 4)))
    opening = kind("<article>", "<article>", "<article>", "<main>", "<main><article>", "<div class='content'>", "<div class='post'>", "<div class='entry-content'>", "<div id='content'>", "<section class='article'>", "<div class='story'>")
    page += opening
    if rng.random() < 0.7:
        page += f"<{kind('h1', 'h2', 'header')}>{plain(1, 12)}</h1>"
        labels.append(True)
    for _ in range(rng.choice([1, 2, 4, 8, 15, 30])):
        text = plain(1, rng.choice([2, 10, 60, 150])) + kind("", ".", ".", "!!")
        page += kind(f"<p>{text}</p>", f"<p>{text}</p>", f"<p><b>{text}<br>", f"<li>{text}</li>", f"<blockquote>{text}</blockquote>", f"<h2>{text}</h2>", f"<div>{text}</div>", f"<table><tr><td>{text}</td></tr></table>", f"<pre>{text}</pre>")
        labels.append(True)
        if rng.random() < 0.06:
            page += other(kind("top", "end"))
    page += "".join(f"</{t}>" for t in reversed(re.findall(r"<(\w+)", opening)))
    return page + "".join(other("end") for _ in range(rng.randint(0, 4))), labels


@lru_cache(maxsize=2)
def trained(seed: int = 0, layouts: int = LAYOUTS) -> dict[str, np.ndarray]:
    """The labeller's weights, the same for the same seed."""
    rng, draw = random.Random(seed), np.random.default_rng(seed)
    pages = []
    while len(pages) < layouts:
        page, labels = _layout(rng)
        found = blocks(f"<body>{page}</body>")
        if len(found) == len(labels):
            pages.append((_features(found), np.array(labels, np.float32)))
    weight = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    model = {"path": weight(PATH_SLOTS, PATH_SIZE) * 16, "word": weight(WORD_SLOTS, WORD_SIZE) * 4, "ahead": weight(INPUT + HIDDEN + 1, 4 * HIDDEN), "back": weight(INPUT + HIDDEN + 1, 4 * HIDDEN), "out": weight(2 * HIDDEN + 1)}
    first, second, step = {k: np.zeros_like(v) for k, v in model.items()}, {k: np.zeros_like(v) for k, v in model.items()}, 0
    for _ in range(PASSES):
        pages.sort(key=lambda p: (len(p[1]) // 8, rng.random()))
        starts = list(range(0, len(pages), BATCH))
        rng.shuffle(starts)
        for at in starts:
            part = pages[at : at + BATCH]
            x, mask, (time, page) = _padded([p[0] for p in part], model)
            ahead, back = [], []
            states = np.concatenate([_forward(x, mask, model["ahead"], ahead), _forward(x[::-1], mask[::-1], model["back"], back)[::-1], np.ones((*mask.shape, 1), np.float32)], axis=2)
            off = np.zeros_like(mask)
            off[time, page] = _sigmoid(states @ model["out"])[time, page] - np.concatenate([p[1] for p in part])
            off /= len(time)
            grad = off[:, :, None] * model["out"]
            g = {"out": np.einsum("tn,tnh->h", off, states)}
            g["ahead"], dx = _backward(grad[:, :, :HIDDEN], ahead, model["ahead"])
            g["back"], dy = _backward(grad[::-1, :, HIDDEN : 2 * HIDDEN], back, model["back"])
            dx = (dx + dy[::-1])[time, page]
            for name, slots, d in (("path", [s for p in part for s in p[0][0]], dx[:, :PATH_SIZE]), ("word", [s for p in part for s in p[0][1]], dx[:, PATH_SIZE : PATH_SIZE + WORD_SIZE])):
                counts = np.array([len(s) for s in slots])
                g[name] = np.zeros_like(model[name])
                np.add.at(g[name], np.concatenate(slots), np.repeat(d / counts[:, None], counts, axis=0))
            step += 1
            for k in model:  # Adam
                first[k] = 0.9 * first[k] + 0.1 * g[k]
                second[k] = 0.99 * second[k] + 0.01 * g[k] ** 2
                model[k] = model[k] - 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


def label(pages: list, model: dict[str, np.ndarray]) -> list[np.ndarray]:
    """For each page, the probability of each of its blocks to be main text."""
    out: list[np.ndarray] = [np.empty(0)] * len(pages)
    order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
    while order:
        size = max(1, min(256, 100_000 // len(pages[order[-1]])))
        part, order = order[-size:], order[:-size]
        x, mask, (time, page) = _padded([_features(pages[i]) for i in part], model)
        states = np.concatenate([_forward(x, mask, model["ahead"]), _forward(x[::-1], mask[::-1], model["back"])[::-1], np.ones((*mask.shape, 1), np.float32)], axis=2)
        score = _sigmoid(states @ model["out"])[time, page]
        for n, i in enumerate(part):
            out[i] = score[page == n]
    return out


def main_text(page: Column, model: dict[str, np.ndarray] | None = None) -> Column:
    """The main text of an HTML page: its blocks joined by one space.

    Character references are decoded and white space inside a block becomes
    one space. A NULL or empty page, or one without main text, gives an empty
    string.
    """
    weights = model or trained()

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(pages), 256):
            cut = [blocks(p or "") for p in pages.iloc[at : at + 256]]
            out += [" ".join(b[1] for b, s in zip(page, scores) if s > 0.5) for page, scores in zip(cut, label(cut, weights))]
        return pd.Series(out, dtype="object")

    return extract(page)
