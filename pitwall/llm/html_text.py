"""Main text of web pages by a linear-chain conditional random field.

A page is a sequence of leaf blocks: text that no block element interrupts.  Each block is
described by its ancestors (tags and the words of class, id and role) and its text (length,
share in links, punctuation).  The model scores "main text" against "other" for each block and
for each pair of neighbours; Viterbi's algorithm picks the best sequence for the whole page.

It is trained on labelled pages from ``page_samples``, once per job, in a few seconds.

Defined results: null and empty pages, and pages without main text, give an empty string;
unclosed and stray tags are read as browsers do in the common cases; repeated rows each get
their text; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import html
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.llm.page_samples import labelled_pages

# Comments, self-closed drawings, elements whose content is not text, and tags.  An unclosed one
# runs to the end.  Of the elements without text only svg can close itself.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?>[^>"']+|"[^"]*"|'[^']*'|["'])*+(?<=/)>"""
    r"|<(script|style|noscript|template|title|svg|iframe|object)(?=[\s/>]|\Z).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*'|["'])*+)>|<[!?][^>]*>""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
LABEL = re.compile(r'data-label="(\w+)"')
INLINE = frozenset("a abbr acronym b bdi bdo big cite code del dfn em font i img ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that an opening tag of the same kind closes.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NESTING = frozenset("ul ol dl table article section div main aside nav select blockquote".split())


@dataclass
class Block:
    path: tuple[str, ...]
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    label: bool = False

    @functools.cached_property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())

    def features(self) -> tuple[str, ...]:
        words = self.text.count(" ") + 1
        share = self.linked / max(1, len(self.text))
        return (f"words {min(5, words.bit_length())}", f"linked {min(2, int(share * 2.5))}",
                f"sentence {self.text[-1] in '.!?:;…。'}", f"rights {'©' in self.text}")


def element_features(tag: str, attributes: str) -> tuple[str, ...]:
    if tag in INLINE:
        return ()
    names = " ".join("".join(m) for m in NAMES.findall(attributes)) if "=" in attributes else ""
    words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
    return (f"in {tag}", *(f"named {w}" for w in dict.fromkeys(words)),
            *(f"starts {w}" for w in dict.fromkeys(w[:5] for w in words if len(w) > 4)))


def blocks(page: str | None) -> list[Block]:
    """The leaf blocks of a page with text, in page order."""
    page = page or ""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...], bool]] = [("", (), False)]
    links, current, at = 0, None, 0

    def text(raw: str) -> None:
        nonlocal current
        if raw and (current or not raw.isspace()):
            if current is None:
                current = Block(stack[-1][1], label=stack[-1][2])
                found.append(current)
            value = html.unescape(raw) if "&" in raw else raw
            current.parts.append(value)
            if links:
                current.linked += len(value)

    for m in MARKUP.finditer(page):
        text(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text(" ")
            continue
        if tag not in INLINE:
            current = None
        if tag in VOID:
            continue
        if m[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
                if tag in INLINE and stack[i][0] not in INLINE:
                    break
        else:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in CLOSES.get(tag, {"p"} if tag not in INLINE else ()):
                    del stack[i:]
                    break
                if stack[i][0] in NESTING:
                    break
            label = LABEL.search(m[4])
            stack.append((tag, stack[-1][1] + element_features(tag, m[4]),
                          label[1] == "main" if label else stack[-1][2]))
        links = sum(1 for s in stack if s[0] == "a") if tag == "a" or links else 0
    text(page[at:])
    return [b for b in found if b.text]


@dataclass(frozen=True)
class Model:
    """``weights`` for "other" and "main" of each feature, ``moves`` between neighbours."""
    weights: dict[str, tuple[float, float]]
    moves: tuple[tuple[float, float], tuple[float, float]]

    def decode(self, page: list[Block]) -> list[bool]:
        """The best labels of the whole page."""
        known: dict[tuple, tuple[float, float]] = {}

        def total(features: tuple[str, ...]) -> tuple[float, float]:
            if features not in known:
                pairs = [self.weights[f] for f in features if f in self.weights]
                known[features] = sum(p[0] for p in pairs), sum(p[1] for p in pairs)
            return known[features]

        (stay, enter), (leave, go_on) = self.moves
        other = main = 0.0
        back = []
        for block in page:
            path, own = total(block.path), total(block.features())
            back.append((main + leave > other + stay, main + go_on > other + enter))
            other, main = (max(other + stay, main + leave) + path[0] + own[0],
                           max(other + enter, main + go_on) + path[1] + own[1])
        labels, label = [], main > other
        for step in reversed(back):
            labels.append(label)
            label = step[label]
        return labels[::-1]

    def main_text(self, page: str | None) -> str:
        found = blocks(page)
        return "\n\n".join(b.text for b, main in zip(found, self.decode(found)) if main)


def train(pages: list[str], rounds: int = 60, rate: float = 1.0, penalty: float = 1e-4) -> Model:
    """Fit the field to pages whose elements carry ``data-label``, by gradient steps on the
    likelihood of whole label sequences (forward-backward over all pages at once)."""
    chains = [blocks(page) for page in pages]
    longest = max(map(len, chains))
    names: dict[str, int] = {}
    lists = [[[names.setdefault(f, len(names) + 1) for f in b.path + b.features()] for b in c] for c in chains]
    width = max(len(f) for c in lists for f in c)
    grams = np.zeros((len(chains), longest, width), np.int64)  # feature 0 pads
    labels = np.zeros((len(chains), longest), np.int64)
    real = np.zeros((len(chains), longest), bool)
    for i, chain in enumerate(chains):
        for t, block in enumerate(chain):
            grams[i, t, :len(lists[i][t])] = lists[i][t]
            labels[i, t], real[i, t] = block.label, True
    truth = np.eye(2)[labels] * real[..., None]
    pairs = real[:, 1:, None, None] * truth[:, :-1, :, None] * truth[:, 1:, None, :]
    weights, moves = np.zeros((len(names) + 1, 2)), np.zeros((2, 2))
    seen_w, seen_m = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    for _ in range(rounds):
        score = weights[grams].sum(2) * real[..., None]
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + score[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(moves + (score + behind)[:, t + 1, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], step, 0)
        norm = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        chance = np.exp(ahead + behind - norm) * real[..., None]
        both = np.exp(ahead[:, :-1, :, None] + moves + (score + behind)[:, 1:, None, :] - norm[..., None]) \
            * real[:, 1:, None, None]
        error = truth - chance
        slope = np.stack([np.bincount(grams.ravel(), np.repeat(error[..., k].ravel(), width), len(weights))
                          for k in (0, 1)], 1) / len(chains) - penalty * weights
        slope[0] = 0
        move_slope = (pairs - both).sum((0, 1)) / len(chains) - penalty * moves
        seen_w += slope ** 2
        seen_m += move_slope ** 2
        weights += rate * slope / np.sqrt(seen_w)
        moves += rate * move_slope / np.sqrt(seen_m)
    return Model({name: tuple(weights[i].tolist()) for name, i in names.items()},
                 tuple(map(tuple, moves.tolist())))


def main_text(page: Column, model: Model | None = None) -> Column:
    """The main text of a column of pages."""
    model = model or train(labelled_pages())

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(model.main_text)

    return extract(page)
