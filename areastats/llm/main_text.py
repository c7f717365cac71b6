"""Main text of web pages by a conditional random field.

A page is a chain of leaf blocks, each main text or not.  The tags and class names around
a block and the form of its text speak for one or the other, and so does the label of the
block before.  The weights are trained on labelled pages; Viterbi decoding finds the most
likely labels of a page as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from areastats.llm.page_blocks import Element, LeafBlock, leaf_blocks

LENGTHS = (2, 6, 15, 40, 100, 300)
TRAINING_STEPS = 300
STEP, DECAY = 0.1, 0.002


def _around(element: Element | None) -> set[str]:
    """Features of the elements around a block: each tag, each name, and the innermost tag."""
    found = {f"is {element.tag}"} if element else set()
    while element:
        found |= _own(element)
        element = element.outer
    return found


def _own(element: Element) -> set[str]:
    return {f"in {element.tag}", *(f"named {name}" for name in element.names)}


def _form(block: LeafBlock) -> list[str]:
    """Features of the text of a block."""
    words = block.text.count(" ") + 1
    return [f"words {sum(words > x for x in LENGTHS)}", f"linked {round(block.linked * 2)}",
            f"stopped {block.text[-1] in '.!?:;'}", f"sign {any(x in block.text for x in '©®|»')}"]


@dataclass
class MainTextModel:
    """Weights: how much a feature speaks for main text, and how well the labels of two
    neighbours go together (row: the first one; 1: main text)."""

    features: dict[str, float]
    follows: np.ndarray
    begins: np.ndarray

    @staticmethod
    def train(pages: list[tuple[str, list[bool]]]) -> MainTextModel:
        """Fit by gradient ascent on the likelihood of the labels of ``pages``: pairs of
        HTML and one label for each of its leaf blocks."""
        chains = [(leaf_blocks(page), labels) for page, labels in pages if labels]
        width = max(len(labels) for _, labels in chains)
        described = [[_around(b.inside) | {*_form(b)} for b in blocks] for blocks, _ in chains]
        names = {name: k for k, name in enumerate(sorted({x for page in described for block in page for x in block}))}
        inputs = np.zeros((len(chains), width, len(names)), np.float32)
        truth, real = np.zeros((len(chains), width), int), np.zeros((len(chains), width), bool)
        for p, (page, (_, labels)) in enumerate(zip(described, chains)):
            truth[p, :len(labels)], real[p, :len(labels)] = labels, True
            for b, block in enumerate(page):
                inputs[p, b, [names[x] for x in block]] = 1
        flat, pairs = inputs[real], real[:, 1:]
        seen_pairs = np.array([[((truth[:, :-1] == a) & (truth[:, 1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)])
        seen_first = np.bincount(truth[:, 0], minlength=2)
        size = len(names)
        weights = np.zeros(size + 6)
        mean, square = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, TRAINING_STEPS + 1):
            unary = np.zeros((len(chains), width, 2))
            unary[..., 1][real] = flat @ weights[:size]
            single, double = _marginals(unary, weights[size:size + 4].reshape(2, 2), weights[size + 4:], real)
            gradient = np.concatenate([flat.T @ (truth[real] - single[..., 1][real]), (seen_pairs - double).ravel(),
                                       seen_first - single[:, 0].sum(0)]) / len(chains) - DECAY * weights
            mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
            weights += STEP * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        return MainTextModel({name: float(weights[k]) for name, k in names.items()},
                             weights[size:size + 4].reshape(2, 2), weights[size + 4:])

    def _support(self, block: LeafBlock) -> float:
        around = self._passed_on(block.inside)[1] + self.features.get(f"is {block.inside.tag}", 0.0) if block.inside else 0.0
        return around + sum(self.features.get(x, 0.0) for x in _form(block))

    def _passed_on(self, element: Element) -> tuple[frozenset[str], float]:
        """Features with a weight of an element and all around it, each once, and their sum.
        They are kept with the element, so deep pages take no longer than flat ones."""
        new = []
        while element and element.memo is None:
            new.append(element)
            element = element.outer
        found, total = element.memo if element else (frozenset(), 0.0)
        for element in reversed(new):
            own = {x for x in _own(element) if x in self.features and x not in found}
            if own:
                found, total = found | own, total + sum(self.features[x] for x in own)
            element.memo = found, total
        return found, total

    def labels(self, blocks: list[LeafBlock]) -> list[bool]:
        """The most likely labels of a chain of blocks."""
        (stay_out, enter), (leave, stay_in) = self.follows.tolist()
        out, main = self.begins.tolist()
        came_from = []
        for k, block in enumerate(blocks):
            support = self._support(block)
            if k:
                came_from.append((main + leave > out + stay_out, main + stay_in > out + enter))
                out, main = max(out + stay_out, main + leave), max(out + enter, main + stay_in)
            main += support
        found = [main > out] if blocks else []
        for choice in reversed(came_from):
            found.append(choice[found[-1]])
        return found[::-1]

    def extract(self, page: str | None) -> str:
        """Main text of a page: its blocks in page order, joined by one space."""
        blocks = leaf_blocks(page or "")
        return " ".join(block.text for block, main in zip(blocks, self.labels(blocks)) if main)


def _marginals(unary: np.ndarray, follows: np.ndarray, begins: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each place, and expected number of neighbours with
    each pair of labels, summed over all chains (forward-backward in logarithms)."""
    width = unary.shape[1]
    forward, backward = np.zeros_like(unary), np.zeros_like(unary)
    forward[:, 0] = unary[:, 0] + begins
    for k in range(1, width):
        moved = np.logaddexp(*np.moveaxis(forward[:, k - 1, :, None] + follows, 1, 0)) + unary[:, k]
        forward[:, k] = np.where(real[:, k, None], moved, forward[:, k - 1])
    whole = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
    double = np.zeros((2, 2))
    for k in range(width - 2, -1, -1):
        next_ = follows + (unary[:, k + 1] + backward[:, k + 1])[:, None, :]
        both = np.exp(forward[:, k, :, None] + next_ - whole[:, None, None])
        double += both[real[:, k + 1]].sum(0)
        backward[:, k] = np.where(real[:, k + 1, None], np.logaddexp(next_[..., 0], next_[..., 1]), 0.0)
    return np.exp(forward + backward - whole[:, None, None]) * real[..., None], double


def extract_main_text(page: Column, model: MainTextModel) -> Column:
    """Main text of each HTML page.  Null and empty pages, and pages without text, give
    an empty text."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array((model.extract(x.as_py()) for x in pages), pa.string(), size=len(pages))

    return extracted(page)
