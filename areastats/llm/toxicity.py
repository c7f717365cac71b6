"""Toxicity of texts by a weighted lexicon.

The lexicon comes from labelled texts: a word weighs more, the more often toxic texts have
it than others.  Words are compared after folding letters that look alike and digits that
stand for letters, so disguised spellings count too.  An automaton finds the lexicon's words
in a text, and also the phrases in which they are harmless.  The weights found are divided
by the text's length and turned into a probability.

Null and empty texts have no words and get the chance of a text without lexicon words.
Texts without a label teach nothing; without toxic ones the lexicon is empty.
"""

from __future__ import annotations

import math
import unicodedata
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.session import new_run_dir
from areastats.sources.files import write_parquet

# Cyrillic and Greek letters by the Latin ones they look like.
LOOKALIKES = {"a": "аα", "b": "вβ", "c": "сϲ", "e": "еε", "h": "нһ", "i": "іι", "j": "ј", "k": "кκ", "m": "м", "n": "ηп",
              "o": "оο", "p": "рρ", "s": "ѕ", "t": "тτ", "u": "υ", "v": "ѵν", "w": "ѡω", "x": "хχ", "y": "уγ"}
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g"}
# A 1 can stand for both letters, so they count as one.
SAME = {"l": "i"}
WORDS = regex.compile(r"[\p{L}\p{M}\p{N}]+").findall
# Labelled texts that teach the lexicon, at most: more of them hardly change it.
LABELLED_TEXTS = 30_000
# A word enters the lexicon if toxic texts have it too often for chance.  The limit is set so
# that about this many words of any vocabulary enter by accident.
ACCIDENTAL_WORDS = 20
# And its log-odds must reach this, or common words would count for being a little more frequent.
LEAST_WEIGHT = 1.0
# A phrase around a lexicon word is harmless if so many texts that aren't toxic have it, and
# toxic ones have it less often than any text.
HARMLESS_TEXTS = 3
# Shorter texts count as this long, so one word doesn't decide them.
LEAST_LENGTH = 50
# Weights by hundred words are counted in steps of this size to learn their meaning.
STEP = 0.1
# Parts of the labelled texts; each is scored without its own words while learning that.
FOLDS = 4


def _folding() -> dict[int, str]:
    table = {ord(char): latin for latin, chars in LOOKALIKES.items() for char in chars} | {ord(k): v for k, v in DIGITS.items()}
    return {k: SAME.get(v, v) for k, v in table.items()} | {ord(k): v for k, v in SAME.items()}


FOLDING = _folding()


def fold(text: str) -> list[str]:
    """The words of a text in lower case, with lookalikes of Latin letters replaced."""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    return WORDS(text.lower().translate(FOLDING))


@dataclass
class ToxicLexicon:
    """Words with a weight for each variant of the lexicon, harmless phrases of two words, and
    the line that turns density into log-odds."""

    weights: dict[str, tuple[float, ...]]
    harmless: set[str] = field(default_factory=set)
    slope: float = 0.0
    offset: float = 0.0

    def __post_init__(self):
        self._automaton = ahocorasick.Automaton()
        for phrase in self.harmless:
            self._automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
        for word, weight in self.weights.items():
            self._automaton.add_word(f" {word} ", (len(word) + 2, weight))
        if self.weights:
            self._automaton.make_automaton()

    def __reduce__(self):
        return ToxicLexicon, (self.weights, self.harmless, self.slope, self.offset)

    def density(self, words: list[str], variant: int = 0) -> float:
        """Weight of the lexicon words outside harmless phrases, by hundred words of the text."""
        if not self.weights:
            return 0.0
        starts, ends, found = set(), set(), []
        for end, (length, weights) in self._automaton.iter(f" {' '.join(words)} "):
            if weights is None:
                starts.add(end - length)
                ends.add(end)
            else:
                found.append((end - length, end, weights[variant]))
        weight = sum(x for start, end, x in found if start not in starts and end not in ends)
        return 100 * weight / max(len(words), LEAST_LENGTH)

    def chance(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        return 1 / (1 + math.exp(-self.offset - self.slope * self.density(fold(text or ""))))

    def score(self, text: Column) -> Column:
        """Probability that each text is toxic, from 0 to 1."""
        shipped = self

        @F.arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            return pa.array((shipped.chance(x.as_py()) for x in texts), pa.float64(), size=len(texts))

        return scores(text)


def _weight(toxic: int, other: int, all_toxic: int, all_other: int, least: float) -> float:
    """Log-odds of a word that so many toxic and other texts have; 0 if they are low or if chance
    could explain them, that is, with a probability (Chernoff's bound) above exp(-``least``)."""
    texts, expected = toxic + other, all_toxic / max(all_toxic + all_other, 1)
    share = toxic / max(texts, 1)
    if share <= expected or expected == 0:
        return 0.0
    unlikely = share * math.log(share / expected) + ((1 - share) * math.log((1 - share) / (1 - expected)) if share < 1 else 0)
    if texts * unlikely < least:
        return 0.0
    weight = math.log((toxic + 0.5) / (all_toxic + 1)) - math.log((other + 0.5) / (all_other + 1))
    return weight if weight >= LEAST_WEIGHT else 0.0


def _line(density: np.ndarray, toxic: np.ndarray, times: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression, by Newton's method.  A small penalty keeps
    them finite where density splits the texts perfectly."""
    design, line = np.column_stack([density, np.ones(len(density))]), np.zeros(2)
    penalty = np.array([0.1, 0.01])
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        curve = design.T @ (design * (times * chance * (1 - chance))[:, None]) + np.diag(penalty)
        step = np.linalg.solve(curve, design.T @ (times * (toxic - chance)) - penalty * line)
        line = line + np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-9:
            break
    return max(float(line[0]), 0.0), float(line[1])


def some_labels(labels: DataFrame, key: str, label: str) -> DataFrame:
    """``key, label`` of at most LABELLED_TEXTS labelled keys, chosen by a hash: few enough to
    send to every executor."""
    known = labels.filter(F.col(label).isNotNull()).select(key, label)
    return F.broadcast(known.orderBy(F.xxhash64(key), key, label).limit(LABELLED_TEXTS))


def learn(labelled: DataFrame, text: str, label: str) -> ToxicLexicon:
    """The lexicon that labelled texts teach; ``label`` is 1 for toxic ones, 0 for others.

    The number of texts should be bounded, as by ``some_labels``: the lexicon grows with it
    and goes to every executor."""
    @F.arrow_udf("string")
    def folded_words(texts: pa.Array) -> pa.Array:
        return pa.array((" ".join(fold(x.as_py() or "")) for x in texts), pa.string(), size=len(texts))

    folder = new_run_dir(labelled.sparkSession, "toxicity")
    texts = write_parquet(labelled.filter(F.col(label).isNotNull()).select(
        (F.col(label) == 1).cast("long").alias("toxic"), folded_words(text).alias("text"),
        F.pmod(F.xxhash64(text), F.lit(FOLDS)).cast("int").alias("part")), f"{folder}/labelled")
    counts = [F.count_if((F.col("part") == part) & (F.col("toxic") == toxic)) for toxic in (1, 0) for part in range(FOLDS)]
    every = np.array(texts.agg(*counts).first()).reshape(2, FOLDS)
    all_toxic, all_other = map(int, every.sum(1))

    words = texts.select("toxic", "part", F.explode(F.array_distinct(F.split("text", " "))).alias("word")).filter("word <> ''")
    in_toxic = write_parquet(words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.array(*counts).alias("counts"))
                             .filter("toxic > 0"), f"{folder}/words")
    least, weights = math.log(max(in_toxic.count() / ACCIDENTAL_WORDS, 1)) + 1, {}
    # One text can't prove a word, however rare toxic texts are.
    for word, _, counted in in_toxic.filter("toxic > 1").toLocalIterator():
        mine = np.array(counted).reshape(2, FOLDS)
        weight = _weight(*map(int, mine.sum(1)), all_toxic, all_other, least)
        if weight > 0:
            weights[word] = (weight, *(_weight(*map(int, mine.sum(1) - mine[:, k]), *map(int, every.sum(1) - every[:, k]), least)
                                       for k in range(FOLDS)))

    @F.arrow_udf("array<string>")
    def phrases(folded: pa.Array) -> pa.Array:
        found = []
        for words in (x.as_py().split(" ") for x in folded):
            found.append({f"{a} {b}" for a, b in zip(words, words[1:]) if a in weights or b in weights})
        return pa.array(map(list, found), pa.list_(pa.string()), size=len(found))

    around = texts.select("toxic", F.explode(phrases("text")).alias("phrase")).groupBy("phrase").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other"))
    harmless = around.filter((F.col("other") >= HARMLESS_TEXTS) & (F.col("toxic") * all_other < F.col("other") * all_toxic))
    spared = {row.phrase for row in harmless.collect()}
    lexicon = ToxicLexicon(weights, spared)

    @F.arrow_udf("double")
    def unseen_density(folded: pa.Array, parts: pa.Array) -> pa.Array:
        return pa.array((lexicon.density(x.as_py().split(" "), 1 + part.as_py()) for x, part in zip(folded, parts)),
                        pa.float64(), size=len(folded))

    # Texts of one density and kind are counted together, so the driver gets a short list.
    levels = texts.groupBy(F.round(unseen_density("text", "part") / STEP).alias("level"), "toxic").count().collect()
    level, toxic, times = np.array(levels, float).reshape(-1, 3).T
    slope, offset = _line(level * STEP, toxic, times)
    return ToxicLexicon(weights, spared, slope, offset)
