"""Quality rules from compression.

Text that says the same thing again and again compresses far better than prose, and
encoded or random text far worse.  How well prose compresses depends on its length, so
the whole document is held against the band for its length, and every chunk of it
against one band for chunks, which finds bad stretches in a long text.  How much of a text
they may take is limited by share: a long clean text can hold a table or a list of names.

UTF-8 spends two or three bytes on a letter of most alphabets besides the Latin one, and
the first of them hardly change, so such a text would seem repetitive.  Its letters are
therefore compressed as one byte each.

Null and empty texts have no words and are rejected for being short.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
SPACE = " \t\n\x0b\x0c\r"
# What precedes the last byte of a character from U+0340 to U+07FF, and from U+0800 to
# U+1FFF without the Latin letters from U+1E00.
TWO_BYTE_LEADS = bytes(range(0xCD, 0xE0))
THREE_BYTE_LEADS = re.compile(rb"\xe0[\xa0-\xbf]|\xe1[\x80-\xb7\xbc-\xbf]")


@dataclass(frozen=True)
class CompressionBands:
    """Limits for the ratio of size to compressed size.

    ``whole`` has (bytes, lowest, highest) for texts of up to so many bytes, in rising
    order; the last one holds for longer texts too.  The values enclose documents rated
    as good prose in English, French, German and Spanish at ``level`` 3.

    Texts of more than ``wide`` bytes a character are in other scripts.  Clean ones in
    Cyrillic, Greek, Arabic, Indic, Thai and Chinese script reach down to 0.88 of the lowest
    ratios and stay below the highest, so ``wide_low`` times the lowest ratio holds for them.

    ``most_encoded`` and ``most_repetitive`` are the shares of a text that chunks below and
    above the band may take.  Lists, tables and indexes lie above it, encoded data below.
    """

    whole: tuple = (
        (256, 0.0, 2.10), (512, 1.15, 2.05), (1024, 1.28, 2.10), (2048, 1.45, 2.20), (4096, 1.60, 2.27),
        (8192, 1.75, 2.40), (16384, 1.90, 2.50), (32768, 2.00, 2.57), (65536, 2.05, 2.65), (131072, 2.05, 2.75),
        (524288, 2.05, 2.95), (2097152, 2.05, 3.15))
    chunk_bytes: int = 4096
    chunk: tuple = (1.60, 2.33)
    most_encoded: float = 0.05
    most_repetitive: float = 0.25
    level: int = 3
    wide: float = 1.3
    wide_low: float = 0.85


@dataclass(frozen=True)
class BaseLimits:
    """Limits that hold before compression is looked at."""

    least_words: int = 50
    most_repeated_percent: int = 50


def repeated_words(words: list) -> int:
    """Words inside three-word windows that occur twice or more, first ones included."""
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    covered, counted = 0, 0  # words before ``covered`` are in the count already
    for at, window in enumerate(windows):
        if times[window] > 1:
            counted += at + 3 - max(at, covered)
            covered = at + 3
    return counted


def letters_as_bytes(data: bytes) -> bytes:
    """UTF-8 text with one byte for each letter of the alphabets between Latin and Chinese."""
    return data if data.isascii() else THREE_BYTE_LEADS.sub(b"", data.translate(None, TWO_BYTE_LEADS))


def bad_shares(data: bytes, lowest: float, highest: float, step: int, compress) -> tuple[float, float]:
    """Shares of a text in chunks that compress worse than ``lowest`` and better than ``highest``.
    The last chunk ends with the text and can overlap the one before; no byte counts twice."""
    starts = [*range(0, len(data) - step, step), len(data) - step]
    chunks = [step / len(compress(data[at:at + step])) for at in starts]

    def share(bad: list[bool]) -> float:
        overlap = step - (starts[-1] - starts[-2]) if bad[-2:] == [True, True] else 0
        return (step * sum(bad) - overlap) / len(data)

    return share([ratio < lowest for ratio in chunks]), share([ratio > highest for ratio in chunks])


def inside(text: str, bands: CompressionBands, compress) -> bool:
    """Whether a text and its chunks compress like prose."""
    if not text:
        return False
    data = text.encode()
    slack = bands.wide_low if len(data) > bands.wide * len(text) else 1
    data = letters_as_bytes(data)
    whole = len(data) / len(compress(data))
    least, most = next(((a, b) for size, a, b in bands.whole if len(data) <= size), bands.whole[-1][1:])
    if not slack * least <= whole <= most:
        return False
    if len(data) < bands.chunk_bytes:
        return True
    encoded, repetitive = bad_shares(data, slack * bands.chunk[0], bands.chunk[1], bands.chunk_bytes, compress)
    return encoded <= bands.most_encoded and repetitive <= bands.most_repetitive


MEASURES = pa.struct([(name, pa.int64()) for name in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("base_failed", pa.bool_()), ("kept", pa.bool_())])


def judge(text: Column, bands: CompressionBands = CompressionBands(), base: BaseLimits = BaseLimits()) -> Column:
    """A struct with the measures of a text (n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words), ``base_failed`` and the verdict ``kept``."""

    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                 "base_failed boolean, kept boolean")
    def measured(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=bands.level).compress
        rows = []
        for value in texts:
            content = value.as_py() or ""
            data = content.encode()
            words = data.split()  # of bytes: splits at exactly the six characters of SPACE
            lines = [line for line in content.split("\n") if line.strip(SPACE)]
            repeated = repeated_words(words)
            failed = len(words) < base.least_words or 100 * repeated > base.most_repeated_percent * len(words)
            rows.append((len(words), len(content) - sum(map(content.count, SPACE)), sum(map(content.count, SYMBOLS)),
                         len(lines) - len(set(lines)), repeated, failed,
                         not failed and inside(content, bands, compress)))
        columns = list(zip(*rows)) or [()] * len(MEASURES)
        return pa.StructArray.from_arrays(
            [pa.array(values, field.type) for values, field in zip(columns, MEASURES)], fields=list(MEASURES))

    return measured(text)
