"""Fill-in-the-middle: move the middle of a text to its end, so that a model learns to fill gaps.

Texts are cut as UTF-8 bytes. Only characters of several bytes make byte places
and character places differ, so an index holds just those: where they are and how
many bytes they add. Between them, and in plain ASCII text, places are a sum.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


@dataclass(frozen=True)
class Marks:
    """What stands before each part. Marks must not share letters in a way that lets them overlap."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    @property
    def pattern(self) -> str:
        return "|".join(re.escape(m) for m in (self.prefix, self.suffix, self.middle))


class Places:
    """Converts places in a UTF-8 text between bytes and characters."""

    def __init__(self, raw: np.ndarray):
        self.at = np.flatnonzero(raw >= 0xC0)  # first bytes of the characters with several
        lead = raw[self.at]
        self.added = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0).astype(np.int64))])
        self.chars = len(raw) - int(self.added[-1])

    def char_of(self, byte: int) -> int:
        return byte - int(self.added[np.searchsorted(self.at, byte)])

    def byte_of(self, char: int) -> int:
        return char + int(self.added[np.searchsorted(self.at - self.added[:-1], char)])


def word_ends(raw: np.ndarray) -> np.ndarray:
    """Byte places after each word, taken with the white space before it; white space at the end is one more."""
    space = SPACE[raw]
    return np.append(np.flatnonzero(~space[:-1] & space[1:]) + 1, len(raw)) if len(raw) else np.zeros(0, np.int64)


def cuts(raw: np.ndarray, places: Places, draws: tuple[int, int], unit: str) -> tuple[int, int, int]:
    """Number of units, and the byte places where the middle starts and ends."""
    if unit == "characters":
        n = places.chars
        first, last = (places.byte_of(k) for k in sorted(d % (n + 1) for d in draws))
        return n, first, last
    ends = word_ends(raw)
    n = len(ends)
    first, last = (int(ends[k - 1]) if k else 0 for k in sorted(d % (n + 1) for d in draws))
    return n, first, last


MOVED = "n long, form string, prefix_chars long, middle_chars long, output string"


def fill_in_middle(
    docs: DataFrame, seed: int = 42, moved: int = 50, suffix_first: int = 80, unit: str = "words", marks: Marks = Marks()
) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every document.

    Of the texts, ``moved`` percent are cut at two places between units (``words``
    or ``characters``; n is their number) into prefix, middle and suffix. Of these,
    ``suffix_first`` percent are written suffix, prefix, middle (``spm``), the rest
    prefix, suffix, middle (``psm``), each part after its mark. The draws depend on
    seed and doc_id alone, a null one counting as empty, so repeated rows come out
    alike. Texts that are null (taken as empty), empty or hold a mark stay ``plain``
    and have no lengths. Other columns are ignored.
    """
    holds_mark = re.compile(marks.pattern).search

    @F.arrow_udf(MOVED)
    def move(texts: pa.Array, digests: pa.Array) -> pa.Array:
        rows = []
        for text, digest in zip(texts, digests):  # one at a time: texts may be very long
            text = text.as_py() or ""
            h1, h2, h3, h4 = (int(digest.as_py()[i : i + 8], 16) for i in range(0, 32, 8))
            utf8 = text.encode()
            raw = np.frombuffer(utf8, np.uint8)
            places = Places(raw)
            n, first, last = cuts(raw, places, (h1, h2), unit)
            if not text or h3 % 100 >= moved or holds_mark(text):
                rows.append((n, PLAIN, None, None, text))
                continue
            prefix, middle, suffix = utf8[:first].decode(), utf8[first:last].decode(), utf8[last:].decode()
            if h4 % 100 < suffix_first:
                form, out = SUFFIX_FIRST, marks.suffix + suffix + marks.prefix + prefix
            else:
                form, out = PREFIX_FIRST, marks.prefix + prefix + marks.suffix + suffix
            start = places.char_of(first)
            rows.append((n, form, start, places.char_of(last) - start, out + marks.middle + middle))
        names, types = zip(*(c.split() for c in MOVED.split(", ")))
        kinds = {"long": pa.int64(), "string": pa.string()}
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], names)

    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return docs.select("doc_id", move("text", draws).alias("_moved")).select("doc_id", "_moved.*")


def restored(output: str | Column = "output", form: str | Column = "form", marks: Marks = Marks()) -> Column:
    """The text that ``output`` was made of."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = F.split(output, marks.pattern, -1)
    return (
        F.when(form == PREFIX_FIRST, F.concat(part[1], part[3], part[2]))
        .when(form == SUFFIX_FIRST, F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
