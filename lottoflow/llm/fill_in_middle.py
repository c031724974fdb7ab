"""Fill-in-the-middle examples: texts cut in three at random units and put in a new order.

A unit is a run of the letters A-Z and a-z, or any other single character. Cuts are drawn
as ranks among the units, while a text is cut at code points. An indexable skip list links
the two: its lowest lane holds the units, each express lane above skips several links of
the lane below, and every link knows how many units and how many code points it spans.
Going down from the top lane, a search adds up widths until it stands before the unit it
wants, in steps that grow with the logarithm of the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, so many are cut; of 100 cut texts, so many start with their suffix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20
_SKIP = 16
_MADE = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class UnitSkipList:
    """The units of a text, to find the code point at which any of them starts."""

    def __init__(self, text: str) -> None:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        lower = codes | 32
        letter = (lower >= ord("a")) & (lower <= ord("z")) & (codes < 128)
        starts = np.flatnonzero(~(letter & np.concatenate([[False], letter[:-1]])))
        self.units = len(starts)
        chars = np.diff(starts, append=len(codes))
        #: From the lowest lane up: the units and the code points that each link spans.
        self.lanes = [(np.ones(len(chars), dtype=np.int64), chars)]
        while len(chars) > _SKIP:
            ends = np.arange(0, len(chars), _SKIP)
            self.lanes.append(tuple(np.add.reduceat(widths, ends) for widths in self.lanes[-1]))
            chars = self.lanes[-1][1]

    def chars_before(self, rank: int) -> int:
        """The code points in front of unit ``rank``, counted from 0."""
        at = units = chars = 0
        for spans, widths in reversed(self.lanes):
            while at < len(spans) and units + spans[at] <= rank:
                units += int(spans[at])
                chars += int(widths[at])
                at += 1
            at *= _SKIP
        return chars


def rearrange(text: str, draws: tuple[int, int, int, int]) -> tuple[int, str, int | None, int | None, str]:
    """The units of ``text``, its new form, the lengths of its prefix and middle, and the new text.

    The first two draws place the cuts, the third decides whether to cut at all and the
    fourth which part comes first. A text that is empty or holds one of the marks stays plain.
    """
    units = UnitSkipList(text)
    first, second, cut, order = draws
    if not text or cut % 100 >= CUT_PERCENT or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return units.units, "plain", None, None, text
    a, b = (units.chars_before(rank % (units.units + 1)) for rank in (first, second))
    a, b = min(a, b), max(a, b)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < SUFFIX_FIRST_PERCENT:
        return units.units, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return units.units, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def _rearranged(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            draws = zip(*(column.to_pylist() for column in part.columns[2:]))
            made = [rearrange(text.as_py() or "", four) for text, four in zip(part.column(1), draws)]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*made), kinds)]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=names)


def draws_of(id_col: str, turn: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the document's id and ``turn`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{turn}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]


def fill_in_middle(docs: DataFrame, turn: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One example per document, cut anew for every ``turn`` through the corpus.

    Returns ``doc_id``, ``n`` (units), ``form`` (``psm``, ``spm`` or ``plain``),
    ``prefix_chars`` and ``middle_chars`` (NULL if plain) and ``output``, the text to train
    on. A NULL text counts as empty; rows with equal ids are cut at equal ranks, and all rows
    without an id draw the same numbers. Other columns are left out.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), *draws_of(id_col, turn))
    return rows.mapInArrow(_rearranged, _MADE)


def restored(output: Column | str, form: Column | str) -> Column:
    """The original text, from an example's ``output`` and ``form`` alone."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "<[PSM]>", -1)  # an example that was cut holds each mark once
    first, second, middle = (F.get(parts, k) for k in (1, 2, 3))
    return (
        F.when(form == "psm", F.concat(first, middle, second))
        .when(form == "spm", F.concat(second, middle, first))
        .otherwise(output)
    )
