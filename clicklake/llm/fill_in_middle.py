"""Fill-in-the-middle texts: a document with its middle part moved behind its end.

Texts are cut as UTF-8 bytes.  Cuts are counted in lines or in characters, so positions are
converted between characters and bytes by an index of the exceptions alone: the characters of
more than one byte, with the excess bytes up to each.  In ASCII text both positions are equal,
and the index is empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.llm.arrays import slices

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
_SLICE_BYTES = 8 << 20


class Positions:
    """Converts between character and byte positions of one UTF-8 text."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        self.bytes = np.flatnonzero(data >= 0xC0)
        first = data[self.bytes]
        self.excess = np.r_[0, np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0))]
        self.chars = self.bytes - self.excess[:-1]

    def to_chars(self, at: int) -> int:
        """The number of characters in the first ``at`` bytes, which end with a whole character."""
        return int(at - self.excess[np.searchsorted(self.bytes, at)])

    def to_bytes(self, at: int) -> int:
        """The number of bytes of the first ``at`` characters."""
        return int(at + self.excess[np.searchsorted(self.chars, at)])


def line_ends(text: bytes) -> np.ndarray:
    """Byte positions where lines begin or end, from 0 to the length; a line includes its line break."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.r_[0, ends, [len(text)] if text and not text.endswith(b"\n") else []].astype(np.int64)


def _cut(text: bytes, draws: tuple[int, int], by_line: bool) -> tuple[int, int, int, int, int]:
    """The number of units, and both cuts in bytes and in characters."""
    positions = Positions(text)
    if by_line:
        bounds = line_ends(text)
        units = len(bounds) - 1
        low, high = (int(bounds[at]) for at in sorted(draw % (units + 1) for draw in draws))
        return units, low, high, positions.to_chars(low), positions.to_chars(high)
    units = positions.to_chars(len(text))
    start, end = sorted(draw % (units + 1) for draw in draws)
    return units, positions.to_bytes(start), positions.to_bytes(end), start, end


def transform(documents: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50, by_line: bool = True,
              marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Cut every whole text twice and put the part between the cuts last.

    ``percent`` of the documents are transformed, ``suffix_first`` percent of those with the
    suffix before the prefix.  The draws depend on ``seed`` and ``doc_id`` alone, so repeated
    rows get equal results.  Empty and null texts, and texts that hold a mark, stay plain.

    Returns ``doc_id``, ``n`` (lines, or characters if not ``by_line``), ``form`` (``plain``,
    ``psm`` or ``spm``), ``prefix_chars`` and ``middle_chars`` (null if plain) and ``output``.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    form = F.when(draws[2] % 100 >= percent, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), draws[0].alias("one"),
                            draws[1].alias("other"), form.alias("form"))
    prefix_mark, suffix_mark, middle_mark = held = [mark.encode() for mark in marks]

    def arranged(text: bytes, one: int, other: int, form: str) -> tuple:
        units, low, high, start, end = _cut(text, (one, other), by_line)
        if form == "plain" or not text or any(mark in text for mark in held):
            return units, "plain", None, None, text
        prefix, suffix = prefix_mark + text[:low], suffix_mark + text[high:]
        parts = (suffix, prefix) if form == "spm" else (prefix, suffix)
        return units, form, start, end - start, b"".join([*parts, middle_mark, text[low:high]])

    def transformed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, b in slices(batch["text"].tolist(), _SLICE_BYTES):
                part = batch.iloc[a:b]
                made = pd.DataFrame([arranged(*row) for row in part.drop(columns="doc_id").itertuples(index=False)],
                                    columns=["n", "form", "prefix_chars", "middle_chars", "output"])
                made.insert(0, "doc_id", part["doc_id"].to_numpy())
                yield made.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    out = rows.mapInPandas(transformed, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output binary")
    return out.withColumn("output", F.col("output").cast("string"))


def restored(output: Column | str = "output", form: Column | str = "form", marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``transform`` was given, put together from its output and form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(re.escape(mark) for mark in marks), -1)
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(
        F.concat(parts[2], parts[3], parts[1]))
