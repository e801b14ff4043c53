"""Removal of byte strings that occurred earlier in the corpus, by prefix doubling.

A suffix array puts all positions of a corpus in the order of the text that follows them, and so
brings equal strings together. Prefix doubling builds that order in rounds: positions are ranked by a short prefix,
then by pairs of ranks at growing offsets. Here two changes let it run over a large corpus. Ranks are
hashes, so that a task can give them without seeing other texts. And a
round ranks only positions that can still matter: first the anchors of all windows by
half the threshold, then, where these were not unique, each position by the pair of its own rank and the rank
half the threshold further on. That is past the threshold, so the order within longer strings is not needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketsignals.llm.repeats import Repeats, cut_repeats

#: Strings of so many bytes that occurred before are removed.
THRESHOLD = 100


def drop_seen_strings(docs: DataFrame, threshold: int = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``cut``, see :func:`.repeats.cut_repeats`.

    Every byte goes that lies in a string of ``threshold`` bytes which also starts earlier: in a document
    with a smaller id, or further ahead in the same one. Strings are compared as they stand in the
    input and never cross documents. ``kept`` can end within a character. Empty, null and short texts stay as they are; an
    empty table gives an empty result; null ids count as the largest.
    """
    return cut_repeats(docs, Repeats("byte", threshold, threshold // 2, keep_first=True), id_col, text_col)
