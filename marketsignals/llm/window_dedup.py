"""Removal of passages that occur more than once, by counting word windows.

Each window of a fixed number of words has a Rabin-Karp hash, which follows from running sums over the
text. Spark counts equal windows over the corpus, and those found twice or more merge
into maximal stretches to remove. Windows that share the same neighbourhood are counted together, see
:mod:`.repeats`, so that a corpus needs far fewer rows than it has words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsignals.llm.repeats import Repeats, cut_repeats

#: Passages of so many words are removed wherever they occur twice.
WINDOW = 35


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``cut``, see :func:`.repeats.cut_repeats`, counted in words.

    Every word goes that lies in a window of ``window`` words whose sequence also starts anywhere
    else, in the same document or another; no occurrence is spared. Words are what white space separates,
    compared as written. Windows are judged on the input, not on what is left. White space after a
    kept word stays. Texts with fewer words, empty ones and nulls stay as they are.
    """
    return cut_repeats(docs, Repeats("word", window, max(1, window // 3), keep_first=False), id_col, text_col)


def cleaned(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same rows and columns, the texts without repeated passages and ``n_chars``, if there is such a column, to match."""
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kept = F.when(F.col("text").isNotNull(), F.col("cut.kept").cast("string"))
    new = {text_col: kept, "n_chars": F.length(kept).cast("long")}
    return drop_repeated_passages(packed, window).select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
