"""Cleaning of documents line by line.

Rules look at one line at a time: its punctuation, whether it is navigation, and whether it is
boilerplate. Lines that fail go. A document that loses too much of its text this way is rejected as a whole, and so is one
that is too short or repeats itself.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketsignals.llm.windows import running_sums, window_hashes, word_bounds, word_codes

#: A document may lose so much of its words' characters and still be kept.
MOST_LOST = 0.5
MIN_WORDS = 10
#: Words in repeated sequences of five may make up a fifth of a document.
SEQUENCE, MOST_REPEATED_PERCENT = 5, 20

SYMBOLS = b"#*$%&|<>"
#: Signs that separate the entries of menus.
SEPARATORS = re.compile(r"(?:^|\s)[|>»·•/→]+(?=\s|$)")
#: Two or more signs that end a word, other than dots, brackets and quotes.
PILED_MARKS = re.compile(r"[!?#*$%&~=_+^]{2,}(?=\s|$)|[#*$%&~=^](?=\s|$)")
#: What pages say about themselves rather than their subject, in English, German, French and Spanish.
PHRASES = (
    "all rights reserved", "cookie policy", "privacy policy", "terms of use", "terms of service", "enable javascript", "sign in", "log in", "subscribe now",
    "click here", "read more", "share this", "licensed under", "license, version", "creative commons",
    "alle rechte vorbehalten", "datenschutzerklärung", "nutzungsbedingungen", "cookie-richtlinie", "jetzt anmelden", "jetzt abonnieren", "hier klicken", "weiterlesen",
    "tous droits réservés", "politique de confidentialité", "conditions d'utilisation", "mentions légales", "se connecter", "abonnez-vous", "cliquez ici", "lire la suite",
    "todos los derechos reservados", "política de privacidad", "política de cookies", "condiciones de uso", "aviso legal", "iniciar sesión", "suscríbete", "haga clic aquí", "leer más")
BOILERPLATE = re.compile(rf"\b(?:{'|'.join(map(re.escape, PHRASES))})\b", re.IGNORECASE)

FOUND = ("text string, n_lines long, n_lines_removed long, lost double, n_words long, word_chars long, n_symbols long, "
         "n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean")


def line_fault(line: str) -> str | None:
    """The rule that a line fails: ``punctuation``, ``navigation``, ``boilerplate`` or none."""
    words = len(line.split())
    if not words:
        return None
    if 5 * len(PILED_MARKS.findall(line)) > words:
        return "punctuation"
    if 5 * len(SEPARATORS.findall(line)) > words:
        return "navigation"
    if words < 40 and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def repeated_words(codes: np.ndarray, length: int = SEQUENCE) -> int:
    """Words within sequences of ``length`` words that occur twice or more in the text."""
    hashes = window_hashes(running_sums(codes), length)
    _, kind, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    edges = np.zeros(len(codes) + 1, np.int64)
    at = np.flatnonzero(counts[kind] > 1)
    edges[at] += 1
    edges[at + length] -= 1
    return int((np.cumsum(edges) > 0).sum())


def judge(text: str, most_lost: float = MOST_LOST) -> tuple:
    """What the rules make of one text, in the order of :data:`FOUND`."""
    data = text.encode()
    starts, ends = word_bounds(data)
    lines = text.split("\n")
    faults = [line_fault(line) is not None for line in lines]
    size = [len("".join(line.split())) for line in lines]
    lost = sum(s for s, fault in zip(size, faults) if fault) / max(1, sum(size))
    with_words = [line for line in lines if line.encode().split()]
    repeats = repeated_words(word_codes(data, starts, ends)) if len(starts) >= SEQUENCE else 0
    failed = len(starts) < MIN_WORDS or 100 * repeats > MOST_REPEATED_PERCENT * len(starts)
    spaces = len(data) - int((ends - starts).sum())
    return ("\n".join(line for line, fault in zip(lines, faults) if not fault), len(lines), sum(faults), lost, len(starts), len(text) - spaces,
            len(data) - len(data.translate(None, SYMBOLS)), len(with_words) - len(set(with_words)), repeats, failed, not failed and lost <= most_lost)


def clean_lines(text: Column, most_lost: float = MOST_LOST) -> Column:
    """Struct column (see :data:`FOUND`) with the text of the remaining lines and the verdict on the document.

    An empty or null text has no words and is not kept.
    """
    @F.pandas_udf(FOUND)
    def of(texts):
        import pandas as pd
        return pd.DataFrame([judge(text, most_lost) for text in texts], columns=[x.split()[0] for x in FOUND.split(", ")])

    return of(F.coalesce(text.cast("string"), F.lit("")))
