"""Invented documents with the cases that text operators must bear."""

import random

WORDS = "river stone carries light over old hills while birds follow the slow wind north again past every quiet farm".split()


def documents(seed: int = 0, count: int = 40) -> list[tuple]:
    """(doc_id, text, lang): prose with shared passages, copies, repeats, nulls, odd white space and a very long text."""
    made = random.Random(seed)
    prose = lambda n: " ".join(made.choice(WORDS) + str(made.randrange(30)) for _ in range(n))
    passage = prose(60)
    texts = [prose(made.randrange(1, 120)) for _ in range(count)]
    texts += [f"{prose(20)}\n{passage}\t{prose(9)}" for _ in range(5)] + [f"{passage[:200]} {prose(3)} {passage[200:]}"]
    texts += [texts[0], texts[0], texts[3] + " end", None, None, "", " \t\n", "é" * 300, "ab" * 200, prose(50) + "\x1c\x85\u00a0" + prose(50), "a " * 90]
    texts += [prose(8_000)]
    return [(i, text, "en") for i, text in enumerate(texts)]


SCHEMA = "doc_id long, text string, lang string"
