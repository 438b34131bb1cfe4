"""Small invented documents with the oddities that real tables hold."""

from __future__ import annotations

import random

WORDS = ("river stone under bright window carry follow seven market yellow garden paper winter answer bottle "
         "travel simple circle forest music kitchen morning silver engine letter planet number shadow").split()
DOCS = "doc_id long, text string, lang string, score string, part int"


def prose(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


def odd_documents() -> list[tuple]:
    """NULL, empty, blank, wordless, accented, very long and repeated texts, with columns whose
    names clash with those the operators add."""
    texts = [None, "", " \n\t ", "!!! ???", "é è  ü   x ", "one", prose(1), prose(1), prose(1).upper(),
             prose(2, 20_000), "a  b\n\n c   d", prose(3) + "\n" + prose(4), "　 wide　 "]
    return [(i, text, None, "x", 7) for i, text in enumerate(texts)]
