"""Invented texts for the tests of the training-data operators."""

from __future__ import annotations

import random
import re

ODD_TEXTS = [None, "", " \n\t ", "one", "É ß İ 𝒳", "a" * 20_000]


def prose(rng: random.Random, words: int, vocabulary: int = 3000) -> str:
    """Made-up words in random order."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def ascii_words(text: str | None) -> list[str]:
    """Words as runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
