"""Invented texts for the tests."""

from __future__ import annotations

import random


def prose(seed: int, n: int) -> str:
    """Invented words of a few syllables."""
    dice = random.Random(seed)
    word = lambda: "".join(dice.choice(["ka", "lo", "mi", "ter", "sun", "dra", "vel"]) for _ in range(dice.randint(1, 4)))
    return " ".join(word() for _ in range(n))
