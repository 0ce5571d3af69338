"""Texts made up for the tests: prose in two invented vocabularies, and odd cases."""

import random

ODD = [
    None, "", " ", "\n\n", "a", "don't  stop", "tabs\tand\r\nlines \n  next", "x" * 3000, "é" * 700 + " ü",
    "混ざった text и слова 123", "👩‍👩‍👧   nbsp　wide \x1c\x85", "<|endoftext|> </s> [INST]", "ab" * 900, "  lead and trail  ", "́",
]


def vocabulary(seed: int, letters: str, n: int = 400) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n)]


def prose(rng: random.Random, words: list[str], n: int, line: int = 12) -> str:
    """``n`` words, common ones first in ``words``, with a line break after every ``line`` of them."""
    chosen = [words[min(int(rng.paretovariate(0.7)) - 1, len(words) - 1)] if rng.random() < 0.6 else rng.choice(words) for _ in range(n)]
    return "\n".join(" ".join(chosen[at : at + line]) for at in range(0, n, line))
