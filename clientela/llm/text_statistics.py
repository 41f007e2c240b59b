"""Counts over one text that the quality rules and the quality model are built on."""

from __future__ import annotations

import numpy as np

#: The ASCII white space that separates words.
WHITE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"

#: Names of the counts, in the order in which ``text_counts`` returns them.
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_upper", "n_digits", "n_marks",
)


def repeated_words(codes: np.ndarray, distinct: int, width: int = 3) -> int:
    """Words covered by windows of ``width`` words that occur at least twice; ``codes`` number the words."""
    if len(codes) <= width or distinct == len(codes):
        return 0
    windows, span = codes[: len(codes) - width + 1], distinct
    for k in range(1, width):
        if span > (1 << 62) // distinct:
            windows = np.unique(windows, return_inverse=True)[1]
            span = len(codes)
        windows = windows * distinct + codes[k : len(codes) - width + 1 + k]
        span *= distinct
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    twice = times[which] > 1
    covered = np.zeros(len(codes), bool)
    for k in range(width):
        covered[k : k + len(twice)] |= twice
    return int(covered.sum())


def text_counts(text: str) -> tuple[int, ...]:
    """The counts of ``COUNTS`` for one text; an empty text has zeros."""
    data = text.encode()
    words = data.split()
    code = {w: i for i, w in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(code.__getitem__, words), np.int64, len(words))
    lines, seen = 0, set()
    for line in text.split("\n"):
        if line.strip(WHITE):
            lines += 1
            seen.add(line)
    letters = np.frombuffer(data, np.uint8)
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE)),
        sum(map(text.count, SYMBOLS)),
        lines - len(seen),
        repeated_words(codes, len(code)),
        lines,
        len(code),
        int(np.count_nonzero((letters - 65).astype(np.uint8) < 26)),
        int(np.count_nonzero((letters - 48).astype(np.uint8) < 10)),
        text.count("!") + text.count("?"),
    )
