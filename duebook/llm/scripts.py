"""Map letters to their Unicode script (writing system)."""

import sys
from functools import cache

import numpy as np
import regex

# Unicode script names. Letters in unlisted scripts map to `Other`, and non-letters to `None`.
SCRIPTS = (
    "None",
    "Other",
    "Latin",
    "Greek",
    "Cyrillic",
    "Hebrew",
    "Arabic",
    "Devanagari",
    "Thai",
    "Hangul",
    "Han",
    "Hiragana",
    "Katakana",
)


@cache
def script_lookup_table() -> np.ndarray:
    """Return an array mapping each code point to its index in `SCRIPTS`, or 0 for non-letters."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    script_ids = np.zeros(len(code_points), np.uint8)
    for letter_match in regex.finditer(r"\p{L}+", all_chars):
        script_ids[letter_match.start() : letter_match.end()] = 1
    for script_id, script in enumerate(SCRIPTS[2:], 2):
        for script_match in regex.finditer(rf"\p{{Script={script}}}+", all_chars):
            script_ids[script_match.start() : script_match.end()] *= script_id
    return script_ids
