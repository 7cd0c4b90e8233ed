"""Synthetic text and small tables for the corpus tests."""

import re
from random import Random

from tests.helpers import make_df

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi na po ru te vi ha ne".split(),
    "bb": "sch ung ber zei tra lich auf gen wo ck".split(),
    "cc": "eau qué ion mè ois ça eux tré ll an".split(),
}


def generate_prose(rng: Random, n_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with random tokens."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def ascii_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def shingles(words: list[str], width: int = 5) -> set[tuple]:
    starts = range(max(1, len(words) - width + 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def make_docs_df(spark, rows):
    """Create a ``doc_id, text`` DataFrame from pairs, or from texts with their index as the id."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return make_df(spark, "doc_id long, text string", pairs)
