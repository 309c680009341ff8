"""Words of whole texts as 64-bit hashes, the base of every operator on word runs.

Words are hashed as UTF-8 bytes. Only A-Z are lower-cased, which for UTF-8 is exactly
what ``bytes.lower`` does, and only ASCII characters separate words, so no text is
decoded. Hashing is the same in every process and on every run.
"""

from __future__ import annotations

import numpy as np
import xxhash

# Bytes that end an alphanumeric word become spaces: all of ASCII but 0-9 and a-z.
ALNUM_WORDS = bytes(b if b >= 0x80 or chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" else 0x20
                    for b in range(256))
MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so that no bit of a hash is lost


def space_words(text: str | None) -> list[bytes]:
    """Lower-cased words between the white space characters of ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def alnum_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters and digits and all non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(ALNUM_WORDS).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of the splitmix generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` consecutive words."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, np.uint64)
    for i in range(length if count else 0):
        total += hashes[i:i + count] * np.uint64(pow(MULTIPLIER, i + 1, 2**64))
    return mixed(total)


def shingle_set(text: str | None, length: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the word runs of a text.

    A text with fewer words is one run of all its words; one without words has none.
    """
    hashes = word_hashes(space_words(text))
    if not len(hashes):
        return hashes
    runs = np.sort(run_hashes(hashes, min(length, len(hashes))))
    return runs[np.r_[True, runs[1:] != runs[:-1]]]
