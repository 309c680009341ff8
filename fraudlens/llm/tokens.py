"""Token ids of whole texts, encoding each distinct word once.

The vocabulary must be a BPE that never joins what white space separates and marks the
ends of words, so that the ids of a text are those of its pieces one after another.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

REMEMBERED = 400_000
WORDS_A_TEXT = 1000
MARKS = b".,;:!?%&*$#|"


def vocabulary_file(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the word BPE in ``$TOKENIZER_DIR``.

    Jobs read it once and send it along with their tasks, so executors need no such file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def word_encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


class WordEncoder:
    """Encodes texts to ids as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        model = json.loads(vocabulary)["model"]
        suffix = model["end_of_word_suffix"]
        self.ends = np.zeros(max(model["vocab"].values()) + 1, bool)
        self.ends[[i for token, i in model["vocab"].items() if token.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}
        self.recurring: set[bytes] = set()  # known pieces that later texts had again

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of every text, without special tokens; null counts as empty.

        Arrow numbers the distinct pieces of all texts, so that each is looked up once.
        """
        split = pc.split_pattern(pa.array([self._spaced(text or "") for text in texts], pa.large_binary()), " ")
        numbered = split.flatten().dictionary_encode()
        pieces = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:  # most pieces never occur again
            self.known = {piece: self.known[piece] for piece in self.recurring}
            self.recurring = set()
        new = set(pieces).difference(self.known)
        self.recurring.update(piece for piece in pieces if piece not in new)
        self._learn(new)

        found = [self.known[piece] for piece in pieces]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts, number = np.cumsum(sizes) - sizes, numbered.indices.to_numpy()
        ends = np.r_[0, np.cumsum(sizes[number])]
        places = np.repeat(starts[number] - ends[:-1], sizes[number]) + np.arange(ends[-1])
        data = np.frombuffer(b"".join(found), "<u4")[places].tobytes()
        bounds = (4 * ends[split.offsets.to_numpy()]).tolist()
        return [data[i:j] for i, j in zip(bounds, bounds[1:], strict=False)]

    @staticmethod
    def _spaced(text: str) -> bytes:
        """The text as bytes, with a space between every two of its pieces."""
        data = text.encode("utf-8", "surrogatepass")
        # Lower case comes later anyway; done here, it halves the words to remember. With
        # combining marks (bytes CC and CD) it could change which letters they join.
        if b"\xcc" not in data and b"\xcd" not in data:
            data = data.lower()
        return data.replace(b"\n", b" ")

    def _learn(self, pieces: set[bytes]) -> None:
        """Encode new pieces: words of letters together, marks after them once."""
        marked = []
        single = {piece for piece in pieces if piece.isalpha()}
        for piece in pieces - single:
            word = piece.rstrip(MARKS)
            if word.isalpha() or self._plain(word.decode("utf-8", "surrogatepass")):
                single.add(word)
                if len(word) < len(piece):
                    marked.append((piece, word, piece[len(word):]))
            else:
                self.known[piece] = self._alone(piece)
        self._learn_words(list(single.difference(self.known)))
        for piece, word, marks in marked:
            if marks not in self.known:
                self.known[marks] = self._alone(marks)
            self.known[piece] = self.known[word] + self.known[marks]

    def _learn_words(self, words: list[bytes]) -> None:
        """Encode words in common texts and cut the ids apart at the ends of words.

        Each call takes one text, for which the tokenizer starts no threads: a task has one core.
        """
        for start in range(0, len(words), WORDS_A_TEXT):
            part = words[start:start + WORDS_A_TEXT]
            encoded = self.tokenizer.encode_batch_fast([b" ".join(part).decode()], add_special_tokens=False)
            ids = np.array(encoded[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            data = ids.tobytes()
            self.known.update(zip(part, [data[i:j] for i, j in zip([0, *ends], ends, strict=False)], strict=True))

    def _alone(self, piece: bytes) -> bytes:
        encoded = self.tokenizer.encode(piece.decode("utf-8", "surrogatepass"), add_special_tokens=False)
        return np.array(encoded.ids, "<u4").tobytes()

    @staticmethod
    def _plain(word: str) -> bool:
        """Letters of Latin scripts alone, which are one word to the tokenizer."""
        return word.isalpha() and max(word) < "ɐ" and word.lower().isalpha()
