"""Token ids of whole texts from a tokenizer file, at the speed of a lookup.

The byte-pair tokenizers used here never merge across the start of a run of
white space, so a text's ids are those of its space-separated pieces, one
after the other. Most pieces recur; each worker keeps the ids of those it saw.
"""

from __future__ import annotations

import os
import re
from array import array

# White space as the tokenizers see it: without the separators U+001C to U+001F.
_PIECES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
# A space inside a run of white space that goes on or ends the text belongs to the run.
_INSIDE_RUN = re.compile(r"\s \s|\s \Z")
KEPT_PIECES = 1_000_000


class PieceIds(dict):
    """The ids of a piece as little-endian 32-bit numbers, worked out when first asked for."""

    def __init__(self, tokenizer, before: str):
        super().__init__()
        self.tokenizer, self.before, self.model = tokenizer, before, tokenizer.model
        # How the model is shown a word of ASCII letters: what comes before it, and whether in lower case.
        (shown, _), = tokenizer.pre_tokenizer.pre_tokenize_str(self.normal(before + "Word"))
        self.mark, self.lowers = shown[:-4], shown.endswith("word")
        self.marks = {mark: self.encoded(mark) for mark in ".,"}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= KEPT_PIECES:  # bounds the memory; frequent pieces are back at once
            self.clear()
        if piece[-1:] in self.marks and piece[-2:-1].lower().isalpha():  # tokens never span a letter and a mark
            found = self[piece[:-1]] + self.marks[piece[-1]]
        elif piece.isascii() and piece.isalpha():  # one word for sure, so that it can go straight to the model
            found = array("I", [t.id for t in self.model.tokenize(self.mark + (piece.lower() if self.lowers else piece))]).tobytes()
        else:
            found = self.encoded(self.before + piece)
        self[piece] = found
        return found

    def normal(self, text: str) -> str:
        return self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text

    def encoded(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class TextEncoder:
    """Encodes texts with the tokenizer in ``path``; equal to encoding each whole text at once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.first, self.later = PieceIds(tokenizer, ""), PieceIds(tokenizer, " ")
        self.drops_space = not tokenizer.encode(" \n", add_special_tokens=False).ids

    def ids(self, text: str) -> bytes:
        if self.drops_space:
            return b"".join(map(self.first.__getitem__, text.replace("\n", " ").split(" ")))
        if _INSIDE_RUN.search(text):
            return b"".join(map(self.first.__getitem__, _PIECES.findall(text)))
        head, *rest = text.split(" ")
        return self.first[head] + b"".join(map(self.later.__getitem__, rest))


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This worker's encoder for the file, with the pieces seen so far."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
