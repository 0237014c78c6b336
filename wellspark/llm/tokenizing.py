"""Token ids of many texts, each distinct piece of text encoded once per task.

Byte-level BPE never joins the blank in front of a word to what comes before it.  A text can therefore be cut
there, the pieces encoded by themselves, and their ids put together: the ids are those of the whole text.  As
most words repeat, few pieces reach the tokenizer.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import chain, islice

from tokenizers import Tokenizer

END_ID = 2
ID_BYTES = 4

#: A blank that doesn't start a word: the text around it stays in one piece.
_ODD_BLANK = re.compile(r" (?=\s|$)")
_CUT = re.compile(r" (?=\S)")
_SIGNS = ".,;:!?|$%&*#\""

#: Latin letters only: always one word to the tokenizer, so its merges can start at once.
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+")
#: Byte-level vocabularies write a byte as its Latin-1 sign; bytes without a visible one take the signs from 256 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
_SHOWN = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _split_signs(word: str) -> list[str]:
    """``word`` and the signs behind its last letter, which BPE never joins to it."""
    bare = word.rstrip(_SIGNS)
    return [bare, word[len(bare):]] if len(bare) < len(word) and bare[-1:].isalpha() else [word]


def _parts(piece: str) -> list[str]:
    """Parts of a piece that encode by themselves: also a single line end between two words is cut out."""
    head, line, tail = piece.partition("\n")
    if head and tail and not head[-1].isspace() and not tail[0].isspace():
        return [*_split_signs(head), line, *_split_signs(tail)]
    return _split_signs(piece)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids; remembers about ``remembered`` pieces."""

    def __init__(self, path: str, remembered: int = 1_400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.remembered = remembered
        self.after_blank: dict[str, bytes] = {}  # ids of a piece with a blank in front
        self.plain: dict[str, bytes] = {}

    def _learn(self, known: dict[str, bytes], before: str, pieces: set[str]) -> None:
        merge, lead, others = self.tokenizer.model.tokenize, before.translate(_SHOWN), []
        for x in pieces.difference(known):
            if _LATIN.fullmatch(x):
                signs = x if x.isascii() else x.encode().decode("latin-1").translate(_SHOWN)
                known[x] = array("I", [token.id for token in merge(lead + signs)]).tobytes()
            else:
                others.append(x)
        codes = self.tokenizer.encode_batch_fast([before + x for x in others], add_special_tokens=False)
        known.update((x, array("I", code.ids).tobytes()) for x, code in zip(others, codes))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, with the end id behind them."""
        if len(self.after_blank) + len(self.plain) > self.remembered:
            # Frequent pieces turn up early, so the first ones are worth keeping.
            self.after_blank = dict(islice(self.after_blank.items(), self.remembered // 5))
            self.plain.clear()
        cut = [_CUT.split(x) if _ODD_BLANK.search(x) else x.split(" ") for x in texts]
        firsts = [x.pop(0) for x in cut]
        new = {x: _parts(x) for x in set(chain.from_iterable(cut)).difference(self.after_blank)}
        self._learn(self.after_blank, " ", {x[0] for x in new.values()})
        self._learn(self.plain, "", {*firsts, *(y for x in new.values() for y in x[1:])})
        self.after_blank.update((x, self.after_blank[first] + b"".join([self.plain[y] for y in rest]))
                                for x, (first, *rest) in new.items() if rest)
        end, known = array("I", [END_ID]).tobytes(), self.after_blank.__getitem__
        return [self.plain[first] + b"".join(map(known, rest)) + end for first, rest in zip(firsts, cut)]


_encoders: dict[tuple[str, int], Encoder] = {}


def encoder(path: str, remembered: int = 1_400_000) -> Encoder:
    """This worker process's encoder for a tokenizer file; later tasks find its pieces remembered."""
    if (path, remembered) not in _encoders:
        _encoders[path, remembered] = Encoder(path, remembered)
    return _encoders[path, remembered]
