"""Token ids of many texts with a tokenizer file, encoding each distinct word only once.

Byte-level and word-level tokenizers never merge across the space before a word, so a
text's ids are those of its words in a row. Words repeat far more than texts do; their ids
are remembered in each Python worker. Texts with runs of white space, where the cut could
matter, are cut more carefully, and tokenizers of other kinds encode whole texts.

Plain words go straight to the tokenizer's merge model, which spares them its costly search
for word borders. Which spelling of a word the model expects is found out by trial.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata
from functools import lru_cache

import numpy as np

#: Words remembered per worker; about 150 bytes each.
MEMORY = 1_000_000
#: Characters of text that are cut into words together.
CHARS_AT_ONCE = 6_000_000
#: Before white space after anything else, a text can be cut without changing its ids.
_CUT = re.compile(r"(?<=\S)(?=[ \t\n\v\f\r])")

#: White space other than spaces and line feeds.
_RARE_SPACE = re.compile(r"[^\S \n]")
#: A word, mostly of letters, and the signs that follow it.
_WORD = re.compile(r"( ?[^\W\d_]+)([.,!?;:*#$%&]*)")
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Byte-level models spell each byte as a character: visible ones as themselves, the others
#: in order from 256 on.
_SPELLING = dict(zip([b for b in range(256) if b not in _SHOWN], range(256, 324)))

_SPELLED_SPACE = chr(_SPELLING[32])


def _spaced(word: str) -> str:
    if word.isascii() and word.isprintable():
        return word.replace(" ", _SPELLED_SPACE)
    return word.encode("utf-8", "replace").decode("latin-1").translate(_SPELLING)


def _folded(word: str) -> str:
    # One by one, since only a whole word's capital sigma depends on its place.
    plain = unicodedata.normalize("NFC", word.lstrip(" "))
    return plain.lower() if plain.isascii() else "".join(map(str.lower, plain))


def _lowered(word: str) -> str:
    return _spaced(_folded(word))


def _one_word(word: str) -> bool:
    """Whether tokenizers see letters only. They cut at number signs such as ² and ½, and at
    the accents that some letters leave behind when they are lower-cased."""
    return word.isascii() or _folded(word).isalpha()


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts to little-endian ids of ``dtype``, each text followed by ``end_id``.

    Without a ``dtype`` ids take two bytes where the vocabulary allows it, else four.
    """

    def __init__(self, path: str, end_id: int | None = None, dtype: str | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        small = self.tokenizer.get_vocab_size() <= 1 << 16
        self.dtype = np.dtype(dtype or ("<u2" if small else "<u4"))
        self.end = b"" if end_id is None else self.dtype.type(end_id).tobytes()
        self.known: dict[str, bytes] = {}
        sample = ["one  two,\n three's", "one", "  two,", "\n three's"]
        whole, *parts = map(self._ids, sample)
        self.by_word = whole == b"".join(parts)
        trial = [" word", " Straße", " L'été"[:2], " naïveté", " Íslenska", " 語"]
        self.spell = next((spell for spell in (_spaced, _lowered) if self.by_word and all(
            self._merged(spell(word)) == self._ids(word) for word in trial)), None)

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids,
                        self.dtype).tobytes()

    def _merged(self, spelled: str) -> bytes:
        ids = [t.id for t in self.tokenizer.model.tokenize(spelled)]
        return struct.pack(f"<{len(ids)}{self.dtype.char}", *ids)

    def _learn(self, new: list[str]) -> dict[str, bytes]:
        """The ids of pieces that are not known yet."""
        found, known, rest = {}, self.known, []
        for piece in new:
            word = self.spell and _WORD.fullmatch(piece)
            if not word or not _one_word(word[1]):
                rest.append(piece)
                continue
            plain, signs = word.groups()
            ids = known.get(plain) or found.get(plain)
            if ids is None:
                ids = found[plain] = self._merged(self.spell(plain))
            if signs:
                tail = known.get(signs)
                if tail is None:
                    tail = known[signs] = self._ids(signs)
                found[piece] = ids + tail
        for piece, e in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            found[piece] = np.array(e.ids, self.dtype).tobytes()
        return found

    def _pieces(self, text: str) -> list[str]:
        if not self.by_word:
            return [text]
        if self.spell is _lowered and not _RARE_SPACE.search(text):  # drops case and spaces
            return (text.lower() if text.isascii() else text).split()
        pieces = text.replace("\n", " \n").split(" ")
        # Plain cuts are safe unless white space stands before a cut.
        if "" in pieces or "\n" in pieces or _RARE_SPACE.search(text):
            return _CUT.split(text)
        return [pieces[0], *[p if p[0] == "\n" else " " + p for p in pieces[1:]]]

    def encode(self, texts: list[str]) -> list[bytes]:
        done, part, size = [], [], 0
        for text in texts:
            part.append(text)
            size += len(text)
            if size > CHARS_AT_ONCE:
                done += self._encode(part)
                part, size = [], 0
        return done + self._encode(part)

    def _encode(self, texts: list[str]) -> list[bytes]:
        parts = [self._pieces(t) for t in texts]
        # The words of these texts are few enough to be found again quickly.
        words = set().union(*parts)
        ids = {word: self.known.get(word) for word in words}
        new = self._learn([word for word, found in ids.items() if found is None])
        ids.update(new)
        if len(self.known) + len(new) <= MEMORY:
            self.known.update(new)
        return [b"".join(map(ids.__getitem__, p)) + self.end for p in parts]


@lru_cache(maxsize=4)
def encoder(path: str, end_id: int | None = None, dtype: str | None = None) -> Encoder:
    """One encoder per worker process, so that its words stay known between batches."""
    return Encoder(path, end_id, dtype)
