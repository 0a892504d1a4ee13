"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from string import punctuation

#: A word with the white space before it. A text is cut only where a space or line break follows
#: a character that isn't white space: byte-level BPE never merges across such a place.
_WORDS = re.compile(r"(?s).[^ \n]*(?:(?<=\s)[ \n]+[^ \n]*)*")
#: Byte-level BPE spells bytes as letters: printable Latin-1 as itself, the others by letters from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - _PRINTABLE))}
#: Up to here, lower case is one letter for another and no letter has a second spelling.
_LAST_LATIN = "\u024f"
#: Words kept by a worker before they make room, about 150 bytes each. Twice as many are held at most.
CACHED_WORDS = 250_000
#: Marks for words met once, by hash.
_SLOTS = 1 << 21


class _WhiteSpaceRun(Exception):
    """A text with white space beside a space or line break, which has to be cut with more care."""


class _KnownWords(dict):
    """Token ids of the frequent words seen lately; a word that isn't there is encoded.

    A word is kept from its second use on, as most words of a corpus stand in
    it once. Once ``CACHED_WORDS`` are held they become the old ones, of which
    only those that are used again move on.
    A string is a word after a space, or a line break and the word after it;
    a tuple holds a piece that is encoded as it stands.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self._tokenizer, self._spell = tokenizer, tokenizer.model.tokenize
        self._old, self._met = {}, bytearray(_SLOTS)
        self.keeps_spaces = bool(self.encode_whole(" "))
        self._first = "Ġ" if self.keeps_spaces else ""  # a space, as byte-level BPE spells it
        self._any_case = self.encode_whole("A") == self.encode_whole("a")
        self._marks = {mark: self.encode_whole(mark) for mark in ["\n", *punctuation]}

    def encode_whole(self, text: str) -> bytes:
        """Ids of a text by the tokenizer alone."""
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word) -> bytes:
        ids = self._old.get(word)
        if ids is None:
            ids = self._new(word)
            slot = hash(word) & _SLOTS - 1
            if not self._met[slot]:
                self._met[slot] = 1
                return ids
        if len(self) >= CACHED_WORDS:
            self._old, self._met = dict(self), bytearray(_SLOTS)
            self.clear()
        self[word] = ids
        return ids

    def _new(self, word) -> bytes:
        if type(word) is tuple:
            return self.encode_whole(word[0])
        if word.isalpha():
            if word.isascii():
                spelled = self._first + (word.lower() if self._any_case else word)
                return array("I", [token.id for token in self._spell(spelled)]).tobytes()
            return self._letters(word, self.keeps_spaces)
        start = word[:1] == "\n"
        if self.keeps_spaces and (not word or word[start : start + 1].isspace() or word[-1].isspace()):
            raise _WhiteSpaceRun
        letters = word[start:].rstrip(punctuation)
        if letters.isalpha() and letters.lower().isalpha():
            end = word[start + len(letters) :]
            ids = self._marks["\n"] + self._letters(letters, False) if start else self[letters]
            return ids + (self._marks.get(end) or self.encode_whole(end)) if end else ids
        return self.encode_whole(word if start or not self.keeps_spaces else " " + word)

    def _letters(self, word: str, after_space: bool) -> bytes:
        """Letters alone are one piece for the model, which is much faster than the whole tokenizer."""
        given, word = word, word.lower() if self._any_case else word
        if not word.isascii():
            if self._any_case and (not word.isalpha() or max(word) > _LAST_LATIN):
                return self.encode_whole(given)
            word = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return array("I", [token.id for token in self._spell(self._first + word if after_space else word)]).tobytes()


class WordTokenizer:
    """Encodes texts with a byte-level BPE tokenizer, frequent words only once.

    The ids equal those of ``Tokenizer.encode(text, add_special_tokens=False)``
    for the whole text. Words repeat far more often than they are new, so
    looking them up is several times faster than encoding every text afresh.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self._words = _KnownWords(tokenizer)
        self._split = self._pieces if self._words.keeps_spaces else self._plain_words

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return list(map(self._text, texts))

    def _text(self, text: str) -> bytes:
        known = self._words.__getitem__
        if any(token in text for token in self._special):
            return self._words.encode_whole(text)
        try:
            return b"".join(map(known, self._split(text)))
        except _WhiteSpaceRun:
            return b"".join(map(known, zip(_WORDS.findall(text))))

    @staticmethod
    def _pieces(text: str) -> list:
        """Words without the space before them; the first one stands as it is."""
        if not text:
            return []
        first, *rest = text.replace("\n", " \n").split(" ")
        return [(first,), *rest] if first else rest

    @staticmethod
    def _plain_words(text: str) -> list:
        """Words for a tokenizer that drops white space."""
        return text.replace("\n", " ").split(" ")


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept with its words for the next task of this worker."""
    return WordTokenizer(path)
