"""Whole-text tokenizing at corpus speed: encode each distinct word once per worker.

Byte-pair tokenizers cut a text into words before they merge anything, so a text's ids are
its words' ids one after another.  :class:`WordEncoder` keeps the ids of the words it has
seen and asks the tokenizer only for new ones.  It cuts at single spaces between other
characters, where the supported tokenizers always cut as well; texts and tokenizers for
which that isn't certain are encoded whole.  The ids are always those of
``Tokenizer.encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable

from tokenizers import Tokenizer

CACHED_WORDS = 350_000
BYTE_LEVEL_SPACE = "\u0120"  # how byte-level vocabularies write a space
LATIN_END = "\u0250"
ENDING_MARKS = ".,;:!?*#$%&"
END_ID = 0

_encoders: dict[tuple[str, int], WordEncoder] = {}


def tokenizer_json(path: str | None, name: str) -> str:
    """The text of a tokenizer file, read once by the session's own process and sent to the tasks.

    ``path`` may be the file or its folder, and defaults to the folder in TOKENIZER_DIR.
    """
    path = path or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, name) if os.path.isdir(path) else path, encoding="utf-8") as file:
        return file.read()


def encoder_for(definition: str) -> WordEncoder:
    """The worker's encoder for this tokenizer; its cache outlives a single task."""
    key = (definition[:100], hash(definition))
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def _space_rule(spec: dict) -> str | None:
    """What becomes of a single space between words: ``joined`` to the next word, ``dropped``, or unknown."""
    cut = spec.get("pre_tokenizer") or {}
    if spec["model"].get("type") != "BPE" or spec["model"].get("dropout") or spec.get("truncation") or spec.get("padding"):
        return None
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in spec["added_tokens"]):
        return None
    if cut.get("type") == "ByteLevel" and cut.get("use_regex") and not cut["add_prefix_space"] and not spec.get("normalizer"):
        return "joined"
    steps = cut.get("pretokenizers") or [{}]
    if steps[0].get("behavior") == "Removed" and steps[0].get("invert") and r"[^\s" in steps[0]["pattern"].get("Regex", ""):
        return "dropped"
    return None


class IrregularSpace(Exception):
    """A space beside other white space, where the tokenizer may cut elsewhere."""


class KnownWords(dict[str, bytes]):
    """The ids of words; a missing word's are found on its first use."""

    def __init__(self, learn: Callable[[str], bytes]):
        super().__init__()
        self.learn = learn

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.learn(word)
        return ids


class WordEncoder:
    """Encodes whole texts to arrays of 32-bit ids in their little-endian bytes."""

    def __init__(self, definition: str, cached_words: int = CACHED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
        spec = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.rule = _space_rule(spec)
        special = "".join(t["content"] for t in spec["added_tokens"])
        self.marks = "".join(m for m in ENDING_MARKS if m not in special)
        if self.rule:
            latin = [c for c in map(chr, range(0x80, ord(LATIN_END))) if c.isalpha()]
            self.letters = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in latin}
        self.cached_words = cached_words
        self.words, self.pieces = KnownWords(self._learn), KnownWords(self.whole)
        self.older: dict[str, bytes] = {}  # the generation before, from which words in use move over

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        if self.rule is None:
            return self.whole(text)
        if len(self.words) > self.cached_words:
            self.older, self.words = self.words, KnownWords(self._learn)
        if len(self.pieces) > self.cached_words:
            self.pieces.clear()
        if self.rule == "dropped":
            return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))
        if " \n" in text or "\n\n" in text or "\n " in text:
            return self.whole(text)
        # A line's first word keeps its line break, and has no space.
        head, space, rest = text.replace("\n", " \n").partition(" ")
        if not space or not head or head[-1].isspace():
            return self.whole(text)
        try:
            return self.pieces[head] + b"".join(map(self.words.__getitem__, rest.split(" ")))
        except IrregularSpace:
            return self.whole(text)

    def _learn(self, word: str) -> bytes:
        """The ids of a word after a space, or after the line break that it starts with."""
        if word in self.older:
            return self.older[word]
        core = word.rstrip(self.marks)
        if core != word and core[-1:] < LATIN_END and core[-1:].lower().isalpha():  # some letters turn into two characters
            return self.words[core] + self.pieces[word[len(core) :]]
        if self.rule == "dropped":
            letters = word.lower()
            return self._merged(letters) if self._latin(letters) else self.whole(word)
        if self._latin(word):
            return self._merged(word, BYTE_LEVEL_SPACE)
        line = word.removeprefix("\n")
        if not line or line[0].isspace() or line[-1].isspace():
            raise IrregularSpace
        if line == word:
            return self.whole(f" {word}")
        return self.pieces["\n"] + (self._merged(line) if self._latin(line) else self.whole(line))

    @staticmethod
    def _latin(word: str) -> bool:
        return word.isalpha() and (word.isascii() or max(word) < LATIN_END)

    def _merged(self, letters: str, space: str = "") -> bytes:
        """The ids of letters that are a single word for the tokenizer, so they merge right away."""
        return array("I", [t.id for t in self.model.tokenize(space + letters.translate(self.letters))]).tobytes()
