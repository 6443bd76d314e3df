"""Byte-pair vocabularies: reading them, cutting texts into words, encoding words.

A word is encoded by backtracking.  An Aho-Corasick automaton proposes the
longest tokens from left to right, and each neighbouring pair is checked
for compatibility: two tokens may stand side by side exactly when merging
their joined text from scratch gives the same two tokens back.  A sequence
whose neighbours are all compatible is the one that the merges produce.
Where a pair fails, the search tries the next shorter token, then steps
back; positions found hopeless are remembered, so the work stays linear in
the length of the word.

Symbols are bytes, kept as characters 0-255.  In vocabularies that mark
the end of a word, the last byte of a word is a symbol of its own, kept as
256 + byte.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import regex

# Upper bounds of a worker's caches, in entries; a full cache starts anew.
CACHED_WORDS = 300_000
CACHED_PAIRS = 1_000_000

# How byte-level vocabularies cut a text when their file names no pattern.
BYTE_LEVEL_WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                    r"|\s+(?!\S)|\s+")

# A space between other white space, where words need not end at the space.
SPACE_RUN = re.compile(r"\s \s").search


def printable_bytes() -> dict[str, int]:
    """Character that stands for each byte in vocabulary files -> byte.

    Printable Latin-1 characters stand for themselves, the other bytes
    follow in order from character 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """A byte-pair vocabulary read from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")")
        self.pattern, self.lowers = _splitting(spec)
        self.find_words = regex.compile(self.pattern).findall
        self.suffix = model.get("end_of_word_suffix") or ""
        self.names = {i: t for t, i in model["vocab"].items()}
        self.names.update({i: t for t, i in self.specials.items()})
        self._bytes = printable_bytes()
        symbols = {t: self._symbols(t) for t in model["vocab"] if t not in self.specials}
        ids = model["vocab"]
        self.size = {ids[t]: len(s) for t, s in symbols.items()}
        # Merge order of token pairs, and the two halves of each merged token.
        self.merged: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            whole = ids[left + right]
            self.merged[ids[left], ids[right]] = rank
            self.halves.setdefault(whole, (ids[left], ids[right], rank))
        self.tokens = {s: ids[t] for t, s in symbols.items()
                       if ids[t] in self.halves or len(s) == 1}
        self.automaton = ahocorasick.Automaton()
        for s, i in self.tokens.items():
            self.automaton.add_word(s, i)
        self.automaton.make_automaton()
        self.longest = max(map(len, self.tokens))
        self._pairs: dict[tuple[int, int], bool] = {}
        self._shorter: dict[int, int | None] = {}
        self._text = {i: s for s, i in self.tokens.items()}

    def _symbols(self, token: str) -> str:
        ends = bool(self.suffix) and token.endswith(self.suffix)
        raw = [self._bytes[c] for c in (token[:-len(self.suffix)] if ends else token)]
        if ends:
            raw[-1] += 256
        return "".join(map(chr, raw))

    def words(self, text: str) -> list[str]:
        """The words that are encoded one by one, in order."""
        if self.lowers:
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.find_words(text)

    def parts(self, text: str) -> list[tuple[str, int | None]]:
        """The text cut at special strings: (text, None) or (special string, its id)."""
        if not any(s in text for s in self.specials):
            return [(text, None)]
        return [(p, self.specials.get(p)) for p in self.special_pattern.split(text) if p]

    def compatible(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens across their border.

        Just before each merge, the pieces that touch the border are the
        last piece of ``left`` and the first of ``right`` at that moment.
        A joining merge happens if some such pair can merge before either
        piece has grown further; equal merges go from left to right.
        """
        known = self._pairs.get((left, right))
        if known is None:
            known = self._stay_apart(left, right)
            if len(self._pairs) >= CACHED_PAIRS:
                self._pairs.clear()
            self._pairs[left, right] = known
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        never = len(self.merged)
        firsts, piece, until = [], right, never
        while piece is not None:
            firsts.append((piece, until))
            piece, _, until = self.halves.get(piece, (None, None, 0))
        piece, until = left, never
        while piece is not None:
            for first, first_until in firsts:
                rank = self.merged.get((piece, first))
                if rank is not None and rank < until and rank <= first_until:
                    return False
            _, piece, until = self.halves.get(piece, (None, None, 0))
        return True

    def _next_shorter(self, token: int) -> int | None:
        if token not in self._shorter:
            s = self._text[token]
            self._shorter[token] = next(
                (self.tokens[s[:n]] for n in range(len(s) - 1, 0, -1) if s[:n] in self.tokens), None)
        return self._shorter[token]

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, as the merges give them."""
        symbols = word.encode("utf-8", "replace").decode("latin-1")
        if self.suffix and symbols:
            symbols = symbols[:-1] + chr(256 + ord(symbols[-1]))
        found = [i for _, i in self.automaton.iter_long(symbols)]
        pairs = self._pairs
        at = 0
        for k in range(1, len(found)):
            pair = found[k - 1], found[k]
            at += self.size[pair[0]]
            if not (pairs[pair] if pair in pairs else self.compatible(*pair)):
                return self._search(symbols, found[:k], at, self._next_shorter(found[k]))
        return found

    def _search(self, symbols: str, found: list[int], at: int, token: int | None) -> list[int]:
        """Go on from ``found``, which covers ``at`` symbols, trying ``token`` next."""
        pairs, size, hopeless, end = self._pairs, self.size, set(), len(symbols)
        while True:
            if token is None:
                hopeless.add(at)
                token = found.pop()
                at -= size[token]
                token = self._next_shorter(token)
                continue
            after = at + size[token]
            if found:
                pair = found[-1], token
                fits = pairs[pair] if pair in pairs else self.compatible(*pair)
            else:
                fits = True
            if after in hopeless or not fits:
                token = self._next_shorter(token)
                continue
            found.append(token)
            if after == end:
                return found
            at, token = after, self._longest(symbols, after)

    def _longest(self, symbols: str, at: int) -> int:
        for end in range(min(len(symbols), at + self.longest), at, -1):
            token = self.tokens.get(symbols[at:end])
            if token is not None:
                return token
        raise ValueError(f"the vocabulary has no token for symbol {symbols[at]!r}")

    def pieces(self, text: str) -> list[str]:
        """The text cut before spaces, so that no word lies across a cut.

        Pieces repeat far more often than they differ, which makes them
        the unit of the caches.  A run of white space around a space can
        form one word; a text with such a run is one piece.
        """
        if SPACE_RUN(text):
            return [text]
        first, *rest = text.split(" ")
        return [first, *map(" ".__add__, rest)]

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of a text without special strings."""
        found: list[int] = []
        for word in self.words(piece):
            found += self.encode_word(word)
        return found


def _splitting(spec: dict) -> tuple[str, bool]:
    """Word pattern of a tokenizer file, and whether texts are lower-cased first."""
    steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
    patterns = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split"]
    return patterns[0] if patterns else BYTE_LEVEL_WORDS, spec["normalizer"] is not None


@lru_cache(maxsize=2)
def load(path: str) -> Vocabulary:
    """The vocabulary at ``path``, read once per worker process."""
    return Vocabulary(path)


class WordCache(dict):
    """What ``make`` gives for a word, kept up to a fixed number of words."""

    def __init__(self, make: Callable[[str], object], limit: int = CACHED_WORDS):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, word: str) -> object:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.make(word)
        return value
