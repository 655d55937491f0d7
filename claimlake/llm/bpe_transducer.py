"""A finite-state transducer that counts byte-pair tokens, compiled from a vocabulary file."""

from __future__ import annotations

import json
import re

import regex
from tokenizers import pre_tokenizers

#: How byte-level vocabularies split a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A run of white space with the word after it. No token crosses from a word into white space.
UNITS = re.compile(r"\s*\S+|\s+")
#: White space to Python, but not to the split pattern.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: From here on, Unicode versions disagree about some letters, so the tokenizer's own splitter decides.
SURE_LETTERS = "Ԁ"
#: Remembered units and states are forgotten beyond these numbers.
MOST_UNITS, MOST_STATES = 400_000, 300_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the file: itself, or the next free one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class CountingTransducer:
    """Reads a text byte by byte and emits how the number of tokens changes.

    The merges of a byte-pair vocabulary give every prefix of a word one last
    token. A state holds each position at which a longer token may still have
    begun: the bytes since then, the last token before it, and how many tokens
    fewer there were. States and transitions are compiled when first reached.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, kind = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or kind.get("type") != "ByteLevel" or kind.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError(f"{path} isn't a byte-level BPE vocabulary without normaliser and prefix space")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError(f"{path} has added tokens that take in what stands beside them")
        letters = _byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        added = [t["content"] for t in spec["added_tokens"]]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(pairs)}
        self.tokens = {as_bytes(t) for t in model["vocab"] if t not in added}
        self.openings = {t[:i] for t in self.tokens for i in range(1, len(t))}
        self.special = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.units: dict[str, int] = {}
        self._forget()

    def _forget(self) -> None:
        self.followers: dict[tuple[bytes, bytes], bool] = {}
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.moves: list[dict[int, tuple[int, int]]] = []
        self._number(((b"", b"", 0),))

    def _number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
        return self.numbers[state]

    def merged(self, word: bytes) -> list[bytes]:
        """The tokens of a word by the merge rules: the earliest rule first, from the left."""
        parts = [word[i: i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, at = min((self.merges.get(pair, len(self.merges)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.merges):
                break
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, before: bytes, token: bytes) -> bool:
        """Whether the two stand side by side in some text's tokens."""
        if (known := self.followers.get((before, token))) is None:
            known = self.followers[before, token] = self.merged(before + token) == [x for x in (before, token) if x]
        return known

    def _compile(self, number: int, byte: int) -> tuple[int, int]:
        letter, going, last, change = bytes([byte]), [], b"", 0
        for begun, before, fewer in self.states[number]:
            grown = begun + letter
            if grown in self.tokens and self._follows(before, grown):
                last, change = grown, 1 - fewer
            if grown in self.openings:
                going.append((grown, before, fewer))
        state = (*((grown, before, fewer + change) for grown, before, fewer in going), (b"", last, 0))
        move = self.moves[number][byte] = (self._number(state), change)
        return move

    def count_word(self, word: bytes) -> int:
        """Tokens of one word, as the sum of what the transitions emit."""
        if len(self.states) > MOST_STATES:
            self._forget()
        at = total = 0
        for byte in word:
            at, change = self.moves[at].get(byte) or self._compile(at, byte)
            total += change
        return total

    def count_unit(self, unit: str) -> int:
        if max(unit) < SURE_LETTERS:
            return sum(self.count_word(p.encode()) for p in PIECES.findall(unit))
        return sum(self.count_word(unit[a:b].encode()) for _, (a, b) in self.splitter.pre_tokenize_str(unit))

    def count(self, text: str) -> int:
        """Tokens of a text; the strings of added tokens count as one token each."""
        if self.special and (found := self.special.findall(text)):
            return len(found) + sum(map(self.count, filter(None, self.special.split(text))))
        if any(c in text for c in SEPARATORS):
            return self.count_unit(text)
        total, units = 0, self.units
        for unit in UNITS.findall(text):
            n = units.get(unit)
            if n is None:
                if len(units) >= MOST_UNITS:
                    units.clear()
                n = self.count_unit(unit)
                if len(unit) < 64:
                    units[unit] = n
            total += n
        return total
