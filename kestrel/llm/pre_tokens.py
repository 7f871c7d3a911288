"""Token ids by pre-token, cached, for tokenizers that split a text before they merge anything.

A pre-token has the same ids wherever it stands, so a text is encoded by splitting it and looking
the parts up. Most of a tokenizer's time for unseen text goes into Unicode-wide normalization and
splitting. Latin text needs neither: lower-casing it and applying the tokenizer's own pattern, with
its character classes written out for Latin letters, gives the same pre-tokens.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable

# Characters below this one have no combining forms (text is already NFC) and lower-case to
# characters below it; the dotted capital I is the exception.
_LATIN_END = 0x180
_NOT_LATIN = re.compile(f"[^\0-{chr(_LATIN_END - 1)}]|İ")


def read_definition(tokenizer_path: str) -> str:
    """The tokenizer's JSON text; executors get it by broadcast and need no local copy."""
    with open(tokenizer_path, encoding="utf-8") as f:
        return f.read()


def latin_pattern(definition: dict) -> re.Pattern | None:
    """The tokenizer's split pattern for Latin text, if the tokenizer is of the plain kind: NFC,
    white space to one space, lower case, split by one pattern, then bytes. Otherwise None."""
    steps = (definition.get("normalizer") or {}).get("normalizers", [])
    parts = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"]:
        return None
    if [p["type"] for p in parts] != ["Split", "ByteLevel"] or not parts[0]["invert"]:
        return None
    pattern = parts[0]["pattern"].get("Regex", "\\S")

    def members(test: Callable[[str], bool]) -> str:
        return "".join(re.escape(c) for c in map(chr, range(_LATIN_END)) if test(c))

    letters = members(lambda c: unicodedata.category(c)[0] == "L")
    pattern = pattern.replace("\\p{L}", letters)
    pattern = pattern.replace("\\p{N}", members(lambda c: unicodedata.category(c)[0] == "N"))
    pattern = pattern.replace("\\s", members(lambda c: c in "\t\n\v\f\r\x85" or unicodedata.category(c)[0] == "Z"))
    if "\\p" in pattern or not pattern.startswith("'"):
        return None
    # Contractions start with an apostrophe, so trying letters first changes nothing but the speed.
    return re.compile(f"[{letters}]+|{pattern}")


class PreTokenEncoder:
    """Values made of the token ids of each word, from the frequent tier, a cache or the tokenizer.

    A word's ids are those of its pre-tokens one after the other, and many words share a pre-token
    ("word", "Word," and "word!"), so both are cached. ``value`` turns a list of ids into what is
    kept and ``join`` combines the values of a word's pre-tokens. A cache that is full starts over
    (the words' from the frequent tier), so memory stays bounded however many distinct words a task
    meets. A text with one of the tokenizer's special strings goes through the tokenizer as it is.
    """

    def __init__(self, definition: str, value: Callable[[list[int]], object], join: Callable[[list], object],
                 frequent: dict[bytes, object] | None = None, max_words: int = 300_000,
                 max_pre_tokens: int = 500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        parsed = json.loads(definition)
        self.whole = self.merges = Tokenizer.from_str(definition)
        pattern = latin_pattern(parsed)
        self.split = pattern.findall if pattern else None
        if pattern:
            self.merges = Tokenizer.from_str(json.dumps({
                **parsed, "normalizer": None, "added_tokens": [], "model": {**parsed["model"], "vocab": {}, "merges": []},
                "pre_tokenizer": parsed["pre_tokenizer"]["pretokenizers"][1]}))
            self.merges.model = self.whole.model  # one vocabulary in memory for both
        for tokenizer in (self.whole, self.merges):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        self.special = [t["content"].encode() for t in parsed.get("added_tokens", [])]
        self.value, self.join, self.frequent = value, join, frequent or {}
        self.max_words, self.max_pre_tokens = max_words + len(self.frequent), max_pre_tokens
        self.words, self.pre_tokens = dict(self.frequent), {}

    def values(self, text: bytes) -> list:
        """Values of the text's words, in order; together they are the ids of the whole text."""
        if self.split is None or any(s in text for s in self.special):
            return [self.value(self.whole.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids)]
        words = text.split()
        try:
            return list(map(self.words.__getitem__, words))
        except KeyError:
            self.learn(set(words))
            return list(map(self.words.__getitem__, words))

    def learn(self, words: set[bytes]) -> None:
        """Fill the caches so that every given word has a value."""
        missing = [w for w in words if w not in self.words]
        if len(self.words) + len(missing) > self.max_words:
            self.words = dict(self.frequent)
            missing = [w for w in words if w not in self.words]
        split, latin, other = self.split, [], []
        for w in missing:
            text = w.decode("utf-8", "replace")
            if _NOT_LATIN.search(text):
                other.append((w, text))
            else:
                latin.append((w, split(text.lower())))
        known = self.pre_tokens
        new = {p for _, parts in latin for p in parts if p not in known}
        if len(known) + len(new) > self.max_pre_tokens:
            known = self.pre_tokens = {}
            new = {p for _, parts in latin for p in parts}
        value, join, group = self.value, self.join, list(new)
        known.update((p, value(e.ids)) for p, e in zip(
            group, self.merges.encode_batch_fast(group, add_special_tokens=False)))
        self.words.update((w, known[p[0]] if len(p) == 1 else join([known[x] for x in p])) for w, p in latin)
        self.words.update((w, value(e.ids)) for (w, _), e in zip(
            other, self.whole.encode_batch_fast([t for _, t in other], add_special_tokens=False)))


_kept: dict[tuple, PreTokenEncoder] = {}


def worker_encoder(key: str, definition: str, value: Callable, join: Callable,
                   frequent: dict[bytes, object] | None = None, max_words: int = 300_000) -> PreTokenEncoder:
    """The encoder of this Python worker; tasks that run in it one after the other share its caches."""
    if (k := (key, max_words, hash(definition))) not in _kept:
        _kept.clear()
        _kept[k] = PreTokenEncoder(definition, value, join, frequent, max_words, max_words * 5 // 3)
    return _kept[k]
