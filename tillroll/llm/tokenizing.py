"""Token ids of whole texts by a public tokenizer, encoding each word once.

Where a tokenizer never joins characters across white space, a text's ids are
those of its words in order, so a task keeps the ids of the words it has met.
Texts for which that may not hold are encoded whole.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

from tillroll.llm import words as W

#: Words remembered per Python worker before it keeps only those just met.
REMEMBERED = 400_000

#: White space beside a space: byte-level tokens may then hold several.
_RUNS = re.compile(r"\s | \s")


#: Stops after a letter or digit. They are tokens of their own, so the word
#: before need not be met once with and once without.
_STOPS = re.compile(rb"[.,](?<=[a-z0-9][.,])(?= )")


class TextEncoder:
    """Encodes texts with ``tokenizer_json``, keeping ``value`` of each word's
    ids: their number, or their bytes. ``join`` puts a text's values together."""

    def __init__(self, tokenizer_json: str, value: Callable[[list[int]], object], join: Callable):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.value, self.join = value, join
        self.split = self._splitter(json.loads(tokenizer_json))
        self.memory: dict = {}

    def _splitter(self, spec: dict) -> Callable[[str], list | None]:
        """How to cut a text into words that are encoded alone; gives None for
        a text that must be encoded whole."""
        special = [t["content"] for t in spec["added_tokens"]]
        before = spec["pre_tokenizer"] or {}
        if before.get("type") == "ByteLevel" and before["use_regex"] and not spec["normalizer"]:

            def spaced(text: str) -> list | None:
                """Words keep the space before them."""
                if _RUNS.search(text):
                    return None
                first, *rest = text.split(" ")
                return [first, *[" " + w for w in rest]]

            return spaced
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        kinds = [s["type"] for s in steps]
        splits = before.get("pretokenizers", [{}])[0]
        if kinds == ["NFC", "Replace", "Lowercase"] and splits.get("behavior") == "Removed" and splits.get("invert"):

            def dropped(text: str) -> list | None:
                """Lower-cased words without white space."""
                if any(s in text.lower() for s in special):
                    return None
                data = text.encode("utf-8", "replace").translate(W.SPACED)
                return _STOPS.sub(rb" \g<0>", data).split()

            return dropped
        return lambda text: None

    def _encode(self, texts: list[str]) -> list:
        """Values of the texts encoded whole."""
        return [self.value(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: list[str]) -> list:
        split = [self.split(t) for t in texts]
        met = set().union(*[s for s in split if s])
        if len(self.memory) > REMEMBERED:
            self.memory = {w: self.memory[w] for w in met if w in self.memory}
        missing = list(met - self.memory.keys())
        plain = [w if isinstance(w, str) else w.decode("utf-8", "replace") for w in missing]
        self.memory.update(zip(missing, self._encode(plain)))
        value = self.memory.__getitem__
        return [
            self.join(self._encode([text]) if words is None else map(value, words))
            for text, words in zip(texts, split)
        ]


#: Lower-case letters that the steps before the model leave as they are.
_PLAIN = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+").fullmatch


#: How a tokenizer tells letters, digits and marks apart after its first cases,
#: which all start with an apostrophe.
_BY_KIND = r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: 0 for a space, 1 a letter, 2 a digit, 3 a mark, 4 what may join either.
_KIND = np.array(
    [0 if c == 32 else 4 if c > 126 or c < 33 or c == 39 else 1 if chr(c).isalpha() else 2 if chr(c).isdigit() else 3 for c in range(256)],
    np.uint8,
)


class IdEncoder(TextEncoder):
    """Gives the ids of each text as little-endian 32-bit numbers.

    For a tokenizer that drops white space, the words of many texts are told
    apart in bulk, and only distinct ones looked up or encoded."""

    #: Words encoded in one go.
    TOGETHER = 1_000

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json, _as_bytes, b"".join)
        spec = json.loads(tokenizer_json)
        self.in_bulk = getattr(self.split, "__name__", "") == "dropped"
        if self.in_bulk:
            cases = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"].get("Regex", "")
            self.in_bulk = cases.endswith(_BY_KIND)
        if self.in_bulk:
            self.special = [t["content"] for t in spec["added_tokens"]]
            steps = [{"type": "WhitespaceSplit"}, spec["pre_tokenizer"]["pretokenizers"][-1]]
            plain = {**spec, "normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": steps}}
            self.plain = Tokenizer.from_str(json.dumps(plain))

    def _learn(self, words: list[bytes]) -> None:
        """Remembers the ids of new words; plain ones are encoded many at a time."""
        plain = [w for w in words if _PLAIN(w)]
        for at in range(0, len(plain), self.TOGETHER):
            own = plain[at : at + self.TOGETHER]
            found = self.plain.encode(b" ".join(own).decode(), add_special_tokens=False)
            data = _as_bytes(found.ids)
            ends = (4 * np.cumsum(np.bincount(found.word_ids, minlength=len(own)))).tolist()
            self.memory.update((w, data[a:b]) for w, a, b in zip(own, [0, *ends], ends))
        others = [w for w in words if w not in self.memory]
        self.memory.update(zip(others, self._encode([w.decode("utf-8", "replace") for w in others])))

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self.in_bulk:
            return super().__call__(texts)
        whole = [any(s in low for s in self.special) for low in map(str.lower, texts)]
        parts = [b"" if alone else t.encode("utf-8", "replace") for t, alone in zip(texts, whole)]
        text = b" ".join(parts).translate(W.SPACED) + b" " * 9
        start, end = _edges(np.frombuffer(text, np.uint8))
        _, first, word = np.unique(W.span_hashes(text, start, end), return_index=True, return_inverse=True)
        length = end - start
        if not (length == length[first][word]).all() or not W.same_text(text, start, start[first][word], length).all():
            return self._encode(texts)  # two words of one hash

        distinct = [text[a:b] for a, b in zip(start[first].tolist(), end[first].tolist())]
        if len(self.memory) > REMEMBERED:
            self.memory = {w: self.memory[w] for w in distinct if w in self.memory}
        self._learn([w for w in distinct if w not in self.memory])
        found = [self.memory[w] for w in distinct]
        ids = np.frombuffer(b"".join(found), "<u4")
        count = np.array([len(f) // 4 for f in found], np.int64)
        own = count[word]
        ends = np.cumsum(own)
        place = np.repeat((np.cumsum(count) - count)[word] - ends + own, own) + np.arange(own.sum())
        ids = ids[place]
        text_at = np.searchsorted(start, np.cumsum([0] + [len(p) + 1 for p in parts]))
        at = np.append(0, ends)[text_at].tolist()
        return [
            self._encode([t])[0] if alone else ids[a:b].tobytes() for t, alone, a, b in zip(texts, whole, at, at[1:])
        ]


def _as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def _edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end: at spaces, between ASCII letters, digits and
    marks, and around every digit."""
    kind = _KIND[data]
    before = np.append(np.uint8(0), kind[:-1])
    spaced = (before == 0) | (kind == 0)
    parted = ((before != kind) | (kind == 2)) & (spaced | (before < 4) & (kind < 4))
    return np.flatnonzero((kind > 0) & parted), np.flatnonzero((before > 0) & parted)


_ENCODERS: dict = {}


def encoder(tokenizer_json: str, value: Callable, join: Callable) -> TextEncoder:
    """The worker's encoder of this kind, with the words it remembers."""
    key = (hash(tokenizer_json), value.__qualname__)
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(tokenizer_json, value, join)
    return _ENCODERS[key]


def id_encoder(tokenizer_json: str) -> IdEncoder:
    """The worker's encoder of ids, with the words it remembers."""
    key = (hash(tokenizer_json), "ids")
    if key not in _ENCODERS:
        _ENCODERS[key] = IdEncoder(tokenizer_json)
    return _ENCODERS[key]


def read_tokenizer(path: str) -> str:
    """The tokenizer file, read where the job starts; tasks get its contents."""
    with open(path, encoding="utf-8") as file:
        return file.read()
