"""Byte-pair encoding and decoding of whole documents over a prefix trie of their words.

The last token of a text's encoding is the one token that ends the text and
agrees with the last token of what stands before it. So the distinct words of
a batch, visited in sorted order, form a trie that is walked depth first: each
node takes its encoding from an earlier node of its own path, and a prefix
that many words share is encoded once.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import regex
from pyspark.sql import DataFrame

from quotelake.llm.batches import chunks, map_texts

#: Splits a text into the pieces that are encoded on their own.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same split for texts of characters that Python's own, faster classes sort alike.
_PLAIN_PIECES = re.compile(r" ?[^\W\d_]+|'s|'t|'re|'ve|'m|'ll|'d| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_NOT_PLAIN = re.compile("[^\x00-\x1B\x20-\xB1\xB4-\xB8\xBA\xBB\xBF-\u024F\u0400-\u0481\u048A-\u052F]")
#: Encoded words that a Python worker remembers, and longest word that it does.
REMEMBERED, LONGEST_REMEMBERED = 200_000, 100
#: Pairs of neighbouring tokens that a Python worker remembers.
REMEMBERED_PAIRS = 500_000
_CHUNK = 1 << 20


def pieces(text: str) -> list[str]:
    """The parts of a text that are encoded on their own."""
    return (PIECES if _NOT_PLAIN.search(text) else _PLAIN_PIECES).findall(text)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec:
    """Encodes and decodes with the vocabulary and merges of a ``tokenizer.json`` text."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        char = byte_characters()

        def raw(token: str) -> bytes:
            return bytes(char[c] for c in token)

        model = spec["model"]
        self.ids = {raw(token): i for token, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = 1 + max([*self.ids.values(), *self.special.values()])
        self.tokens = [b""] * size
        for token, i in [*self.ids.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.tokens[i] = token
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = [(self.ids[raw(a)], self.ids[raw(b)], self.ids[raw(a + b)]) for a, b in pairs]
        self.merges = {(a, b): (rank, new) for rank, (a, b, new) in enumerate(pairs)}
        # What stands at the two edges of a token while it is put together, and the merge that ends it.
        never = len(pairs)
        self.first_parts = [[(i, never)] for i in range(size)]
        self.last_parts = [[(i, never)] for i in range(size)]
        for rank, (a, b, new) in enumerate(pairs):
            self.first_parts[new] = [(new, never), (a, rank), *self.first_parts[a][1:]]
            self.last_parts[new] = [(new, never), (b, rank), *self.last_parts[b][1:]]
        self.packed = [i.to_bytes(4, "little") for i in range(size)]
        self.longest = max(map(len, self.ids))
        self.size = size
        self.agrees: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.split_special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")

    def merged(self, text: bytes) -> list[int]:
        """Merge the pair of lowest rank until none is left; for short texts."""
        ids = [self.ids[text[i:i + 1]] for i in range(len(text))]
        while len(ids) > 1:
            rank, new, at = min((*self.merges.get(pair, (1 << 30, 0)), i) for i, pair in enumerate(zip(ids, ids[1:])))
            if rank == 1 << 30:
                break
            ids[at:at + 2] = [new]
        return ids

    def may_follow(self, before: int, token: int) -> bool:
        """Whether the two tokens side by side stay as they are; ``before`` is ``size`` at a word's start.

        They do unless a merge across the border comes before those that use up its two parts.
        """
        key = before * (self.size + 1) + token
        known = self.agrees.get(key)
        if known is None:
            if before == self.size:
                known = self.merged(self.tokens[token]) == [token]
            else:
                known = (self.may_follow(self.size, token)
                         and not any((merge := self.merges.get((a, b))) and merge[0] < a_ends and merge[0] <= b_ends
                                     for a, a_ends in self.last_parts[before] for b, b_ends in self.first_parts[token]))
            self.agrees[key] = known
        return known

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The packed ids of each word, from one depth-first walk of the trie of all words."""
        out: dict[str, bytes] = {}
        ids, packed, agrees, width = self.ids, self.packed, self.agrees, self.size + 1
        last, length, codes = [self.size], [0], [b""]  # of each prefix of the present word
        previous = b""
        for raw, word in sorted((w.encode("utf-8", "replace"), w) for w in words):
            shared = 0
            for a, b in zip(previous, raw):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], length[shared + 1:], codes[shared + 1:]
            for end in range(shared + 1, len(raw) + 1):
                tried = False
                size = longer = length[-1] + 1  # most often the last token grows, or a short one begins
                while True:
                    if (token := ids.get(raw[end - size:end])) is not None:
                        before = last[end - size]
                        if (fits := agrees.get(before * width + token)) or fits is None and self.may_follow(before, token):
                            break
                    size = 1 if size == longer and not tried else size + 1
                    tried = True
                last.append(token)
                length.append(size)
                codes.append(codes[end - size] + packed[token] if end <= LONGEST_REMEMBERED else b"")
            if len(raw) <= LONGEST_REMEMBERED:
                out[word] = codes[-1]
            else:
                parts, end = [], len(raw)
                while end:
                    parts.append(packed[last[end]])
                    end -= length[end]
                out[word] = b"".join(reversed(parts))
            previous = raw
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers."""
        out = []
        for first, last in chunks(texts, _CHUNK):
            split = []
            for text in texts[first:last]:
                parts, start = [], 0
                for m in self.split_special.finditer(text):
                    parts += [*pieces(text[start:m.start()]), m[0]]
                    start = m.end()
                split.append(parts + pieces(text[start:]))
            if len(self.words) > REMEMBERED:
                self.words.clear()
            if len(self.agrees) > REMEMBERED_PAIRS:
                self.agrees.clear()
            self.words.update((content, self.packed[i]) for content, i in self.special.items())
            found = [[*map(self.words.get, parts)] for parts in split]
            new = {part for parts, codes in zip(split, found) for part, code in zip(parts, codes) if code is None}
            made = self.encode_words([*new])
            self.words.update(made)
            out += [b"".join([made[part] if code is None else code for part, code in zip(parts, codes)])
                    for parts, codes in zip(split, found)]
        return out

    def decode(self, texts: list[bytes]) -> list[str]:
        """The text of packed ids; bytes that are not UTF-8 become replacement characters."""
        tokens = self.tokens.__getitem__
        return [b"".join(map(tokens, memoryview(ids).cast("I"))).decode("utf-8", "replace") for ids in texts]


@lru_cache(1)
def _codec(tokenizer: str) -> Codec:
    return Codec(tokenizer)


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a byte-level ``tokenizer.json`` file; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer: str, keep: list[str], text_column: str = "text") -> DataFrame:
    """The ``keep`` columns and ``ids``, packed as little-endian unsigned 32-bit integers.

    Special tokens written in a text are encoded as such and none are added. A
    missing or empty text has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return map_texts(docs, keep, text_column, "ids binary", lambda texts: [_codec(shared.value).encode(texts)])


def decode_documents(encoded: DataFrame, tokenizer: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and ``decoded``, the text of ``ids``."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)
    return map_texts(encoded, keep, keep[0], "decoded string",
                     lambda _, ids: [_codec(shared.value).decode([i or b"" for i in ids])], ("ids",))


def round_trip(docs: DataFrame, tokenizer: str, keep: list[str], text_column: str = "text") -> DataFrame:
    """The ``keep`` columns, ``ids`` and ``decoded`` in one pass, with one codec in memory for each task."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def both(texts: list[str]) -> list[list]:
        ids = _codec(shared.value).encode(texts)
        return [ids, _codec(shared.value).decode(ids)]

    return map_texts(docs, keep, text_column, "ids binary, decoded string", both)
