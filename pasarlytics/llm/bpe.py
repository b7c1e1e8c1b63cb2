"""Byte-pair encoding and decoding of whole texts, many short words at a time."""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from pasarlytics.llm.blocks import span_hashes

NO_MERGE = np.iinfo(np.int64).max
SHORT_WORD = 200
"""Longest word, in bytes, that is merged by scanning its ranks; longer ones use a heap of them."""
REMEMBERED = 1_000_000
"""Distinct words held per process; when full, the memory starts anew, which changes no id."""

OTHER, LETTER, NUMBER, SPACE = range(4)
SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
"""What may follow an apostrophe as a word of its own."""


def character_kinds(assigned_only: bool) -> np.ndarray:
    """For every code point: letter, number, space or other; optionally newer, unnamed letters count as other."""
    codes = np.arange(0x110000, dtype="<u4")
    codes[0xD800:0xE000] = 0xE000
    text = codes.tobytes().decode("utf-32-le")
    kinds = np.zeros(len(text), np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for m in regex.finditer(pattern, text):
            kinds[m.start() : m.end()] = kind
    if assigned_only:
        named = np.flatnonzero(kinds)
        kinds[[c for c in named.tolist() if unicodedata.category(chr(c)) == "Cn"]] = OTHER
    kinds[SPACES] = SPACE
    return kinds


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(other)) for b in range(256)]


class Bpe:
    """A byte-pair tokenizer file: byte-level text, or lower-cased words with a mark at their end."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        vocab, merges = file["model"]["vocab"], file["model"]["merges"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in merges]
        end = file["model"].get("end_of_word_suffix") or ""
        self.lower = bool(end)
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.last = np.array([vocab[c + end] for c in letters])
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges])
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.joined = np.array([vocab[a + b] for a, b in merges])
        bytes_of = {c: b for b, c in enumerate(letters)}
        self.tokens = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            word_end = b" " if end and token.endswith(end) else b""
            self.tokens[i] = bytes(bytes_of[c] for c in (token.removesuffix(end) if word_end else token)) + word_end
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.kinds = character_kinds(assigned_only=self.lower)
        self.forget()

    def forget(self) -> None:
        """Start with no word remembered."""
        self.hashes, self.ids, self.ends = np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self.places = np.zeros(0, np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of joining neighbours; NO_MERGE for pairs that never join."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NO_MERGE)

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """Ids of words that all have the same length in bytes.

        Row i holds the parts of word i, and beside them the ranks of joining neighbours. Each pass finds
        every row's least rank, deletes that boundary, and looks up the ranks on both sides anew. Every
        open row loses one part per pass, so the rows stay equally long.
        """
        parts = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)
        parts = np.concatenate([self.inner[parts[:, :-1]], self.last[parts[:, -1:]]], axis=1)
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        out: list[bytes] = [b""] * len(words)
        row = np.arange(len(words))
        while len(row):
            n = np.arange(len(row))
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(row), np.int64)
            least = ranks[n, at] if ranks.shape[1] else np.full(len(row), NO_MERGE)
            closed = least == NO_MERGE
            if closed.any():
                width, ids = 4 * parts.shape[1], parts[closed].astype("<u4").tobytes()
                for i, r in enumerate(row[closed].tolist()):
                    out[r] = ids[i * width : (i + 1) * width]
                row, parts, ranks, at, least = (x[~closed] for x in (row, parts, ranks, at, least))
                n = np.arange(len(row))
            if not len(row):
                break
            parts[n, at] = self.joined[least]
            keep = np.ones(parts.shape, bool)
            keep[n, at + 1] = False
            parts = parts[keep].reshape(len(row), -1)
            keep = np.ones(ranks.shape, bool)
            keep[n, at] = False
            ranks = ranks[keep].reshape(len(row), -1)
            i = np.flatnonzero(at > 0)
            ranks[i, at[i] - 1] = self.rank(parts[i, at[i] - 1], parts[i, at[i]])
            i = np.flatnonzero(at < ranks.shape[1])
            ranks[i, at[i]] = self.rank(parts[i, at[i]], parts[i, at[i] + 1])
        return out

    def merge_long(self, word: bytes) -> bytes:
        """Ids of one word of any length: the least rank comes from a heap, neighbours from links."""
        data = np.frombuffer(word, np.uint8)
        parts = np.append(self.inner[data[:-1]], self.last[data[-1]]).tolist()
        follow, lead = [*range(1, len(parts)), -1], list(range(-1, len(parts) - 1))
        first = self.rank(np.array(parts[:-1], np.int64), np.array(parts[1:], np.int64)).tolist()
        heap = [(r, i, parts[i], parts[i + 1]) for i, r in enumerate(first) if r != NO_MERGE]
        heapq.heapify(heap)
        while heap:
            r, i, left, right = heapq.heappop(heap)
            j = follow[i]
            if j < 0 or parts[i] != left or parts[j] != right:
                continue
            parts[i], parts[j] = int(self.joined[r]), -1
            follow[i] = follow[j]
            if follow[j] >= 0:
                lead[follow[j]] = i
            for a, b in ((lead[i], i), (i, follow[i])):
                if a >= 0 and b >= 0:
                    rank = int(self.rank(np.array(parts[a]), np.array(parts[b])))
                    if rank != NO_MERGE:
                        heapq.heappush(heap, (rank, a, parts[a], parts[b]))
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    def merge(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        data = [w.encode() for w in words]
        by_length: dict[int, list[int]] = {}
        for i, d in enumerate(data):
            by_length.setdefault(len(d), []).append(i)
        out = [b""] * len(words)
        for length, at in by_length.items():
            same = [data[i] for i in at]
            for i, ids in zip(at, self.merge_short(same) if length <= SHORT_WORD else map(self.merge_long, same)):
                out[i] = ids
        return out

    def normal(self, text: str) -> str:
        """The text whose words are encoded."""
        if not self.lower or text.isascii():
            return text.lower() if self.lower else text
        text = unicodedata.normalize("NFC", text)
        return "".join(map(str.lower, text)) if "\u03a3" in text else text.lower()

    def words(self, codes: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end character of every word in texts laid end to end; `edges` are where texts begin.

        Letters, numbers and other characters form runs. With white space kept, the last space before a
        run belongs to it, and what stands before that space is a word; without, every number stands alone.
        """
        kind = self.kinds[codes]
        first = np.ones(len(codes) + 1, bool)
        first[1:-1] = kind[1:] != kind[:-1]
        first[edges] = True
        blank = kind == SPACE
        if self.lower:
            first[:-1] |= kind == NUMBER
        else:
            last = np.flatnonzero(blank & np.append(~blank[1:], False) & ~first_of(edges, len(codes))[1:])
            first[last] = True
            first[last[codes[last] == 32] + 1] = False
        edge = first_of(edges, len(codes))
        marks = np.flatnonzero((codes == 39) & first[:-1] & first[1:])
        for tail in CONTRACTIONS:
            at = marks[marks + len(tail) < len(codes)]
            for i, letter in enumerate(tail, 1):
                at = at[(codes[at + i] == ord(letter)) & ~edge[at + i]]
            first[at + 1], first[at + 1 + len(tail)] = False, True
        start = np.flatnonzero(first[:-1])
        end = np.append(start[1:], len(codes))
        return (start[~blank[start]], end[~blank[start]]) if self.lower else (start, end)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts laid end to end, and where each text's ids begin and end.

        Words are told apart by 64-bit hashes; only those not met before are merged.
        """
        parts = [self.cut.split(t) if "<" in t else [t] for t in texts] if self.cut else [[t] for t in texts]
        pieces = [self.normal(p) for part in parts for p in part[::2]]
        text = "".join(pieces)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        edges = np.cumsum([0, *map(len, pieces)])
        start, end = self.words(codes, edges)
        found, where, back = np.unique(span_hashes(codes, start, end), return_index=True, return_inverse=True)
        if len(self.hashes) + len(found) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.hashes, found)
        new = np.ones(len(found), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != found[inside]
        if new.any():
            ids = self.merge([text[a:b] for a, b in zip(start[where[new]].tolist(), end[where[new]].tolist())])
            self.places = np.insert(self.places, at[new], len(self.ends) - 1 + np.arange(len(ids)))
            self.hashes = np.insert(self.hashes, at[new], found[new])
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(i) // 4 for i in ids]))
            self.ids = np.append(self.ids, np.frombuffer(b"".join(ids), "<u4"))
        place = self.places[np.searchsorted(self.hashes, found)][back]
        size = self.ends[place + 1] - self.ends[place]
        before = np.append(0, np.cumsum(size))
        ids = self.ids[np.repeat(self.ends[place] - before[:-1], size) + np.arange(before[-1])]
        ends = before[np.searchsorted(start, edges)]
        if len(pieces) == len(texts):
            return ids, ends
        marks = [self.special.get(p[1], -1) for part in parts for p in _pairs(part)]
        own = np.flatnonzero(np.array(marks) >= 0)
        ids = np.insert(ids, ends[own + 1], np.array(marks, np.int64)[own].astype(np.uint32))
        ends = ends + np.append(0, np.cumsum(np.array(marks) >= 0))
        return ids, ends[np.cumsum([0, *((len(part) + 1) // 2 for part in parts)])]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, special tokens included; bytes that aren't UTF-8 become U+FFFD."""
        text = b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removesuffix(" ") if self.lower else text


def first_of(edges: np.ndarray, length: int) -> np.ndarray:
    """Flags of 0 to length that are true at the edges."""
    flags = np.zeros(length + 1, bool)
    flags[edges] = True
    return flags


def _pairs(parts: list[str]) -> Iterator[tuple[str, str]]:
    """Each ordinary part of a text with the special token behind it, if any."""
    return zip(parts[::2], [*parts[1::2], ""])


@lru_cache(maxsize=4)
def load_bpe(path: str) -> Bpe:
    """The tokenizer of a file; each process reads it once."""
    return Bpe(path)


def small_batches(batches: Iterable[pa.RecordBatch], column: int, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a string column holds about `most` bytes, or one longer text."""
    for batch in batches:
        size = max(1, batch.column(column).nbytes // most)
        step = max(1, batch.num_rows // size)
        for i in range(0, batch.num_rows, step):
            yield batch.slice(i, step)


def encode_texts(docs: DataFrame, tokenizer: str, keys: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The `keys` columns of `docs`, and the token ids of each whole text as an array `ids`.

    `tokenizer` is the path of a tokenizer file that every machine has. A null or empty text has no ids.
    Special tokens are recognised in the text but none are added.
    """
    chosen = docs.select(*keys, docs[text].alias("__text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[:-1]) + ", ids array<int>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(tokenizer)
        for batch in small_batches(batches, len(keys)):
            ids, ends = bpe.encode(batch.column(len(keys)).fill_null("").to_pylist())
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keys)], ids], names=[*keys, "ids"])

    return chosen.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """`encoded` with a column `text`, decoded from the array `ids`; null ids give an empty text."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema) + ", text string"
    at = encoded.columns.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(tokenizer)
        for batch in small_batches(batches, at):
            lists = batch.column(at)
            ids, ends = np.asarray(lists.values), np.asarray(lists.offsets)
            texts = pa.array([bpe.decode(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "text"])

    return encoded.mapInArrow(decode, schema)
