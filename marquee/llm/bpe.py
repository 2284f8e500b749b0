"""Byte-level BPE as a streaming transducer: text to token ids and back, in constant memory.

A merge can change a token only through a chain of merges of falling rank that starts to its right. The longest
such chain, counted in bytes, is the lookahead that suffices: whatever follows it cannot change the tokens before
it. The encoder therefore holds a window of a long word, emits the tokens that lie before the lookahead and moves on.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

#: The split pattern of byte-level BPE vocabularies of this kind.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space before a visible character always starts a new word, so units between such places are independent.
_UNIT = re.compile(r" (?=\S)")
_CACHED_UNITS = 300_000
_BLOCK = 100_000
_PAIR = 1 << 32
_NO_MERGE = 1 << 60
_ROWS_TOGETHER = 300


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


#: A word with the space before it: its tokens, their numbers as text, and the bytes they stand for.
Unit = tuple[tuple[int, ...], str, bytes]


class BytePairCodec:
    """Encodes and decodes with the vocabulary and merges of a tokenizer file (its JSON text)."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = _byte_letters()

        def as_bytes(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        ids = {as_bytes(t): i for t, i in spec["model"]["vocab"].items() if all(c in letters for c in t)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        merges = [(as_bytes(a), as_bytes(b)) for a, b in merges]
        self.lookahead = sufficient_lookahead(merges)
        self._ids = list(range(max(self.bytes_of) + 1))
        pairs = np.array([ids[a] * _PAIR + ids[b] for a, b in merges] or [-1], np.int64)
        self._pair_rank = np.argsort(pairs)
        self._pairs = pairs[self._pair_rank]
        self._merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self._first = np.array([ids.get(bytes([b]), 0) for b in range(256)], np.int64)
        self._split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._digits = {i: str(i) for i in self.bytes_of}
        self._units: dict[str, Unit] = {}  # words that follow a space, without it
        self._firsts: dict[str, Unit] = {}

    def _merge(self, words: list[bytes]) -> list[list[int]]:
        """Apply the merges to many words at once: in each round, every word does its leftmost merge of lowest rank."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        tokens = self._first[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = self._ranks(tokens, owner, np.arange(len(tokens)))
        while len(tokens):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(starts, append=len(owner))
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            over = best == _NO_MERGE
            if over.any():
                done.append((owner[over], tokens[over]))
                tokens, owner, rank, best = tokens[~over], owner[~over], rank[~over], best[~over]
            hits = np.flatnonzero(rank == best)
            hits = hits[np.diff(owner[hits], prepend=-1) != 0]
            tokens[hits] = self._merged[rank[hits]]
            kept = np.ones(len(tokens), bool)
            kept[hits + 1] = False
            tokens, owner, rank = tokens[kept], owner[kept], rank[kept]
            hits -= np.arange(len(hits))
            changed = np.concatenate([hits, hits[hits > 0] - 1])
            rank[changed] = self._ranks(tokens, owner, changed)
        owners, found = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, int), np.zeros(0, int))
        order = np.argsort(owners, kind="stable")
        ends = np.searchsorted(owners[order], np.arange(1, len(words) + 1)).tolist()
        flat = list(map(self._ids.__getitem__, found[order].tolist()))  # shared numbers keep the cache small
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def _ranks(self, tokens: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the merge of each token with the next one of its word."""
        after = np.minimum(at + 1, len(tokens) - 1)
        pairs = tokens[at] * _PAIR + tokens[after]
        found = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        fits = (self._pairs[found] == pairs) & (owner[at] == owner[after]) & (after > at)
        return np.where(fits, self._pair_rank[found], _NO_MERGE)

    def word(self, data: bytes) -> Iterator[int]:
        """Tokens of one word, however long: each is emitted once no later byte can change it."""
        window = 4 * self.lookahead
        start = 0
        while len(data) - start > window:
            stable = start + window - self.lookahead
            for token in self._merge([data[start : start + window]])[0]:
                if start + len(self.bytes_of[token]) > stable:
                    break
                yield token
                start += len(self.bytes_of[token])
        yield from self._merge([data[start:]])[0]

    def _unit(self, tokens: list[int]) -> Unit:
        # Tuples of plain values cost the garbage collector nothing, however many are cached.
        return tuple(tokens), ",".join([self._digits[t] for t in tokens]), b"".join([self.bytes_of[t] for t in tokens])

    def _learn(self, units: list[str]) -> dict[str, Unit]:
        """What is known of each unit; the merges of all their short words run together."""
        # Letters after at most one space are always one word.
        split = {u: [u.encode()] if u.removeprefix(" ").isalpha() else [w.encode() for w in _WORDS.findall(u)] for u in units}
        short = list({w for words in split.values() for w in words if len(w) <= self.lookahead})
        known = dict(zip(short, self._merge(short)))
        found = {}
        for unit, words in split.items():
            parts = [known[w] if w in known else list(self.word(w)) for w in words]
            found[unit] = self._unit(parts[0] if len(parts) == 1 else list(chain.from_iterable(parts)))
        return found

    def prepare(self, texts: Iterable[str]) -> None:
        """Learn the new words of a group of texts together, which is much faster than one by one."""
        firsts, rest = set(), set()
        for text in texts:
            first, *others = text.split(" ")
            firsts.add(first)
            rest.update(others)
        new = [" " + u for u in rest.difference(self._units) if len(u) < 64 and u and not u[0].isspace()]
        if len(self._units) + len(new) > _CACHED_UNITS:
            self._units.clear()
        found = self._learn([*new, *firsts])
        self._units.update((u[1:], found[u]) for u in new)
        self._firsts = {u: found[u] for u in firsts}

    def _plain(self, text: str) -> list[Unit]:
        first, *rest = text.split(" ")
        try:
            units = list(map(self._units.__getitem__, rest))
        except KeyError:  # new or long words, or runs of white space
            first, *rest = _UNIT.split(text)
            new = [" " + u for u in set(rest).difference(self._units)]
            found = self._learn(new)
            units = [self._units.get(u) or found[" " + u] for u in rest]
        return [self._firsts.get(first) or self._learn([first])[first], *units] if first else units

    def unit_blocks(self, text: str) -> Iterator[list[Unit]]:
        """The encoded units of a text, block by block. A special token's own text gives its id."""
        for k, part in enumerate(self._split.split(text) if self._split else [text]):
            if k % 2:
                yield [self._unit([self.special[part]])]
                continue
            start = 0
            while len(part) - start > _BLOCK and (cut := _UNIT.search(part, start + _BLOCK)):
                yield self._plain(part[start : cut.start()])
                start = cut.start()
            if start < len(part):
                yield self._plain(part[start:])

    def encode(self, text: str) -> list[int]:
        """All token ids of a text."""
        return list(chain.from_iterable(unit[0] for block in self.unit_blocks(text) for unit in block))

    def decode(self, tokens: list[int]) -> str:
        """The text of a list of tokens."""
        return "".join(decoded([b"".join(map(self.bytes_of.__getitem__, tokens))]))

    def digest(self, text: str) -> tuple[int, str, str]:
        """Token count, SHA-256 of the comma-joined ids and SHA-256 of the text decoded from those ids."""
        ids, found, count = hashlib.sha256(), hashlib.sha256(), 0

        def hashed() -> Iterator[bytes]:
            nonlocal count
            for block in filter(None, self.unit_blocks(text)):
                _, written, data = zip(*block)
                written = ",".join(written)
                ids.update(("," * bool(count) + written).encode())
                count += written.count(",") + 1
                yield b"".join(data)

        for piece in decoded(hashed()):
            found.update(piece.encode())
        return count, ids.hexdigest(), found.hexdigest()


def decoded(pieces: Iterable[bytes]) -> Iterator[str]:
    """Text of a stream of token bytes. The only state is an unfinished character; broken bytes become U+FFFD."""
    state = codecs.getincrementaldecoder("utf-8")("replace")
    for piece in pieces:
        yield state.decode(piece)
    yield state.decode(b"", final=True)


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after which following text cannot change a token any more.

    What follows a point changes a token before it only if a merge (a, b) happens in one case and not in the other.
    The token that then begins at the border starts with a, and the next merge to carry the change further left has
    a higher rank and a right part that starts with a. The longest chain of left parts is the answer.
    """
    reach: dict[bytes, int] = {}
    longest = most = 0
    for a, b in merges:
        longest = max(longest, len(a) + len(b))
        before = max((reach.get(b[:k], 0) for k in range(1, len(b) + 1)), default=0)
        reach[a] = max(reach.get(a, 0), len(a) + before)
        most = max(most, reach[a])
    return most + longest


@lru_cache(maxsize=2)
def _codec(tokenizer_json: str) -> BytePairCodec:
    return BytePairCodec(tokenizer_json)


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of a few hundred rows at a time; a null text is empty."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_TOGETHER):
            part = batch.slice(start, _ROWS_TOGETHER)
            yield part.column(0), [t or "" for t in part.column(1).to_pylist()]


def _tokenizer_text(spark: SparkSession, path: str) -> str:
    """The tokenizer file (about 2 MB whatever the corpus), read where the driver runs."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of every whole text: doc_id, token_ids array<int>.

    A null or empty text has no tokens. Repeated rows give repeated results; other columns are not looked at.
    """
    spec = docs.sparkSession.sparkContext.broadcast(_tokenizer_text(docs.sparkSession, tokenizer_path))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(spec.value)
        for ids, texts in _groups(batches):
            codec.prepare(texts)
            yield pa.record_batch([ids, pa.array(map(codec.encode, texts), pa.list_(pa.int32()))], ["doc_id", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, token_ids array<int>")


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Round trip of every whole text: doc_id, n_tokens, ids_sha256, decoded_sha256.

    The ids are hashed as decimal numbers joined by commas, the decoded text as UTF-8. A null text counts as empty.
    """
    spec = docs.sparkSession.sparkContext.broadcast(_tokenizer_text(docs.sparkSession, tokenizer_path))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(spec.value)
        for ids, texts in _groups(batches):
            codec.prepare(texts)
            counts, hashes, decoded = zip(*map(codec.digest, texts))
            columns = [ids, pa.array(counts, pa.int64()), pa.array(hashes), pa.array(decoded)]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
