"""Byte-level byte-pair encoding and decoding of whole corpora."""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from staffrisk.llm.rows import map_rows

# How the vocabulary splits a text before merging bytes; white space as Unicode defines it.
SPLIT_PATTERN = (r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\p{White_Space}\p{L}\p{N}]++"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
RANKS_FILE = "byte_bpe_50k.tiktoken"
NONE = np.iinfo(np.int32).max
WORDS_AT_ONCE = 50_000  # new words that are merged together
WORDS_KEPT = 200_000  # encoded words a task remembers before it starts afresh
PIECES_AT_ONCE = 1_000_000  # word positions of waiting documents


@dataclass
class Merges:
    """A vocabulary as merge rules: which two neighbouring tokens become which token."""

    tokens: list[bytes]
    pairs: np.ndarray  # left id * (vocabulary size + 1) + right id, ascending
    ranks: np.ndarray  # id of the merged token, which is also the order of merging

    @classmethod
    def read(cls, path: str) -> Merges:
        """From a file of lines "base64 token, space, rank"."""
        with open(path, "rb") as lines:
            ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        return cls.of(ids)

    @classmethod
    def of(cls, ids: dict[bytes, int]) -> Merges:
        size = max(ids.values()) + 2
        found = sorted((ids[t[:k]] * size + ids[t[k:]], rank) for t, rank in ids.items()
                       for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids)
        tokens = [b""] * (size - 1)
        for token, rank in ids.items():
            tokens[rank] = token
        pairs, ranks = np.array(found, np.int64).reshape(-1, 2).T
        return cls(tokens, pairs.copy(), ranks.astype(np.int32))

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * (len(self.tokens) + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], np.int32(NONE))


def replay_merges(words: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words and their number per word, by replaying the merges over them together.

    An index from rank to the positions where that merge applies is worked off in
    rank order. A merge changes only its own position and the one before it, whose
    new ranks are posted in the index.
    """
    single = np.zeros(256, np.int32)
    for rank, token in enumerate(merges.tokens):
        if len(token) == 1:
            single[token[0]] = rank
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    sizes = np.array([len(w) for w in words])
    ends = np.cumsum(sizes)
    n = int(ends[-1])
    outside = len(merges.tokens)
    token = np.append(single[np.frombuffer(b"".join(words), np.uint8)], np.int32(outside))
    after = np.arange(1, n + 2, dtype=np.int32)
    before = np.arange(-1, n, dtype=np.int32)
    after[ends - 1] = n
    before[ends - sizes] = n
    rank = merges.rank_of(token[:n], token[after[:n]])
    rank = np.append(rank, np.int32(NONE))
    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []
    early: list[np.ndarray] = []
    live = np.ones(n, bool)

    def post(places: np.ndarray) -> None:
        ranks = rank[places]
        places = places[ranks != NONE]
        if not len(places):
            return
        places = places[np.argsort(rank[places], kind="stable")]
        ranks = rank[places]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for r, start, end in zip(ranks[cuts].tolist(), cuts, [*cuts[1:], len(places)]):
            if r not in index:
                index[r] = []
                heapq.heappush(queue, r)
            index[r].append(places[start:end])

    post(np.arange(n, dtype=np.int32))
    while queue:
        r = heapq.heappop(queue)
        posted = index.pop(r)
        at = posted[0]
        if len(posted) > 1:
            at = np.sort(np.concatenate(posted))
            at = at[np.append(True, at[1:] != at[:-1])]
        at = at[rank[at] == r]
        if not len(at):
            continue
        overlaps = after[at[:-1]] == at[1:]
        if overlaps.any():  # as in "aaa": every other one of a chain merges
            order = np.arange(len(at))
            first = np.append(True, ~overlaps)
            at = at[(order - np.maximum.accumulate(np.where(first, order, 0))) % 2 == 0]
        gone = after[at]
        side = at[1:][after[gone[:-1]] == at[1:]]  # merges right beside another one
        if len(side):
            between = merges.rank_of(np.full(len(side), r), token[side])
            early.append(side[between <= r])
        token[at] = r
        after[at] = after[gone]
        before[after[at]] = at
        rank[gone] = NONE
        live[gone] = False
        left = before[at]
        touched = np.concatenate([at, left[left != n]])
        rank[touched] = found = merges.rank_of(token[touched], token[after[touched]])
        if found.min() <= r:
            early.append(touched[found <= r])
        post(touched)
    ids, counts = token[:n][live], np.add.reduceat(live, ends - sizes, dtype=np.int64)
    again = np.unique(np.searchsorted(ends, np.concatenate([*early, ends[:0]]), side="right"))
    if len(again):  # a merge made an earlier one possible, so the order within these words matters
        ids, counts = replaced(ids, counts, {w: merge_word(single[np.frombuffer(words[w], np.uint8)], merges)
                                             for w in again.tolist()})
    return ids, counts


def replaced(ids: np.ndarray, counts: np.ndarray, words: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Put other token ids in the place of those of some words."""
    parts = np.split(ids, np.cumsum(counts)[:-1])
    for w, tokens in words.items():
        parts[w] = np.asarray(tokens)
    return np.concatenate(parts), np.array([len(part) for part in parts])


def merge_word(ids: np.ndarray, merges: Merges) -> np.ndarray:
    """Merge one word's tokens step by step, the lowest rank first and leftmost among equals."""
    while len(ids) > 1:
        ranks = merges.rank_of(ids[:-1], ids[1:])
        at = int(np.argmin(ranks))
        if ranks[at] == NONE:
            break
        ids = np.concatenate([ids[:at], ranks[at : at + 1], ids[at + 2 :]])
    return ids


class Encoder:
    """Encodes texts one after another and remembers the words it has met."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.whole = {token: rank for rank, token in enumerate(merges.tokens) if token}
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = defaultdict()
        self.places.default_factory = self.places.__len__
        self.starts, self.sizes = np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def encode(self, texts: Iterable[tuple]) -> Iterator[tuple]:
        """(key, text or None) to (key, token ids), in the same order."""
        waiting, pieces = [], 0
        for key, text in texts:
            found = np.fromiter(map(self.places.__getitem__, self.split(text or "")), np.int32)
            waiting.append((key, found))
            pieces += len(found)
            if len(self.places) - len(self.sizes) > WORDS_AT_ONCE or pieces > PIECES_AT_ONCE:
                yield from self.finish(waiting)
                waiting, pieces = [], 0
        yield from self.finish(waiting)

    def finish(self, waiting: list[tuple]) -> Iterator[tuple]:
        self.learn([w.encode() for w in list(self.places)[len(self.sizes) :]])
        for key, found in waiting:
            sizes = self.sizes[found]
            ends = np.cumsum(sizes)
            total = int(ends[-1]) if len(ends) else 0
            yield key, self.ids[np.repeat(self.starts[found] - ends + sizes, sizes) + np.arange(total)]
        if len(self.places) > WORDS_KEPT:
            self.forget()

    def learn(self, words: list[bytes]) -> None:
        if not words:
            return
        ids, sizes = replay_merges(words, self.merges)
        whole = {w: [self.whole[words[w]]] for w in np.flatnonzero(sizes > 1).tolist() if words[w] in self.whole}
        if whole:  # tokens that no sequence of merges leads to
            ids, sizes = replaced(ids, sizes, whole)
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.ids = np.append(self.ids, ids.astype(np.int32))


def decode_ids(ids: Iterable[int], merges: Merges) -> bytes:
    return b"".join(map(merges.tokens.__getitem__, ids))


def ranks_path() -> str:
    """The public 50,256-token rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def share_merges(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Read a rank file on the driver and send its merge rules to the executors.

    Their size is that of the vocabulary, a few megabytes whatever the corpus.
    """
    return spark.sparkContext.broadcast(Merges.read(path or ranks_path()))


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, tokens array<int>) for every document; a null or empty text gives no tokens.

    Texts are encoded whole and where they lie, without a shuffle. Rows may repeat
    and doc_id may be null; other columns are ignored.
    """
    merges = share_merges(docs.sparkSession, path)
    return map_rows(docs.select("doc_id", "text"), lambda rows: Encoder(merges.value).encode(rows),
                    f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, tokens array<int>")


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, text) from the result of ``encode_documents``; no tokens give an empty text."""
    merges = share_merges(encoded.sparkSession, path)

    def rows(source):
        for doc_id, tokens in source:
            yield doc_id, decode_ids(tokens or [], merges.value).decode("utf-8", "replace")

    return map_rows(encoded.select("doc_id", "tokens"), rows,
                    f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")


def encoding_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode and decode every document and return digests that prove both.

    doc_id, n_tokens, ids_sha256 (of the decimal ids joined by spaces) and
    decoded_sha256 (of the bytes that the ids decode to). A null text counts as empty.
    """
    merges = share_merges(docs.sparkSession, path)

    def rows(source):
        names = [str(i) for i in range(len(merges.value.tokens))]
        for doc_id, ids in Encoder(merges.value).encode(source):
            ids = ids.tolist()
            listed = " ".join(map(names.__getitem__, ids)).encode()
            yield (doc_id, len(ids), hashlib.sha256(listed).hexdigest(),
                   hashlib.sha256(decode_ids(ids, merges.value)).hexdigest())

    return map_rows(docs.select("doc_id", "text"), rows,
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def check_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and round-trip digests of all documents with the 50k vocabulary."""
    return encoding_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
