"""Byte-pair encoding of texts and its inverse, by replaying the merges over all distinct words at once.

A text is split into words by a pattern, and every distinct word is encoded once.  An
inverted index holds, for each token pair by rank, the places in the distinct words where
it stands.  Merges are applied in the order of their ranks, each at all its places, and
only the pairs next to a merged place are looked up again.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroagg.llm.common import in_slices
from aeroagg.session import read_table

# Split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Encoded words a worker remembers; beyond it the memory is emptied and filled again.
REMEMBERED_WORDS = 300_000
# Words whose merges are replayed together, which bounds the memory for their places.
WORDS_AT_ONCE = 40_000
# Texts whose new words are encoded together.
TEXTS_AT_ONCE = 2000
# Words of at least this many bytes can hold one pair very often and are merged place by place.
LONG_WORD = 64


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token ranks from a file of ``base64-token rank`` lines.  A vocabulary has a fixed, small number of tokens."""
    lines = spark.read.text(path).where("value <> ''").select(F.split("value", " ").alias("p"))
    return {base64.b64decode(token): int(rank) for token, rank in lines.select(F.col("p")[0], F.col("p")[1]).collect()}


class Merges:
    """The token pairs a vocabulary can merge, as sorted arrays, with the rank of what each makes."""

    none = np.iinfo(np.int32).max

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([byte])] for byte in range(256)], np.int64)
        pairs = {(ranks[token[:at]] << 32) + ranks[token[at:]]: rank for token, rank in ranks.items()
                 for at in range(1, len(token)) if token[:at] in ranks and token[at:] in ranks}
        self.pairs = np.array(sorted(pairs) or [-1], np.int64)
        self.made = np.array([pairs.get(pair, self.none) for pair in self.pairs.tolist()], np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbours, or ``none`` where they don't merge."""
        pair = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.made[at], self.none)


def replay_merges(words: list[bytes], merges: Merges) -> list[bytes]:
    """Token ids of each word, as the bytes of 32-bit integers.

    A word that is a token itself is that token.  In every other word the pair of lowest
    rank is merged first, the leftmost one among equals.
    """
    coded = [None if rank is None else np.int32(rank).tobytes() for rank in map(merges.ranks.get, words)]
    for replay, low, high in ((_replay_short, 0, LONG_WORD), (_replay_long, LONG_WORD, np.inf)):
        todo = [i for i, word in enumerate(words) if coded[i] is None and low <= len(word) < high]
        for i, ids in zip(todo, replay([words[i] for i in todo], merges)):
            coded[i] = ids
    return coded


def _replay_short(words: list[bytes], merges: Merges) -> Iterator[bytes]:
    """Merge each rank in all words at once, in a word one place at a time."""
    gap = merges.none
    data = np.frombuffer(b"\0".join([b"", *words, b""]), np.uint8)
    ends = np.cumsum([0, *(len(word) + 1 for word in words)])
    token = merges.single[data]
    token[ends] = gap
    word_of = np.repeat(np.arange(len(ends), dtype=np.int32), np.diff(ends, append=len(data)))
    after, before = np.arange(1, len(data) + 1, dtype=np.int32), np.arange(-1, len(data) - 1, dtype=np.int32)
    pair = np.append(merges.of(token[:-1], token[1:]), gap).astype(np.int32)

    places: dict[int, list[int]] = defaultdict(list)
    for place in np.flatnonzero(pair != gap).tolist():
        places[int(pair[place])].append(place)
    order = list(places)
    heapq.heapify(order)
    while order:
        rank = heapq.heappop(order)
        start = np.unique(places.pop(rank))
        start = start[pair[start] == rank]
        if not len(start):
            continue
        leftmost = np.diff(word_of[start], prepend=-1) > 0
        later, start = start[~leftmost], start[leftmost]
        middle = after[start]
        end, left = after[middle], before[start]
        token[start], token[middle], pair[middle] = rank, -1, gap
        after[start], before[end] = end, start
        touched = np.concatenate([left, start])
        found = pair[touched] = merges.of(token[touched], token[after[touched]])
        merging = found != gap
        for new, place in zip([*found[merging].tolist(), *[rank] * len(later)], [*touched[merging].tolist(), *later.tolist()]):
            if new not in places:
                heapq.heappush(order, new)
            places[new].append(place)
    left = token >= 0
    ids, bounds = token[left].astype(np.int32).tobytes(), (np.cumsum(left)[ends] * 4).tolist()
    return (ids[begin:end - 4] for begin, end in zip(bounds, bounds[1:]))


def _replay_long(words: list[bytes], merges: Merges) -> Iterator[bytes]:
    """Merge each rank at one place after the other, which a word with very many equal pairs needs."""
    ranks, text = merges.ranks, b"".join(words)
    bounds = [0, *accumulate(map(len, words))]
    edge = set(bounds)
    after, before = list(range(1, len(text) + 1)), list(range(-1, len(text)))
    places: dict[int, list[int]] = defaultdict(list)

    def pair_rank(start: int) -> int | None:
        middle = after[start]
        return None if middle in edge else ranks.get(text[start:after[middle]])

    for start in range(len(text)):
        rank = pair_rank(start)
        if rank is not None:
            places[rank].append(start)
    order = list(places)
    heapq.heapify(order)
    while order:
        rank = heapq.heappop(order)
        todo = sorted(set(places.pop(rank, ())))
        for i, start in enumerate(todo):
            if after[start] < 0 or pair_rank(start) != rank:
                continue
            middle = after[start]
            end = after[start] = after[middle]
            after[middle] = -1
            if end < len(text):
                before[end] = start
            lower = False
            for place in (start, *(() if start in edge else (before[start],))):
                found = pair_rank(place)
                if found is not None:
                    if found not in places:
                        heapq.heappush(order, found)
                    places[found].append(place)
                    lower |= found <= rank
            if lower and i + 1 < len(todo):
                # A new pair comes before the places still to do: they wait for their turn.
                if rank not in places:
                    heapq.heappush(order, rank)
                places[rank].extend(todo[i + 1:])
                break
    for begin, end in zip(bounds, bounds[1:]):
        ids = []
        while begin < end:
            ids.append(ranks[text[begin:after[begin]]])
            begin = after[begin]
        yield np.array(ids, np.int32).tobytes()


class Numbers(dict):
    """Numbers for words, in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


class Encoder:
    """A vocabulary with the words encoded so far, which later tasks of the same worker find there."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merges = Merges(ranks)
        self.numbers, self.coded = Numbers(), []

    def encode(self, texts: Iterable[str | None], pattern: regex.Pattern) -> Iterator[np.ndarray]:
        """Token ids of each text.  The words that are new in any of them are encoded together."""
        if len(self.coded) > REMEMBERED_WORDS:
            self.numbers, self.coded = Numbers(), []
        numbered = []
        for text in texts:
            words = pattern.findall(text or "")
            numbered.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        new = islice(self.numbers, len(self.coded), None)
        while words := [word.encode("utf-8", "surrogatepass") for word in islice(new, WORDS_AT_ONCE)]:
            self.coded += replay_merges(words, self.merges)
        return (np.frombuffer(b"".join(map(self.coded.__getitem__, text.tolist())), np.int32) for text in numbered)


def _list_array(rows: Iterable[np.ndarray]) -> pa.Array:
    rows = list(rows)
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows], dtype=np.int64)]).astype(np.int32)
    values = np.concatenate(rows) if rows else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "token_ids",
                 pattern: str = PATTERN) -> DataFrame:
    """``docs`` with the token ids of every text instead of the text; a null text has no tokens.

    No special tokens are recognised: their spelling is ordinary text.  Other columns
    stay as they are; one already named ``ids_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(ranks))
    others = [c for c in docs.columns if c not in (text_col, ids_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, words = shared.value, regex.compile(pattern)
        for part in in_slices(batches, TEXTS_AT_ONCE):
            ids = encoder.encode((text.as_py() for text in part.column(part.num_columns - 1)), words)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], _list_array(ids)], [*others, ids_col])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*[f"`{c}`" for c in others]).schema]
    return docs.select(*[f"`{c}`" for c in others], F.col(text_col).cast("string")).mapInArrow(
        run, ", ".join([*fields, f"`{ids_col}` array<int>"]))


def decode_ids(docs: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids", data_col: str = "data") -> DataFrame:
    """``docs`` with the bytes that the token ids stand for added as ``data_col``; null ids give no bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: data for data, rank in shared.value.items()}
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids_col))
            ids, ends = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(column.value_lengths().fill_null(0))
            data = [b"".join(map(token.__getitem__, text.tolist())) for text in np.split(ids, ends[:-1])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], [*batch.schema.names, data_col])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, `{data_col}` binary")


def token_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, and checksums of its token ids and of the bytes decoded from them.

    ``vocabulary`` is the path of the rank file; by default the one for many languages in ``TOKENIZER_DIR``.
    """
    ranks = read_ranks(spark, vocabulary or "file://" + os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    coded = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return decode_ids(coded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))
