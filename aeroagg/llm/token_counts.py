"""How many tokens a unigram model needs for each text.

A unigram model gives every token a score and splits a word so that the sum of the scores
is highest.  Distinct words are put into a trie, and the best score of a prefix is worked
out once, at its node, for all words that begin with it.  The node where a word ends keeps
the word's token count; a text's count is the sum over its words.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroagg.llm.byte_pairs import PATTERN, VOCABULARY, read_ranks
from aeroagg.session import read_table

# Nodes of the trie a worker keeps; beyond it the trie is emptied and filled again.
TRIE_NODES = 1_000_000


def rank_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Scores for tokens of which only the frequency ranks are known: their log-probability under Zipf's law."""
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {token: -math.log(rank + 1) - total for token, rank in ranks.items()}


class TokenTrie(dict):
    """Token count of each word asked for, worked out over a trie of all words so far.

    Among splits of equal score the one with fewest tokens counts.  Every single byte of a
    word must be a token.
    """

    def __init__(self, scores: dict[bytes, float]):
        super().__init__({"": 0})
        self.scores, self.longest = scores, max(map(len, scores), default=1)
        self.children: dict[tuple[int, int], int] = {}
        self.best = [(0.0, 0)]

    def __missing__(self, word: str) -> int:
        if len(self.best) > TRIE_NODES:
            self.clear()
            self.children.clear()
            del self.best[1:]
        data, path = word.encode("utf-8", "surrogatepass"), [0]
        for end, byte in enumerate(data, 1):
            node = self.children.get((path[-1], byte))
            if node is None:
                options = []
                for begin in range(max(0, end - self.longest), end):
                    score = self.scores.get(data[begin:end])
                    if score is not None:
                        total, fewer = self.best[path[begin]]
                        options.append((total + score, fewer - 1))
                node = self.children[path[-1], byte] = len(self.best)
                self.best.append(max(options))
            path.append(node)
        count = self[word] = -self.best[path[-1]][1]
        return count


def count_tokens(docs: DataFrame, scores: dict[bytes, float], id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = PATTERN) -> DataFrame:
    """One row per document: ``id_col, n_pieces, n_tokens``.

    ``n_pieces`` is the number of words the pattern finds, ``n_tokens`` the number of tokens
    in their best splits.  A null text has none.  Repeated rows come back as often as they occur.
    """
    shared = docs.sparkSession.sparkContext.broadcast(TokenTrie(scores))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = regex.compile(pattern), shared.value
        for batch in batches:
            pieces, tokens = [], []
            for text in batch.column(1).to_pylist():
                found = words.findall(text or "")
                pieces.append(len(found))
                tokens.append(sum(map(counts.__getitem__, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(pieces, pa.int64()), pa.array(tokens, pa.int64())], ["id", "n_pieces", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")).mapInArrow(
        run, f"id {kind}, n_pieces long, n_tokens long").withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every document; the scores come from the token ranks in ``vocabulary``."""
    ranks = read_ranks(spark, vocabulary or "file://" + os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return count_tokens(read_table(spark, data_dir, "documents"), rank_scores(ranks))
