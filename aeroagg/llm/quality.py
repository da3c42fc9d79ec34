"""Document quality from rules that vote, weighed by how reliable they turn out to be.

Every rule looks at one property of a text and votes *keep*, *drop* or abstains.  No
rule decides alone.  Expectation-maximisation over the counts of all vote patterns
estimates how often each rule gives each vote on good and on bad documents, without
any labelled document, and yields the probability that a document is good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroagg.llm.common import in_slices, stored
from aeroagg.llm.shingles import MIX, WordHashes, scramble
from aeroagg.session import read_table

SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
IS_SPACE = np.isin(np.arange(256), list(SPACE.encode()))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# One rule per property: (name, keep range, drop below, drop above).  Between the ranges a rule abstains.
RULES = (
    ("word_length", (3.5, 9.0), 2.5, 12.0),
    ("symbol_share", (0.0, 0.005), -1.0, 0.04),
    ("symbol_words", (0.0, 0.01), -1.0, 0.1),
    ("letter_share", (0.94, 1.0), 0.9, 2.0),
    ("repeated_lines", (0.0, 0.05), -1.0, 0.3),
    ("repeated_phrases", (0.0, 0.08), -1.0, 0.2),
    ("distinct_words", (0.5, 1.0), 0.3, 2.0),
    ("capitals", (0.0, 0.1), -1.0, 0.3),
    ("sentence_marks", (0.02, 0.35), 0.002, 0.6),
)
# Bounds on how often a rule votes to drop a good and a bad document.  A wrong drop vote is rare, and no
# single rule sees most kinds of bad text; without the bounds one frequent kind would be taken for all.
DROP_RATES = ((1e-5, 0.02), (0.05, 0.5))
# Words over which a text may repeat its vocabulary; longer texts are judged by the rate this length would have.
VOCABULARY_WORDS = 300


def repeated_words(hashes: np.ndarray, window: int = WINDOW) -> int:
    """Words lying in a run of ``window`` words that occurs at least twice in the text."""
    count = len(hashes) - window + 1
    if count < 2:
        return 0
    runs = np.zeros(count, np.uint64)
    for i in range(window):
        runs = scramble(runs * MIX + hashes[i:i + count])
    _, place, times = np.unique(runs, return_inverse=True, return_counts=True)
    edges = np.zeros(len(hashes) + 1, np.int64)
    twice = np.flatnonzero(times[place] > 1)
    edges[:count][twice] += 1
    np.subtract.at(edges, twice + window, 1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def measure(text: str | None, known: WordHashes) -> tuple[list[int], list[float]]:
    """The base counts of a text and the property each rule looks at."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    raw = np.frombuffer(data + b" ", np.uint8)
    marked = int((IS_SYMBOL[raw[:-1]] & IS_SPACE[raw[1:]]).sum())
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    seen = np.bincount(raw[:-1], minlength=256)
    n = len(words)
    chars = int(seen.sum() - seen[128:192].sum() - seen[9:14].sum() - seen[32])
    symbols = int(seen[list(SYMBOLS)].sum())
    lines = [line for line in (text or "").split("\n") if line.strip(SPACE)]
    again = len(lines) - len(set(lines))
    repeats = repeated_words(hashes)
    # Distinct words are counted in stretches of one length, the last of which may be shorter.
    whole = n - n % VOCABULARY_WORDS
    ordered = np.sort(hashes[:whole].reshape(-1, VOCABULARY_WORDS), axis=1)
    distinct = (np.diff(ordered, axis=1) != 0).sum() + len(ordered) + len(np.unique(hashes[whole:]))
    capitals = int(seen[65:91].sum())
    letters = capitals + int(seen[97:123].sum()) + int(seen[192:].sum())
    marks = int(seen[list(b".!?")].sum())
    return [n, chars, symbols, again, repeats], [
        chars / max(n, 1), symbols / max(chars, 1), marked / max(n, 1), letters / max(chars, 1), again / max(len(lines), 1), repeats / max(n, 1),
        distinct / max(n, 1), capitals / max(letters, 1), marks / max(n, 1)]


def votes(properties: list[float]) -> int:
    """The votes of all rules as one number: a base-3 digit each, 0 abstain, 1 keep, 2 drop."""
    pattern = 0
    for (_, (low, high), under, over), value in zip(RULES, properties):
        vote = 1 if low <= value <= high else 2 if value < under or value > over else 0
        pattern = pattern * 3 + vote
    return pattern


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = WordHashes()
    for batch in in_slices(batches):
        rows = []
        for text in batch.column(1).to_pylist():
            counts, properties = measure(text, known)
            rows.append([*counts, votes(properties)])
        table = np.array(rows, np.int64).reshape(-1, len(COUNTS) + 1)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array(table[:, i]) for i in range(table.shape[1])]], ["id", *COUNTS, "pattern"])


def good_probability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 10_000) -> np.ndarray:
    """Probability that a document with each vote pattern is good, by expectation-maximisation.

    ``patterns`` holds one row of votes per pattern.  Each rule has its own vote rates on
    good and on bad documents; the start assumes that rules are right more often than not.
    Fails when the probabilities still change after ``rounds`` rounds.
    """
    rules = patterns.shape[1]
    shares = np.tile(np.array([[[0.2, 0.75, 0.05], [0.3, 0.35, 0.35]]]), (rules, 1, 1))
    prior = np.array([0.8, 0.2])
    good = np.zeros(len(patterns))
    for _ in range(rounds):
        chance = np.log(prior) + sum(np.log(shares[r][:, patterns[:, r]]).T for r in range(rules))
        before, good = good, 1 / (1 + np.exp(np.clip(chance[:, 1] - chance[:, 0], -500, 500)))
        if np.abs(good - before).max(initial=0) < 1e-7:
            return good
        weight = np.stack([good * counts, (1 - good) * counts])
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        for r in range(rules):
            for vote in range(3):
                shares[r][:, vote] = weight[:, patterns[:, r] == vote].sum(axis=1) + 1
            shares[r] /= shares[r].sum(axis=1, keepdims=True)
            drop = np.clip(shares[r][:, 2], *np.transpose(DROP_RATES))
            shares[r][:, :2] *= ((1 - drop) / shares[r][:, :2].sum(axis=1))[:, None]
            shares[r][:, 2] = drop
    raise RuntimeError(f"the reliability of the rules did not settle within {rounds} rounds")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.2) -> DataFrame:
    """One row per document: the base counts, ``base_failed``, ``good`` (a probability) and ``kept``.

    ``base_failed`` marks texts of under 10 words, or with over a fifth of their words in
    repeated five-word runs; they are not kept.  The others are kept when they are good with
    a probability of at least ``least``, so a single drop vote against a text is not enough.  A null text counts as empty.  Rows are judged one by one, so
    repeated rows and null ids come back as they are.
    """
    spark = docs.sparkSession
    fields = ", ".join(f"{c} long" for c in (*COUNTS, "pattern"))
    kind = docs.schema[id_col].dataType.simpleString()
    measured = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
                      .mapInArrow(_measure, f"id {kind}, {fields}"), "quality")
    # At most 3 ** len(RULES) patterns exist, however many documents there are.
    seen = measured.groupBy("pattern").count().collect()
    codes = np.array([r["pattern"] for r in seen], np.int64)
    digits = codes[:, None] // 3 ** np.arange(len(RULES) - 1, -1, -1) % 3
    good = good_probability(digits, np.array([r["count"] for r in seen], float))
    table = spark.createDataFrame([(int(c), float(g)) for c, g in zip(codes, good)], "pattern long, good double")
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    return measured.join(F.broadcast(table), "pattern").select(
        F.col("id").alias(id_col), *COUNTS, failed.alias("base_failed"),
        (~failed & (F.col("good") >= least)).alias("kept"), "good")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the verdict for every document."""
    return judge(read_table(spark, data_dir, "documents"))
