"""Language-model scores of whole texts: a smoothed word model and a causal attention model.

Word counts come from all training documents. The attention model reads the
subword ids that a public tokenizer gives to every word, and predicts each id
out of the whole vocabulary from the ids before it.

Every text is split into words and subwords once; training and scoring read the
stored subwords. Tasks train the attention model from common first weights on
all of their training documents, and their weights are averaged.

Frequent words are those with at least a 2**20th of all words, so there can be
no more than 2**20 of them, and their table fits every task, with their subword
ids. Rare words are tokenized where they occur, and joined with the counts by
shuffling; without the frequent words that join has no hot keys.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm import attention
from leadloom.operators.joins import skew_join
from leadloom.sources.tables import ensure_checkpoint_dir, read_table

if TYPE_CHECKING:
    from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
FREQUENT_SHARE = 1 / (1 << 20)
SMOOTHING = 0.1
# Distinct words that a task counts before it hands them on.
HELD_WORDS = 1 << 19
# Subwords that are windowed and scored together.
CHUNK = 1 << 18
# Neighbouring weights that tasks hand on in one row.
BLOCK = 1 << 10


def text_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of characters other than ASCII white space."""
    return (text or "").encode("utf-8", "replace").lower().split()


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over the column ``text`` of all rows, summed in each task before the shuffle."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(text_words(text))
                if len(held) > HELD_WORDS:
                    yield table(held)
                    held = Counter()
        yield table(held)

    def table(held: Counter) -> pd.DataFrame:
        words = [w.decode("utf-8", "replace") for w in held]
        return pd.DataFrame({"word": pd.Series(words, dtype=object), "n": pd.Series(list(held.values()), dtype="int64")})

    return texts.select("text").mapInPandas(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _encode(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of all words, one after the other, and how many each word has.

    The tokenizer works on bytes and writes a space as \u0120. It never cuts
    ASCII letters before it looks for subwords, so those words skip that step.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    plain, subwords = [w.isascii() and w.isalpha() for w in words], tokenizer.model.tokenize
    others = [" " + w for w, p in zip(words, plain, strict=True) if not p]
    rest = iter(tokenizer.encode_batch_fast(others, add_special_tokens=False) if others else [])
    ids = [[t.id for t in subwords("\u0120" + w)] if p else next(rest).ids for w, p in zip(words, plain, strict=True)]
    return np.array([i for x in ids for i in x], np.int64), np.array(list(map(len, ids)), np.int64)


def subword_counts(counts: DataFrame, tokenizer: Tokenizer) -> np.ndarray:
    """How often each subword id occurs in the words of ``(word, n)``."""
    size = tokenizer.get_vocab_size()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        used = np.zeros(size)
        for batch in batches:
            ids, length = _encode(tokenizer, batch["word"].tolist())
            used += np.bincount(ids, np.repeat(batch["n"].to_numpy(), length), size)
        found = np.flatnonzero(used)
        yield pd.DataFrame({"id": found, "n": used[found].astype(np.int64)})

    used = np.zeros(size, np.int64)
    for row in counts.mapInPandas(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect():
        used[row["id"]] = row["n"]
    return used


class Lexicon:
    """Frequent words with their counts, and the model's symbols for the subwords of any word.

    Symbols number the tokenizer's ids and the end of a text from 1, by falling use.
    """

    def __init__(self, counts: dict[str, int], total: int, ends: int, used: np.ndarray, tokenizer: Tokenizer):
        self.tokenizer, words = tokenizer, sorted(counts)
        self.number = {w.encode(): i for i, w in enumerate(words, 1)}
        self.counts = np.array([total - ends - sum(counts.values()), *[counts[w] for w in words], ends], np.int64)
        used = np.append(used, ends)
        self.symbol_of = np.empty(len(used), np.int64)
        self.symbol_of[np.argsort(-used, kind="stable")] = np.arange(1, len(used) + 1)
        self.shares = np.append(0, np.sort(used)[::-1] + SMOOTHING)
        self.stored_as = np.min_scalar_type(len(used))
        ids, length = _encode(tokenizer, words)
        self.symbols = self.symbol_of[np.append(ids, len(used) - 1)]
        self.length = np.array([0, *length, 1])
        self.start = np.cumsum(self.length) - self.length

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Number of each word (0: rare) and of the end."""
        get = self.number.get
        return np.array([*[get(w, 0) for w in words], len(self.counts) - 1])

    def subwords(self, numbers: np.ndarray, rare: list[str]) -> np.ndarray:
        """Symbols of the subwords of all words, one after the other; ``rare`` has the words with number 0."""
        length, ids = self.length[numbers], np.zeros(0, np.int64)
        if rare:
            ids, length[numbers == 0] = _encode(self.tokenizer, rare)
        first = self.start[numbers] - (np.cumsum(length) - length)
        place = np.repeat(first, length) + np.arange(length.sum())
        known = np.repeat(numbers > 0, length)
        symbols = np.empty(len(place), np.int64)
        symbols[known], symbols[~known] = self.symbols[place[known]], self.symbol_of[ids]
        return symbols

    def read(self, text: str | None) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Numbers of a text's words and end, its rare words, and the symbols of all its subwords."""
        words = text_words(text)
        numbers = self.numbers(words)
        rare = [words[i].decode("utf-8", "replace") for i in np.flatnonzero(numbers == 0)]
        return numbers, rare, self.subwords(numbers, rare)


def train_attention(texts: DataFrame, lexicon: Broadcast) -> dict[str, np.ndarray]:
    """Weights learned from the column ``symbols``, averaged over tasks, each weighted by its windows."""
    shares = lexicon.value.shares
    first = attention.initial(len(shares), shares)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, seen = lexicon.value, 0
        trainer = attention.Trainer(len(known.shares), known.shares)
        for batch in batches:
            held, size = [], 0
            for number, symbols in enumerate(batch["symbols"], 1):
                held.append(np.frombuffer(symbols, known.stored_as))
                size += len(held[-1])
                if size >= CHUNK or number == len(batch):
                    inputs, targets, _ = attention.windows(held)
                    mixed = np.random.default_rng(seen).permutation(len(inputs))
                    trainer.learn(inputs[mixed], targets[mixed])
                    seen, held, size = seen + len(inputs), [], 0
        if seen:
            before = attention.initial(len(known.shares), known.shares)
            change = np.concatenate([(trainer.weights[k] - before[k]).ravel() for k in attention.LEARNED])
            blocks = [change[at : at + BLOCK].tobytes() for at in range(0, len(change), BLOCK)]
            yield pd.DataFrame({"block": range(len(blocks)), "change": blocks, "seen": seen})

    def average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        seen: Counter = Counter()
        for batch in batches:
            for block, change, n in zip(batch["block"], batch["change"], batch["seen"], strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(change, np.float32).astype(np.float64) * n
                seen[block] += n
        means = [(x / seen[block]).astype(np.float32).tobytes() for block, x in sums.items()]
        yield pd.DataFrame({"block": pd.Series(list(sums), dtype="int64"), "change": pd.Series(means, dtype=object)})

    trained = texts.select("symbols").mapInPandas(train, "block bigint, change binary, seen bigint")
    mean = trained.repartition("block").mapInPandas(average, "block bigint, change binary").collect()
    if not mean:
        return first
    flat, weights, at = np.frombuffer(b"".join(r["change"] for r in sorted(mean)), np.float32), dict(first), 0
    for name in attention.LEARNED:
        before = first[name]
        weights[name] = before + flat[at : at + before.size].reshape(before.shape)
        at += before.size
    return weights


def _attention_scores(weights: dict[str, np.ndarray], texts: list[np.ndarray]) -> list[float]:
    """Log10 probability of each text of symbols."""
    scores: list[float] = []
    held: list[np.ndarray] = []
    size = 0
    for number, symbols in enumerate(texts, 1):
        held.append(symbols)
        size += len(symbols)
        if size >= CHUNK or number == len(texts):
            inputs, targets, owner = attention.windows(held)
            rows = attention.log_chances(weights, inputs, targets).sum(axis=1, dtype=np.float64)
            scores += (np.bincount(owner, rows, len(held)) / np.log(10)).tolist()
            held, size = [], 0
    return scores


def score_documents(documents: DataFrame, training: Column, tokenizer_path: str) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` of every document.

    ``training`` selects the documents to learn from. A text's tokens are its
    words and one end. ``base_score`` sums the log10 of each token's smoothed
    share of the training tokens, ``n_known`` counts tokens that occur there,
    and ``score`` is the attention model's log10 probability of the text. A
    null text is empty: its only token is the end. Repeated rows are scored
    each; without training documents all tokens are unknown.
    """
    from tokenizers import Tokenizer

    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    texts = documents.where(training).select("text")
    counts = word_counts(texts).checkpoint()
    ends = texts.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, distinct = total + ends, distinct + (ends > 0)
    norm = total + SMOOTHING * (distinct + 1)
    frequent = dict(map(tuple, counts.where(F.col("n") >= total * FREQUENT_SHARE).collect()))

    tokenizer = Tokenizer.from_file(tokenizer_path)
    words = Lexicon(frequent, total, ends, subword_counts(counts, tokenizer), tokenizer)
    lexicon = spark.sparkContext.broadcast(words)
    logs = np.log10((words.counts + SMOOTHING) / norm)
    logs[0] = 0  # rare words get theirs from the join

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = lexicon.value
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                texts, symbols, rare_words = [], [], []
                for text in part["text"]:
                    numbers, rare, subwords = known.read(text)
                    texts.append(numbers)
                    symbols.append(subwords.astype(known.stored_as).tobytes())
                    rare_words.append(" ".join(rare))
                yield pd.DataFrame(
                    {
                        "row": part["row"].to_numpy(),
                        "doc_id": part["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None),
                        "training": part["training"].to_numpy(),
                        "n_tokens": list(map(len, texts)),
                        "known": [int((t > 0).sum()) - (ends == 0) for t in texts],
                        "logs": [logs[t].sum() for t in texts],
                        "rare": rare_words,
                        "symbols": symbols,
                    }
                )

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            symbols = [np.frombuffer(x, lexicon.value.stored_as) for x in batch.pop("symbols")]
            yield batch.assign(score=_attention_scores(weights.value, symbols))

    sums = "row bigint, doc_id bigint, n_tokens bigint, known bigint, logs double"
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("bigint"),
        F.coalesce(training, F.lit(False)).alias("training"),
        "text",
    )
    split = rows.mapInPandas(read, f"{sums}, training boolean, rare string, symbols binary").checkpoint()
    weights = spark.sparkContext.broadcast(train_attention(split.where("training"), lexicon))
    scored = split.select("row", "doc_id", "n_tokens", "known", "logs", "symbols").mapInPandas(score, f"{sums}, score double")
    rare = split.where("rare <> ''").select("row", F.explode(F.split("rare", " ")).alias("word"))
    joined = skew_join(scored.unionByName(rare, allowMissingColumns=True), counts, "word", "left")
    smoothed = F.coalesce("n", F.lit(0)) + SMOOTHING
    is_word = F.col("word").isNotNull()
    return (
        joined.groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.coalesce("known", F.col("n").isNotNull().cast("bigint"))).alias("n_known"),
            F.lit(int(total)).cast("bigint").alias("train_tokens"),
            F.sum(F.when(is_word, F.log10(smoothed / norm)).otherwise(F.col("logs"))).alias("base_score"),
            F.sum("score").alias("score"),
        )
        .drop("row")
    )


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Scores of all documents, learned from nine in ten of them.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    scored = score_documents(read_table(spark, data_dir, "documents"), ~_held_out(), path)
    return scored.withColumn("held_out", _held_out())
