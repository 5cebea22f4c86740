"""Token counts of whole texts by a public tokenizer, without keeping any token.

Texts are split where the tokenizer itself always splits: between a word and
one space followed by the next word. Each piece is then tokenized by itself,
and a piece that occurred before is looked up. New pieces are encoded in
batches of bounded bytes, whatever the lengths of the texts they come from.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.sources.tables import read_table

CONTEXT_TOKENS = 1024
VOCABULARY = "byte_bpe_50k.json"
BATCH_BYTES = 1 << 20
# UTF-8 bytes of the pieces whose lengths a worker remembers; beyond that it starts afresh
# with the next text. Pieces can be as long as a text where a script has no spaces.
REMEMBERED_BYTES = 1 << 23

# White space that does not stand alone between two words, where cutting could change the tokens.
_UNSAFE = re.compile(r"\s\s|[^\S ]|^\s|\s$")
_SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")


def pieces(text: str) -> list[str]:
    """``text`` cut before every single space that stands between two words; joined they give ``text``."""
    first, *rest = text.split(" ")
    if not _UNSAFE.search(text):
        return [first, *[" " + word for word in rest]]
    return _SAFE_CUT.split(text)


class TokenCounter:
    """Counts tokens of texts, remembering the lengths of pieces."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}
        self.known_bytes = 0

    def _learn(self, new: list[str]) -> None:
        batch, size = [], 0
        for piece in new:
            batch.append(piece)
            size += len(piece.encode())
            if size >= BATCH_BYTES:
                self._encode(batch)
                self.known_bytes += size
                batch, size = [], 0
        self._encode(batch)
        self.known_bytes += size

    def _encode(self, batch: list[str]) -> None:
        encoded = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        self.known.update(zip(batch, map(len, encoded), strict=True))

    def count(self, text: str | None) -> int:
        """Number of tokens of one text; 0 for null."""
        if not text:
            return 0
        parts = pieces(text)
        new = set(parts).difference(self.known)
        if new:
            if self.known_bytes > REMEMBERED_BYTES:
                self.known, self.known_bytes = {}, 0
                new = set(parts)
            self._learn(list(new))
        return sum(map(self.known.__getitem__, parts))


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Tokens of ``text`` as the tokenizer file gives them, without added special tokens; 0 for null.

    The file must be a ``tokenizers`` file whose pre-tokenizer starts a new
    token at every single space between words (byte-level BPE does), and must
    lie at the same path on all executors.
    """

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(tokenizer_path)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one context.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    text = F.coalesce("text", F.lit(""))
    counted = read_table(spark, data_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), token_count(text, path).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
