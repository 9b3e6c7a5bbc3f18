"""Token counts of whole texts under a stored vocabulary."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from loyaltylens.llm.text import read

VOCABULARY = "byte_bpe_50k.json"
BATCH_BYTES = 1 << 20
# Remembered pieces are forgotten beyond this size; each takes about so much besides its text.
REMEMBERED_BYTES, PIECE_BYTES = 160 << 20, 150

# A lone space or line feed between two other characters always starts a new piece of a
# byte-level vocabulary's own splitting, so cutting before it changes no token. Other white
# space stays inside its piece.
_PIECE = re.compile(r"(?:\A\s+|[ \n])?\S+(?:(?:\s{2,}|[^\S \n])\S+)*(?:\s+\Z)?|\A\s+\Z")


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one core per task
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return TokenCounter(found)


def split_safely(text: str) -> list[str]:
    """The pieces of a text between safe boundaries; their token counts add up to the text's."""
    return _PIECE.findall(text)


class TokenCounter:
    """Counts tokens of texts, and remembers the counts of pieces that come again."""

    def __init__(self, tokenizer, batch_bytes: int = BATCH_BYTES, remembered_bytes: int = REMEMBERED_BYTES):
        self.tokenizer, self.batch_bytes, self.remembered_bytes = tokenizer, batch_bytes, remembered_bytes
        self.known: dict[str, int] = {}
        self.known_bytes = 0

    def _learn(self, pieces: set[str]) -> None:
        """Encodes pieces in batches of about equal size in bytes."""
        batch, held = [], 0
        for i, piece in enumerate(pieces, 1):
            batch.append(piece)
            held += len(piece.encode())
            if held >= self.batch_bytes or i == len(pieces):
                encoded = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
                self.known.update(zip(batch, map(len, encoded), strict=True))
                self.known_bytes += held + PIECE_BYTES * len(batch)
                batch, held = [], 0

    def counts(self, texts: list[str]) -> list[int]:
        found, start = [], 0
        while start < len(texts):
            if self.known_bytes > self.remembered_bytes:
                self.known.clear()
                self.known_bytes = 0
            parts, held, end = [], 0, start
            while end < len(texts) and (held < self.batch_bytes or not parts):
                parts.append(split_safely(texts[end]))
                held += len(texts[end])
                end += 1
            self._learn(set().union(*parts).difference(self.known))
            found += [sum(map(self.known.__getitem__, p)) for p in parts]
            start = end
        return found


def token_count(text: Column | str, vocabulary: str | None = None) -> Column:
    """Number of tokens of a text; a missing text has none.

    ``vocabulary`` is the path of a ``tokenizers`` file that every executor can open. By
    default it is the 50k byte-level vocabulary in the folder that the environment variable
    TOKENIZER_DIR names on the executor. No begin, end or other special token is added;
    special strings inside a text count as the library's default has it.
    """

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
        return pa.array(_counter(path).counts([x or "" for x in texts.to_pylist()]), pa.int64())

    return count(text)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens.

    One row per row of ``documents``, also for repeated rows and rows without an id.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    counted = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count("text").alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)
