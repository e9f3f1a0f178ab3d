"""Token counts of whole texts, as a tokenizer library gives them.

Texts are cut where no token can cross (see ``pieces``); the parts a Python worker has not met
yet go to the library in batches of about equal bytes, and only their lengths are kept. A
text's count is the sum over its parts, so a very long text never goes to the library whole.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from repotrace.llm.common import documents
from repotrace.llm.pieces import parts

BATCH_BYTES = 1 << 20
REMEMBERED = 1_500_000


class TokenCounter:
    """Counts tokens with a ``tokenizers`` file whose pre-tokenizer is byte-level."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def learn(self, new: set[str]) -> None:
        """Count the tokens of parts in batches closed at ``BATCH_BYTES``."""
        batch, size = [], 0
        for part in new:
            batch.append(part)
            size += len(part) + 8
            if size >= BATCH_BYTES:
                self._count(batch)
                batch, size = [], 0
        self._count(batch)

    def _count(self, batch: list[str]) -> None:
        encoded = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        self.known.update(zip(batch, map(len, encoded)))

    def counts(self, texts: list[str]) -> list[int]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        out, held, size = [], [], 0
        for text in texts:
            held.append(parts(text))
            size += len(text)
            if size >= 4 * BATCH_BYTES:
                out += self._sums(held)
                held, size = [], 0
        return out + self._sums(held)

    def _sums(self, held: list[list[str]]) -> list[int]:
        self.learn(set().union(*held) - self.known.keys())
        return [sum(map(self.known.__getitem__, p)) for p in held]


_counters: dict[str, TokenCounter] = {}


def token_counts(df: DataFrame, tokenizer_path: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row (id, n_bytes, n_tokens, over_limit) for each input row. Special strings inside
    a text count as the library counts them by default. NULL text counts as empty: no bytes
    and no tokens. Other columns are ignored; repeated rows give repeated results."""
    df.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)

    def run(batches):
        if name not in _counters:
            _counters[name] = TokenCounter(SparkFiles.get(name))
        counter = _counters[name]
        for batch in batches:
            text = pc.fill_null(batch.column(1), "")
            tokens = pa.array(counter.counts(text.to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(text).cast(pa.int64()), tokens,
                 pc.greater(tokens, limit)], [id_col, "n_bytes", "n_tokens", "over_limit"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean")


def run_document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document with the 50k byte-level vocabulary."""
    return token_counts(documents(spark, folder),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
