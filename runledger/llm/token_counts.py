"""Token counts with a cache keyed by content and tokenizer version.

Counting is the expensive part, so a text is encoded once per tokenizer
version however often it occurs and however often the job runs: the digest
of each text is joined to the counts stored under the digest of the
tokenizer file; only distinct texts without a count are encoded, and their
counts are appended to the cache.

A null text is normalised to the empty text. Nothing else is normalised,
since the tokenizer sees every other difference.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.storage import documents
from runledger.llm.words import pieces
from runledger.session import run_dir

PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"


def tokenizer_file(folder: str | None, name: str) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_counter(path: str):
    """A function from a list of texts to their token counts.

    ``.model`` files are read by sentencepiece and ``.json`` files by
    tokenizers. No begin, end or other special tokens are added, nothing is
    truncated or padded, and special strings in a text are treated as the
    library does by default.
    """
    if path.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def _count_batches(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(path)
        for piece in pieces(batches, "text"):
            counts = counter(piece.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [piece.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])
    return count


def count_tokens(docs: DataFrame, cache: str, tokenizer: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Id, ``n_bytes`` and ``n_tokens`` of every row's whole text.

    ``cache`` is the Parquet folder of stored counts; it is created if
    missing and only appended to. Rows that repeat, and rows with a null id,
    each get their count. An empty or null text has 0 bytes and 0 tokens
    unless the tokenizer says otherwise.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.select(F.col(id_column), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)

    def stored() -> DataFrame:
        counts = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        return counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    misses = (keyed.select("digest", "text").join(stored(), "digest", "left_anti")
              .dropDuplicates(["digest"]))
    (misses.mapInArrow(_count_batches(tokenizer), "digest binary, n_tokens long")
     .withColumn("tokenizer", F.lit(version))
     .write.mode("append").parquet(cache))
    return (keyed.select(id_column, "digest", F.octet_length("text").cast("long").alias("n_bytes"))
            .join(stored(), "digest", "left").select(id_column, "n_bytes", "n_tokens"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and which exceed the context length."""
    counts = count_tokens(documents(spark, folder), run_dir(spark, "token-counts"),
                          tokenizer_file(None, PIECE_MODEL))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
