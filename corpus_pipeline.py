"""Cleans a corpus of documents and turns it into token ids.

``run`` applies the stages in order. All other columns of a row come out
unchanged. Rows with equal id and text are one document, of which one row
stays; a document without text passes all stages. Each stage reads the table that the one
before it wrote, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm import byte_bpe, decontamination, line_dedup, near_duplicates, toxicity
from runledger.llm.storage import documents, save, unused_names
from runledger.llm.token_counts import tokenizer_file
from runledger.sources.tables import table_path


def _row_key() -> Column:
    """Tells rows apart by id and text; rows without an id sort last."""
    return F.struct(F.coalesce("doc_id", F.lit(2 ** 63 - 1)).alias("id"), F.xxhash64("text").alias("text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject."""
    return toxicity.without_toxic(docs, toxicity.load_model(spark, sf_dir))


def drop_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; those that nothing is left of go."""
    own, = unused_names(docs, "own_removed_words")
    cleaned = line_dedup.remove_shared_passages(docs.withColumnRenamed("removed_words", own))
    shorter = F.col("removed_words") > 0
    kept = cleaned.where(~(shorter & ~F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        kept = kept.withColumn("n_chars", F.when(shorter, length).otherwise(F.col("n_chars")))
    return kept.drop("removed_words").withColumnRenamed(own, "removed_words").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the lowest id."""
    name, = unused_names(docs, "row_key")
    keyed = docs.withColumn(name, _row_key())
    kept = near_duplicates.find_duplicates(keyed, name).where("kept").select(name).distinct()
    return keyed.join(kept, name, "left_semi").dropDuplicates([name]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    name, = unused_names(docs, "row_key")
    keyed = docs.withColumn(name, _row_key())
    leaks = decontamination.find_leaks(keyed, spark.read.parquet(table_path(sf_dir, "benchmark")), name)
    return keyed.join(leaks.select(name).distinct(), name, "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    encoded = byte_bpe.encode_texts(docs, tokenizer_file(None, byte_bpe.RANK_FILE))
    return encoded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_passages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
