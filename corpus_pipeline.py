"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Every stage preserves the document schema
except the last, which returns the boundary records of the packed sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from isohyet.llm import frames, jaccard, language, queries, repeats

# Fifty words take about 300 bytes, so this catches repeated passages longer than fifty words.
PASSAGE_BYTES = 256


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages."""
    frames.use_small_batches(spark)
    return language.filter_by_language_score(docs, language.LanguageTrainer().fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard 0.8 on five-word shingles)."""
    frames.use_small_batches(spark)
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(width=5, threshold=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining repeated passages and drop documents that end up empty."""
    frames.use_small_batches(spark)
    deduplicated = repeats.cut_repeats(docs, PASSAGE_BYTES)
    return deduplicated.withColumn(
        "n_chars", length(frames.text_or_empty()).cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return queries.packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to Parquet."""
    docs = queries.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = frames.stored(stage(spark, docs, sf_dir), name)
    return docs
