"""Predefined queries over the ``documents`` and ``embeddings`` tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from isohyet.llm import (
    bpe,
    frames,
    jaccard,
    language,
    licences,
    likelihood,
    packing,
    repeats,
    search,
)
from isohyet.llm.licence_templates import MENTION_TEMPLATES
from isohyet.llm.token_store import TokenStore
from isohyet.llm.tokens import Encoder, tokenizer_file
from isohyet.sources import filesystem
from isohyet.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    path = filesystem.require_path(spark, table_path(data_dir, name), f"table '{name}'")
    return spark.read.parquet(path)


def _in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, one of five. Null ids are in no fold."""
    return (crc32(frames.doc_id().cast("string")) % 5).eqNullSafe(fold)


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log-likelihood, holding out one of five folds from training."""
    docs = read(spark, data_dir)
    held_out = _in_fold(1)
    scores = likelihood.score(
        docs, likelihood.MarkovTrainer().fit(docs.filter(~held_out))
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences and return each piece with a token id checksum."""
    encoder = Encoder.from_file(tokenizer_file("word_bpe_49k.json"), end_id=1)
    pieces = packing.pack(docs, encoder)
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packed_pieces(read(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product of each vector whose id is a multiple of 50."""
    vectors = search.quantise(read(spark, data_dir, "embeddings"))
    return search.top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    frames.use_small_batches(spark)
    config = jaccard.SimilarityConfig(width=3, threshold=0.9)
    return jaccard.near_duplicate_groups(read(spark, data_dir), config)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 400+ bytes, reporting per-document counts and a digest of what remains."""
    frames.use_small_batches(spark)
    n_removed = aggregate(
        "spans", lit(0), lambda total, span: total + (span.end - span.begin)
    )
    return repeats.remove_repeats(read(spark, data_dir), window=400).select(
        "doc_id",
        "n_bytes",
        n_removed.cast("long").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and summarise the entries read back via its index."""
    encoder = Encoder.from_file(tokenizer_file("byte_bpe_50k.json"), end_id=2)
    path = filesystem.new_scratch_path(spark, "token-store")
    entries = TokenStore.write(read(spark, data_dir), path, encoder).read_all(spark)
    return entries.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def encode_byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through BPE and return digests of its ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.from_file(tokenizer_file("byte_bpe_50k.tiktoken"))
    return bpe.encode(read(spark, data_dir), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(vocabulary.serialise(col("ids")), 256).alias("ids_sha256"),
        sha2(vocabulary.decode(col("ids")), 256).alias("decoded_sha256"),
    )


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences in each document. The base columns cover only mention templates."""
    matches = col("matches")
    mention_names = [template.name for template in MENTION_TEMPLATES]
    mentions = F.filter(matches, lambda match: match["template"].isin(mention_names))

    def format_labels(match_array: Column) -> Column:
        return array_join(sort_array(array_distinct(match_array["label"])), ",")

    return licences.scan(read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["word"]).alias("first_word"),
        array_max(mentions["word"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs = read(spark, data_dir)
    held_out = _in_fold(0)
    predictions = language.detect_languages(
        docs, language.LanguageTrainer().fit(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
