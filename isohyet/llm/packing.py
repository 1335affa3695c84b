"""Pack documents into training sequences by concatenating tokens and splitting at a fixed length.

A two-pass prefix sum computes each document's offset in the token stream. The first pass tokenises
and counts within each partition, and the second adds the totals of preceding partitions. Neither
texts nor tokens are shuffled until the sequences are assembled.
"""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    inline,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from isohyet.llm import frames, ragged
from isohyet.llm.expressions import let
from isohyet.llm.tokens import Encoder

SEQUENCE_TOKENS = 2048

# Token ids are little-endian unsigned 32-bit integers.
ID_BYTES = 4


def pack(
    docs: DataFrame, encoder: Encoder, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise documents and split them at sequence boundaries, returning one row per piece.

    Returns ``doc_id``, ``start`` (the token offset in the document), ``length``, ``ids`` as bytes,
    ``doc_tokens``, ``sequence_id`` and the ``offset`` in that sequence. All sequences but the last
    are full. Documents are packed in input partition and row order.

    Null or empty text becomes a single end token, and long texts span multiple sequences. Rows
    with a null or duplicate id are packed normally. Extra columns are ignored, and empty input
    gives an empty result.
    """
    with_offsets = frames.with_global_start(
        frames.stored(_tokenise(docs, encoder), "tokens")
    )
    doc_start = col("global_start")
    doc_tokens = col("length")
    first_seq = expr(f"global_start div {sequence_tokens:d}")
    last_seq = expr(f"(global_start + length - 1) div {sequence_tokens:d}")

    def build_piece(ids: Column, sequence_id: Column) -> Column:
        sequence_start = sequence_id * sequence_tokens
        begin = greatest(doc_start, sequence_start)
        length = least(doc_start + doc_tokens, sequence_start + sequence_tokens) - begin
        byte_offset = ((begin - doc_start) * ID_BYTES).cast("int")
        return struct(
            (begin - doc_start).alias("start"),
            length.alias("length"),
            substring(ids, byte_offset + 1, (length * ID_BYTES).cast("int")).alias(
                "ids"
            ),
            doc_tokens.alias("doc_tokens"),
            sequence_id.alias("sequence_id"),
            (begin - sequence_start).alias("offset"),
        )

    def split_into_pieces(ids: Column) -> Column:
        return transform(
            sequence(first_seq, last_seq), lambda seq_id: build_piece(ids, seq_id)
        )

    return with_offsets.select("doc_id", inline(let(col("ids"), split_into_pieces)))


def _tokenise(docs: DataFrame, encoder: Encoder) -> DataFrame:
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)

    def tokenise_partition(batches):
        partition_id = TaskContext.get().partitionId()
        batch_offset = 0
        for batch, ids, offsets in encoder_bc.value.encode(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), partition_id, np.int32),
                    "offset": batch_offset + offsets[:-1],
                    "length": np.diff(offsets),
                    "ids": ragged.to_binary_array(ids, offsets),
                }
            )
            batch_offset += len(ids)

    schema = "doc_id long, shard int, offset long, length long, ids binary"
    return frames.map_batches(
        docs.select(frames.doc_id(), frames.text_or_empty()), tokenise_partition, schema
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assemble pieces into rows of ``sequence_id, n_tokens, ids`` and document ``boundaries``.

    A short sequence is padded to the full length, unless its own length is a power of two.
    """
    piece_struct = struct("offset", "length", "doc_id", "start", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece_struct)).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded = rpad(
        ids, sequence_tokens * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
    )
