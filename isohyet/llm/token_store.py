"""Token ids in raw binary shards, with a minimal perfect hash index from document id to location.

A store is a directory accessible to both Spark and ``pyarrow.fs``:

=================  ================================================================================
``shards/N.ids``   Raw little-endian token ids, in ascending ``doc_id`` order across all shards.
``index/N.mph``    For the document ids that hash to partition N: the size of a perfect hash
                   function (8 bytes), the function itself, and one ``SLOT_DTYPE`` record per id.
``keys``           Parquet: the indexed document ids.
``unkeyed``        Parquet: the locations of documents whose id is null or a duplicate.
``store.json``     The token id dtype and the number of index partitions. Written last.
=================  ================================================================================

Each task writes to a unique temporary file and then renames it. Every attempt produces the same
content, so task retries and speculative execution are safe.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, shiftrightunsigned, struct, xxhash64
from xxhash import xxh64_intdigest

from isohyet.llm import frames, ragged
from isohyet.llm.perfect_hash import PerfectHash
from isohyet.llm.tokens import Encoder
from isohyet.session import get_shuffle_partitions
from isohyet.sources import filesystem

# Offsets and lengths are in tokens. Fingerprints are one-to-one, ruling out false positives.
SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<i4"),
        ("offset", "<i8"),
        ("length", "<i8"),
        ("global_start", "<i8"),
    ]
)
LOCATION_FIELDS = SLOT_DTYPE.names[1:]
LOCATIONS_SCHEMA = "doc_id long, shard int, offset long, length long, global_start long"


def _fingerprint_ids(doc_ids: np.ndarray) -> np.ndarray:
    return ragged.mix64(doc_ids.view(np.uint64))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path, mapping Spark's ``s3a`` scheme to ``s3``."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    arrow_fs, path = _resolve_filesystem(uri)
    arrow_fs.create_dir(posixpath.dirname(path))
    temp_path = f"{path}.{uuid.uuid4().hex}.unfinished"
    with arrow_fs.open_output_stream(temp_path) as stream:
        yield stream
    arrow_fs.move(temp_path, path)


def _open_input_file(uri: str) -> pa.NativeFile:
    arrow_fs, path = _resolve_filesystem(uri)
    return arrow_fs.open_input_file(path)


def _read_hash_function(index_file: pa.NativeFile) -> tuple[PerfectHash, int]:
    """Return an index partition's hash function and the byte offset of its first slot."""
    size = int.from_bytes(index_file.read_at(8, 0), "little")
    return PerfectHash.from_bytes(index_file.read_at(size, 8)), 8 + size


@dataclass(frozen=True)
class TokenStore:
    uri: str
    id_type: str
    parts: int
    _functions: dict = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def write(
        cls, docs: DataFrame, path: str, encoder: Encoder, keys_per_part: int = 2**18
    ) -> "TokenStore":
        """Encode all documents into a new store at ``path``, which must not exist yet.

        Null or empty texts are stored as just the end token, and long texts are not truncated.
        Every row is stored: null ids sort first, and rows sharing an id are ordered by a hash of
        their text, with the index pointing to the first. Other columns are ignored. Empty input
        produces an empty store.
        """
        spark = docs.sparkSession
        if filesystem.exists(spark, path):
            raise FileExistsError(
                f"a token store needs a new folder, but {path} exists"
            )
        uri = filesystem.path_to_uri(spark, path)
        id_type = "<u2" if encoder.id_count <= 2**16 else "<u4"
        shard_locations = frames.stored(
            _write_shards(docs, uri, encoder, id_type), "places"
        )
        num_parts = max(
            get_shuffle_partitions(spark), -(-shard_locations.count() // keys_per_part)
        )
        store = cls(uri, id_type, num_parts)

        locations = frames.with_global_start(shard_locations)
        deduped_df = locations.groupBy("doc_id").agg(
            F.min(struct(*LOCATION_FIELDS)).alias("place")
        )
        keyed_df = deduped_df.filter(col("doc_id").isNotNull()).select(
            "doc_id", "place.*"
        )
        store._write_index(keyed_df).write.parquet(f"{path}/keys")
        locations.join(keyed_df, "global_start", "left_anti").write.parquet(
            f"{path}/unkeyed"
        )
        filesystem.write_json(
            spark, f"{path}/store.json", {"id_type": id_type, "parts": num_parts}
        )
        return store

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        metadata_path = filesystem.require_path(
            spark, f"{path}/store.json", "a finished token store"
        )
        return cls(
            filesystem.path_to_uri(spark, path),
            **filesystem.read_json(spark, metadata_path),
        )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if missing, in O(1) reads and without Spark."""
        key = np.array([doc_id], "<i8")
        partition = (xxh64_intdigest(key.tobytes(), frames.HASH_SEED) >> 1) % self.parts
        with _open_input_file(self._index_uri(partition)) as index_file:
            if partition not in self._functions:
                self._functions[partition] = _read_hash_function(index_file)
            perfect_hash, slots_offset = self._functions[partition]
            [slot_id] = perfect_hash.slots(_fingerprint_ids(key))
            if slot_id < 0:
                return None
            content = index_file.read_at(
                SLOT_DTYPE.itemsize, slots_offset + slot_id * SLOT_DTYPE.itemsize
            )
        [slot] = np.frombuffer(content, SLOT_DTYPE)
        if slot["fingerprint"] != _fingerprint_ids(key)[0]:
            return None
        return self._read_ids(slot["shard"], slot["offset"], slot["length"])

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Fetch the document for each distinct ``doc_id`` in ``keys``, skipping missing ids.

        Returns ``doc_id``, ``start`` (the total token count of all preceding documents),
        ``n_tokens``, and ``ids`` as little-endian unsigned 32-bit integers.
        """
        return self._payloads(self._locate(keys))

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Return all stored documents, with the same schema as ``fetch``."""
        path = filesystem.uri_to_path(self.uri)
        keys = spark.read.schema("doc_id long").parquet(f"{path}/keys")
        unkeyed_df = spark.read.schema(LOCATIONS_SCHEMA).parquet(f"{path}/unkeyed")
        return self._payloads(self._locate(keys).unionByName(unkeyed_df))

    def _index_uri(self, partition: int) -> str:
        return f"{self.uri}/index/{partition}.mph"

    def _part(self) -> Column:
        return shiftrightunsigned(xxhash64("doc_id"), 1) % self.parts

    def _write_index(self, keyed_df: DataFrame) -> DataFrame:
        def write_partition(key, _, rows):
            fingerprints = _fingerprint_ids(rows["doc_id"].to_numpy())
            perfect_hash = PerfectHash.of(fingerprints)
            slot_ids = perfect_hash.slots(fingerprints)
            slots = np.empty(len(rows), SLOT_DTYPE)
            slots["fingerprint"][slot_ids] = fingerprints
            for name in LOCATION_FIELDS:
                slots[name][slot_ids] = rows[name].to_numpy()
            with _atomic_write(self._index_uri(key[0].as_py())) as index_file:
                content = perfect_hash.to_bytes()
                index_file.write(
                    len(content).to_bytes(8, "little") + content + slots.tobytes()
                )
            return rows.select(["doc_id"])

        all_partitions = keyed_df.sparkSession.range(self.parts).groupBy("id")
        grouped_keys = keyed_df.withColumn("part", self._part()).groupBy("part")
        return all_partitions.cogroup(grouped_keys).applyInArrow(
            write_partition, "doc_id long"
        )

    def _locate(self, keys: DataFrame) -> DataFrame:
        def look_up_locations(key, rows):
            with _open_input_file(self._index_uri(key[0].as_py())) as index_file:
                perfect_hash, slots_offset = _read_hash_function(index_file)
                slots = np.frombuffer(
                    index_file.read_at(index_file.size() - slots_offset, slots_offset),
                    SLOT_DTYPE,
                )
            doc_ids = rows["doc_id"].to_numpy()
            slot_ids = perfect_hash.slots(_fingerprint_ids(doc_ids))
            doc_ids = doc_ids[slot_ids >= 0]
            candidates = slots[slot_ids[slot_ids >= 0]]
            is_match = candidates["fingerprint"] == _fingerprint_ids(doc_ids)
            locations = {name: candidates[name][is_match] for name in LOCATION_FIELDS}
            return pa.table({"doc_id": doc_ids[is_match], **locations})

        frames.distribute_package(keys.sparkSession)
        lookup_keys = (
            keys.select(frames.doc_id())
            .dropna()
            .distinct()
            .withColumn("part", self._part())
        )
        return lookup_keys.groupBy("part").applyInArrow(
            look_up_locations, LOCATIONS_SCHEMA
        )

    def _read_ids(self, shard: int, offset: int, length: int) -> np.ndarray:
        bytes_per_id = np.dtype(self.id_type).itemsize
        with _open_input_file(f"{self.uri}/shards/{shard}.ids") as file:
            content = file.read_at(length * bytes_per_id, offset * bytes_per_id)
        return np.frombuffer(content, self.id_type, length).astype("<u4")

    def _payloads(self, locations: DataFrame) -> DataFrame:
        def read_payloads(batches):
            for batch in batches:
                shard, offset, length, start = (
                    batch[name].to_numpy() for name in LOCATION_FIELDS
                )
                for rows in _coalesce_reads(shard, offset, length):
                    ids = self._read_ids(
                        shard[rows.start], offset[rows.start], length[rows].sum()
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][rows],
                            "start": start[rows],
                            "n_tokens": length[rows],
                            "ids": ragged.to_binary_array(
                                ids, ragged.lengths_to_offsets(length[rows])
                            ),
                        }
                    )

        offset_bucket = floor(col("global_start") / ragged.SLICE_BYTES)
        partitioned_df = locations.repartition(
            get_shuffle_partitions(locations.sparkSession), "shard", offset_bucket
        )
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return frames.map_batches(
            partitioned_df.sortWithinPartitions("global_start"), read_payloads, schema
        )


def _coalesce_reads(
    shard: np.ndarray, offset: np.ndarray, length: np.ndarray
) -> Iterator[slice]:
    """Group documents that are contiguous in a shard into slices, each needing one bounded read."""
    is_run_start = ragged.run_starts(shard) | ragged.run_starts(
        offset // ragged.SLICE_BYTES
    )
    is_run_start[1:] |= offset[1:] != (offset + length)[:-1]
    bounds = [*np.flatnonzero(is_run_start), len(shard)]
    return map(slice, bounds, bounds[1:])


def _write_shards(
    docs: DataFrame, uri: str, encoder: Encoder, id_type: str
) -> DataFrame:
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def write_shard(batches):
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with _atomic_write(f"{uri}/shards/{shard}.ids") as file:
            for batch, ids, offsets in broadcast_encoder.value.encode(batches):
                file.write(ids.astype(id_type))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": np.full(len(batch), shard, np.int32),
                        "offset": tokens_written + offsets[:-1],
                        "length": np.diff(offsets),
                    }
                )
                tokens_written += len(ids)

    texts = docs.select(frames.doc_id(), frames.text_or_empty())
    schema = "doc_id long, shard int, offset long, length long"
    return frames.map_batches(
        texts.orderBy("doc_id", xxhash64("text")), write_shard, schema
    )
