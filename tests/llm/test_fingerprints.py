import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from isohyet.llm.fingerprints import (
    OrderMinHash,
    signature_to_hex,
    fingerprint,
    signature_similarity,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows, frame, physical_plan

HASH_MASK = (2**32 - 1) << 31


def spark_hash(*values) -> int:
    result = 42
    for value in values:
        content = (
            value.encode() if isinstance(value, str) else value.to_bytes(8, "little")
        )
        result = xxh64_intdigest(content, result)
    return result


def brute_force_fingerprint(text, method: OrderMinHash) -> list[int]:
    """Compute the signature by sorting all (k-mer, occurrence) hashes for each permutation."""
    symbols = re.findall(r"\S{1,12}\s*|\s+", text or "", re.ASCII) or [""]
    kmers = [spark_hash(*symbols[i : i + method.k]) for i in range(len(symbols))]
    counts = Counter()
    occurrence_hashes = []
    signature = []
    for i, kmer in enumerate(kmer & HASH_MASK for kmer in kmers):
        occurrence_hashes.append(spark_hash(kmer + counts[kmer]) & HASH_MASK | i)
        counts[kmer] += 1
    for offset in (n * ((2**63 - 1) // method.entries) for n in range(method.entries)):
        sorted_positions = np.argsort(
            (np.array(occurrence_hashes) - offset) & 2**63 - 1
        )
        min_positions = sorted(np.resize(sorted_positions, method.tuple_size))
        signature.append(spark_hash(offset, *(kmers[i] for i in min_positions)) >> 32)
    return signature


def compute_similarities(spark, pairs) -> list[float]:
    method = OrderMinHash(entries=256)
    similarity = signature_similarity(
        method.signature(col("one")), method.signature(col("other"))
    )
    df = frame(spark, "one string, other string", pairs)
    return [row.near for row in df.select(similarity.alias("near")).collect()]


@pytest.mark.parametrize(
    "method", [OrderMinHash(), OrderMinHash(k=3, tuple_size=4, entries=5)]
)
def test_signatures_match_brute_force_on_edge_cases(spark, method):
    rows = make_edge_case_rows()
    actual = fingerprint(documents(spark, rows), method)
    assert_rows(
        actual,
        [(doc_id, brute_force_fingerprint(text, method)) for doc_id, text in rows],
    )
    assert not re.search("Python|Pandas|InArrow", physical_plan(actual))


def test_similarity_decreases_with_edit_rate(spark):
    words = generate_text(1, 2000).split()
    rng = random.Random(1)
    edited = [
        " ".join("edit" if rng.random() < rate else word for word in words)
        for rate in (0, 0.02, 0.1, 0.3, 1)
    ]
    similarities = compute_similarities(spark, [(edited[0], text) for text in edited])
    assert (
        similarities[0] == 1
        and similarities[-1] == 0
        and all(np.diff(similarities) < 0)
    )


def test_similarity_is_sensitive_to_order_and_repetition(spark):
    parts = [generate_text(n, 100) + " " for n in range(20)]
    reversed_similarity, repeated_similarity = compute_similarities(
        spark, [("".join(parts), "".join(parts[::-1])), (parts[0] * 2, parts[0] * 10)]
    )
    assert reversed_similarity < 0.15 and repeated_similarity < 0.15


def test_signature_hex_encoding_and_empty_input(spark):
    hex_signature = signature_to_hex(lit([10, 2**32 - 1]))
    assert spark.range(1).select(hex_signature).first()[0] == "0000000affffffff"
    assert fingerprint(documents(spark, [])).count() == 0
