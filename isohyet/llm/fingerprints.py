"""Order MinHash (Marçais et al., 2019): fingerprints that follow edit distance, in SQL functions.

A text is read as symbols: words with the white space after them, and long words in parts. Equal
k-mers of symbols are told apart by their occurrence number. Each entry of a signature selects the
numbered k-mers that are minimal under its own permutation, puts them back in text order, and hashes
that tuple. Two texts agree on an entry if they share those k-mers and have them in the same order.

The permutations are rotations of one ring of hash values. Each is uniform by itself, and one sort
serves them all: the minimal k-mers of a rotation are those that follow its point on the ring.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    get,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from isohyet.llm import frames
from isohyet.llm.expressions import count_below, binary_search_strides, let

# Together the symbols spell the whole text. An empty text is one empty symbol.
SYMBOL_PATTERN = r"\S{1,12}\s*|\s+|\A\z"

# An entry of a sorted array has a 32-bit hash above a 31-bit position.
_POSITION_BITS = 31
_POSITION_MASK = 2**_POSITION_BITS - 1
_HASH_MASK = 2**63 - 1 - _POSITION_MASK


def _pack_entry(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(_HASH_MASK).bitwiseOR(position)


@dataclass(frozen=True)
class OrderMinHash:
    """Signatures of ``entries`` hashes, each of a tuple of ``tuple_size`` k-mers."""

    k: int = 2
    tuple_size: int = 2
    entries: int = 64

    def signature(self, text: Column) -> Column:
        """An array of unsigned 32-bit hashes. A null text has the signature of an empty one."""
        symbols = regexp_extract_all(coalesce(text, lit("")), lit(SYMBOL_PATTERN), 0)

        def sign(kmers: Column, strides: Column) -> Column:
            return let(
                _build_hash_ring(kmers, strides),
                lambda ring: self._select(kmers, ring, strides),
            )

        return let(
            let(symbols, self._kmers),
            lambda kmers: let(
                binary_search_strides(size(kmers)), lambda strides: sign(kmers, strides)
            ),
        )

    def _kmers(self, symbols: Column) -> Column:
        """The hash of the k-mer at each symbol. Those at the end of the text are shorter."""

        def kmer(first: Column, at: Column) -> Column:
            return xxhash64(first, *(get(symbols, at + n) for n in range(1, self.k)))

        return transform(symbols, kmer)

    def _select(self, kmers: Column, ring: Column, strides: Column) -> Column:
        def in_text_order(first: Column) -> Column:
            minimal = (ring[(first + n) % size(ring)] for n in range(self.tuple_size))
            positions = array(*(entry.bitwiseAND(_POSITION_MASK) for entry in minimal))
            return transform(sort_array(positions), lambda position: kmers[position])

        def hash_tuple(point: Column) -> Column:
            selected = let(count_below(ring, point, strides), in_text_order)
            return shiftrightunsigned(xxhash64(point, selected), 32)

        spacing = (2**63 - 1) // self.entries
        points = array(*(lit(n * spacing).cast("long") for n in range(self.entries)))
        return transform(points, hash_tuple)


def _build_hash_ring(kmers: Column, strides: Column) -> Column:
    """Entries of the hash of each k-mer with its occurrence number, and its position, sorted."""

    def numbered(by_kmer: Column) -> Column:
        def number(entry: Column, at: Column) -> Column:
            kmer = entry.bitwiseAND(_HASH_MASK)
            repeats = get(by_kmer, at - 1) >= kmer
            occurrence = when(
                repeats, at - count_below(by_kmer, kmer, strides)
            ).otherwise(0)
            return _pack_entry(
                xxhash64(kmer + occurrence), entry.bitwiseAND(_POSITION_MASK)
            )

        return transform(by_kmer, number)

    return sort_array(let(sort_array(transform(kmers, _pack_entry)), numbered))


def signature_similarity(left: Column, right: Column) -> Column:
    """The share of entries on which two signatures agree."""
    agreeing = array_remove(
        zip_with(left, right, lambda one, other: one == other), False
    )
    return size(agreeing) / size(left)


def signature_to_hex(signature: Column) -> Column:
    """A signature as eight hexadecimal digits per entry."""
    return lower(array_join(transform(signature, lambda n: lpad(F.hex(n), 8, "0")), ""))


def fingerprint(docs: DataFrame, method: OrderMinHash = OrderMinHash()) -> DataFrame:
    """``doc_id`` and the ``signature`` of its whole text, without a shuffle.

    Equal texts have equal signatures, and null counts as empty. A text with fewer k-mers than a
    tuple repeats them. Rows with a null or repeated id each get their signature, further columns
    are ignored, and no rows give no rows.
    """
    return docs.select(
        frames.doc_id(), method.signature(frames.text_or_empty()).alias("signature")
    )
