"""Order MinHash fingerprints (Marçais et al. 2019), a locality-sensitive hash for edit distance.

Each k-mer of code points is tagged with its occurrence index, so repeats count. Every fingerprint
slot has its own hash function, selects the few tagged k-mers with the smallest hashes, and hashes
them together in text order. Unlike plain MinHash, this is sensitive to reordered passages.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardgauge.config import require
from cardgauge.llm.arrays import GOLDEN_RATIO_64, code_points, decode_utf8, mix64
from cardgauge.llm.frames import apply_text_udf

SLOT_BYTES = 4

_LOW_32_MASK = np.uint64(0xFFFFFFFF)

# Number of hash values per batch, sized to fit in the CPU cache.
_VALUES_PER_BATCH = 1 << 17


def order_minhash(
    text: Column | str = "text", k: int = 6, picks: int = 2, slots: int = 64
) -> Column:
    """Compute a binary fingerprint of the full ``text``, with ``picks`` k-mers in each of its ``slots``.

    Equal texts have equal fingerprints. A text shorter than ``k`` is one k-mer, and null is treated as empty.
    """
    require(min(k, picks, slots) >= 1, "k, picks and slots must be at least 1")
    multipliers = (
        mix64(np.arange(1, slots + 1, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
            np.uint32
        )
        | 1
    )
    return apply_text_udf(
        partial(_compute_fingerprint, k, picks, multipliers), "binary", text
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of slots that match between two fingerprints (0 to 1), or null if either is null."""
    mean_length = (F.length(left) + F.length(right)) / 2
    slot_starts = F.sequence(F.lit(1), F.length(left), F.lit(SLOT_BYTES))
    matches = F.filter(
        slot_starts,
        lambda i: F.substring(left, i, SLOT_BYTES) == F.substring(right, i, SLOT_BYTES),
    )
    return F.size(matches) * SLOT_BYTES / mean_length


def _compute_fingerprint(
    k: int, picks: int, multipliers: np.ndarray, text: bytes
) -> bytes:
    kmers = _hash_kmers(code_points(decode_utf8(text)), k)
    indices = np.arange(len(kmers), dtype=np.uint64)
    # Pack the position into the low 32 bits so a single sort orders by k-mer, then by position.
    sort_keys = np.sort(kmers & ~_LOW_32_MASK | indices)
    kmers, positions = sort_keys & ~_LOW_32_MASK, sort_keys & _LOW_32_MASK
    occurrences = indices - np.maximum.accumulate(
        indices * (kmers != np.roll(kmers, 1))
    )
    tagged_kmers = mix64(kmers | occurrences).astype(np.uint32)

    batch_size = max(1, _VALUES_PER_BATCH // len(kmers))
    batches = np.split(multipliers, range(batch_size, len(multipliers), batch_size))
    selected = np.concatenate(
        [
            _bottom_k_indices(batch[:, None] * tagged_kmers, min(picks, len(kmers)))
            for batch in batches
        ]
    )
    slots = np.zeros(len(multipliers), np.uint64)
    for kmer_indices in np.take_along_axis(
        selected, positions[selected].argsort(axis=1), axis=1
    ).T:
        slots = mix64(slots + kmers[kmer_indices])
    return slots.astype(">u4").tobytes()


def _hash_kmers(codepoints: np.ndarray, k: int) -> np.ndarray:
    """Hash each k-mer so that the high 32 bits depend on all of its code points."""
    k = min(k, len(codepoints))
    codepoints = codepoints.astype(np.uint64)
    hashes = np.full(len(codepoints) - k + 1, GOLDEN_RATIO_64)
    for offset in range(k):
        hashes ^= codepoints[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    return hashes


def _bottom_k_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of the ``count`` smallest values in each row. Modifies ``values`` in place."""
    indices = np.empty((len(values), count), np.intp)
    for rank in range(count):
        indices[:, rank] = values.argmin(axis=1)
        values[np.arange(len(values)), indices[:, rank]] = np.iinfo(values.dtype).max
    return indices
