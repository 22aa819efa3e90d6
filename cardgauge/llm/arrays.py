"""NumPy and Arrow helpers for code that runs on executors."""

import sys
import unicodedata
from collections.abc import Iterable
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash

# Character classes; UPPER through MARK are word characters.
UPPER, LETTER, MARK, DIGIT, PUNCTUATION, SYMBOL, SPACE, OTHER = range(8)

# The odd number nearest to 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to character class. It is slow to build, so tasks receive it prebuilt."""
    by_category = {
        "L": LETTER,
        "M": MARK,
        "N": DIGIT,
        "P": PUNCTUATION,
        "S": SYMBOL,
        "Z": SPACE,
        "C": OTHER,
    }
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classes = np.array(
        [
            UPPER if category == "Lu" else by_category[category[0]]
            for category in categories
        ],
        np.uint8,
    )
    classes[ord("\t") : ord("\r") + 1] = SPACE
    return classes


def decode_utf8(data: bytes) -> str:
    """Decode ``data`` as UTF-8, replacing invalid sequences with U+FFFD."""
    return data.decode(errors="replace")


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers, using the SplitMix64 finaliser constants."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash64(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each byte string."""
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(values)
    )


def to_arrow_array(values: Iterable, data_type: pa.DataType) -> pa.Array:
    """Convert ``values`` to an Arrow array in small batches to limit the number of Python objects in memory."""
    chunks = [pa.array(batch, data_type) for batch in batched(values, 256)]
    return pa.chunked_array(chunks, data_type).combine_chunks()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment ``sizes`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``values``."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start, ..., start + size - 1`` into one array."""
    ends = np.cumsum(sizes)
    return np.repeat(starts + sizes - ends, sizes) + np.arange(
        ends[-1] if len(ends) else 0
    )
