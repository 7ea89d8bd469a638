"""XOR-folded parity sketches for cheaply pruning dissimilar sets, with no false negatives.

Each token in a set flips one bit. Shared tokens flip the same bits in both sketches, so the Hamming
distance between two sketches is a lower bound on the size of the sets' symmetric difference.
"""

import numpy as np
from pyspark.sql import DataFrame

from fareloom.functions.columns import exprs, comma_separated

_SKETCH_WORDS = 32
_SKETCH_BITS = 64 * _SKETCH_WORDS


def fold_hashes(
    hashes: np.ndarray, set_indices: np.ndarray | int = 0, num_sets: int = 1
) -> np.ndarray:
    """Fold token ``hashes`` into one row of 64-bit words per set, grouped by ``set_indices``."""
    positions = (
        set_indices * _SKETCH_BITS + (hashes >> 32).view(np.int64) % _SKETCH_BITS
    )
    flip_counts = np.bincount(positions, minlength=num_sets * _SKETCH_BITS).astype(
        np.uint8
    )
    return np.packbits(flip_counts & 1).view(np.int64).reshape(num_sets, _SKETCH_WORDS)


def as_sketch(array_sql: str) -> str:
    """Build SQL for a sketch from an array of the set size followed by its ``fold_hashes`` words."""
    words_sql = comma_separated(
        f"{array_sql}[{i + 1}] AS w{i}" for i in range(_SKETCH_WORDS)
    )
    return f"struct({array_sql}[0] AS size, {words_sql})"


def build_sketches(tokens: DataFrame) -> DataFrame:
    """Build a ``sketch`` for each ``node``, given one row per distinct ``hash`` in its set."""
    by_word = tokens.groupBy(
        *exprs("node", f"pmod(shiftright(hash, 6), {_SKETCH_WORDS}) AS word")
    )
    parity_words = by_word.agg(
        *exprs("bit_xor(shiftleft(1L, INT(hash & 63))) AS bits", "count(*) AS cnt")
    )
    words_sql = comma_separated(
        f"bit_xor(IF(word = {i}, bits, 0L)) AS w{i}" for i in range(_SKETCH_WORDS)
    )
    return parity_words.groupBy("node").agg(
        *exprs(f"struct(sum(cnt) AS size, {words_sql}) AS sketch")
    )


def may_reach_threshold(left: str, right: str, percent: int) -> str:
    """Build a SQL filter rejecting two sketches only if Jaccard similarity is below ``percent``."""
    hamming_sql = " + ".join(
        f"bit_count({left}.w{i} ^ {right}.w{i})" for i in range(_SKETCH_WORDS)
    )
    max_distance_sql = (
        f"{100 - percent} * ({left}.size + {right}.size) DIV {100 + percent}"
    )
    return f"abs({left}.size - {right}.size) <= {max_distance_sql} AND {hamming_sql} <= {max_distance_sql}"
