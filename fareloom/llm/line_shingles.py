"""MinHash LSH, parity sketches and exact Jaccard similarity over line shingles, in Spark SQL."""

from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame

from fareloom.functions.columns import exprs, comma_separated
from fareloom.llm import parity
from fareloom.operators.layout import with_pushdown_barrier

# Lines are shingled in UTF-32, which allows constant-time character indexing.
_CHAR_BYTES = 4
# Larger blocks need fewer aggregate updates, but generate methods that the JVM doesn't optimise.
_BLOCK_SHINGLES = 32
_PERMUTATIONS_PER_SEED = 48
_MIN_SHIFT = 8
_SHIFT_STRIDE = 13
_MASK_STRIDE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class LineSimilarity:
    """Shingling, threshold and LSH settings for near-duplicate line detection.

    Lines are near-duplicates if the Jaccard similarity of their character shingle sets is at least
    ``percent``. A line shorter than a shingle is treated as a single shingle. With the default
    banding, recall is about 99.8% at the threshold and nearly 100% at a similarity of 0.9 or above.
    """

    shingle_chars: int = 8
    percent: int = 80
    bands: int = 12
    rows_per_band: int = 4

    def __post_init__(self) -> None:
        if min(self.shingle_chars, self.bands, self.rows_per_band) < 1:
            raise ValueError("shingles, bands and their rows must number at least one")
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")


def assign_lsh_buckets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Replace ``line`` with a ``buckets`` array holding one LSH bucket per MinHash band.

    The other columns must uniquely identify the row. No shuffle is needed if the input is already
    partitioned by a subset of them. MinHash needs neither sorted nor distinct hashes, so shingle
    sets are never materialised.
    """
    keys = [name for name in lines.columns if name != "line"]
    signature_rows = range(similarity.bands * similarity.rows_per_band)
    blocks = _hash_shingle_blocks(
        lines, similarity, seed_cnt=len(signature_rows[::_PERMUTATIONS_PER_SEED])
    )
    min_hashes = exprs(
        *(f"min({_block_min_hash(row)}) AS least_{row}" for row in signature_rows)
    )
    bands = batched(
        (f"least_{row}" for row in signature_rows), similarity.rows_per_band
    )
    buckets_sql = comma_separated(
        f"xxhash64({band}, {comma_separated(cols)})" for band, cols in enumerate(bands)
    )
    return (
        blocks.groupBy(*keys)
        .agg(*min_hashes)
        .selectExpr(*keys, f"array({buckets_sql}) AS buckets")
    )


def _hash_shingle_blocks(
    lines: DataFrame, similarity: LineSimilarity, seed_cnt: int
) -> DataFrame:
    """Return one row per block of a line's shingles, with a hash column per shingle and seed.

    Spark generates code for column expressions but interprets array lambdas. The last block is
    padded with the line's last shingle, which doesn't affect the minimum hashes.
    """
    shingle_bytes = similarity.shingle_chars * _CHAR_BYTES
    start_exprs = (
        f"least(start + {i * _CHAR_BYTES}, last_start)" for i in range(_BLOCK_SHINGLES)
    )
    hash_exprs = (
        f"xxhash64({f'{seed}, ' if seed else ''}substring(chars, {start}, {shingle_bytes})) AS h{seed}_{i}"
        for i, start in enumerate(start_exprs)
        for seed in range(seed_cnt)
    )
    block_starts_sql = f"sequence(1, last_start, {_BLOCK_SHINGLES * _CHAR_BYTES})"
    return (
        lines.selectExpr("*", "encode(line, 'UTF-32') AS chars")
        .selectExpr(
            "*", f"greatest(length(chars) - {shingle_bytes - 1}, 1) AS last_start"
        )
        .selectExpr("*", f"explode({block_starts_sql}) AS start")
        .selectExpr(*lines.columns, *hash_exprs)
    )


def _block_min_hash(signature_row: int) -> str:
    """Build SQL for a block's minimum hash under the permutation for ``signature_row``.

    Each permutation XORs a different bit range of the hash into its high bits. The stride separates
    those ranges within a band, and the mask prevents overlapping ranges in different bands from
    favouring the same shingle.
    """
    seed, permutation = divmod(signature_row, _PERMUTATIONS_PER_SEED)
    shift = _MIN_SHIFT + permutation * _SHIFT_STRIDE % _PERMUTATIONS_PER_SEED
    mask = (signature_row + 1) * _MASK_STRIDE % 2**64 - 2**63
    hash_cols = (f"h{seed}_{i}" for i in range(_BLOCK_SHINGLES))
    return f"least({comma_separated(f'{name} ^ shiftleft({name}, {shift}) ^ {mask}L' for name in hash_cols)})"


def build_line_sketches(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each ``node`` with the parity ``sketch`` of its ``line``."""
    hashes_sql = f"explode(array_distinct({_shingles('line', similarity)})) AS hash"
    return parity.build_sketches(lines.selectExpr("node", hashes_sql))


def filter_similar_pairs(pairs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Keep rows whose ``one_line`` and ``other_line`` meet the exact Jaccard threshold."""
    shingled = pairs.selectExpr(
        "*",
        f"{_shingles('one_line', similarity)} AS ours",
        f"{_shingles('other_line', similarity)} AS theirs",
    )
    with_union_size = with_pushdown_barrier(
        shingled, either="size(array_union(ours, theirs))"
    )
    meets_threshold = f"100L * (size({{}}) + size({{}}) - either) >= {similarity.percent}L * either".format
    # Sizes that include duplicate shingles give an upper bound. Skip the exact check if it fails.
    exact_check_sql = meets_threshold("array_distinct(ours)", "array_distinct(theirs)")
    return with_union_size.filter(
        f"IF({meets_threshold('ours', 'theirs')}, {exact_check_sql}, false)"
    ).select(pairs.columns)


def _shingles(line_col: str, similarity: LineSimilarity) -> str:
    """Build SQL for the 64-bit hashes of a line's shingles, including duplicates.

    The outer lambda avoids re-encoding the line for each shingle.
    """
    shingle_bytes = similarity.shingle_chars * _CHAR_BYTES
    starts_sql = (
        f"sequence(1, greatest(length(chars) - {shingle_bytes - 1}, 1), {_CHAR_BYTES})"
    )
    hashes_sql = f"transform({starts_sql}, start -> xxhash64(substring(chars, start, {shingle_bytes})))"
    return f"transform(array(encode({line_col}, 'UTF-32')), chars -> {hashes_sql})[0]"
