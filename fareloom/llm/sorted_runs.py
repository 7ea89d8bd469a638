"""Front-coded runs of sorted byte strings, merged with a longest common prefix (LCP) loser tree.

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

# An entry in a sorted run: (LCP length with the previous string, string, position).
Entry = tuple[int, bytes, tuple[int, int]]

_EXHAUSTED = (-1, b"", (0, 0))


def sort_strings(
    strings: Sequence[bytes], positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``strings``, with ties broken by position, and the LCP array.

    Strings must not end in a zero byte, since they are zero-padded to a fixed width.
    """
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    order = np.lexsort(positions.T[::-1])
    padded = np.array([strings[i] for i in order.tolist()], f"S{lengths.max() + 1}")
    content_order = np.argsort(padded, kind="stable")
    order, padded = order[content_order], padded[content_order]

    matrix = padded.view(np.uint8).reshape(len(strings), -1)
    mismatches = matrix[1:] != matrix[:-1]
    mismatches[:, -1] = True
    return order, np.r_[0, np.minimum(mismatches.argmax(axis=1), lengths[order[:-1]])]


def encode(
    strings: Sequence[bytes], lcps: np.ndarray, positions: np.ndarray
) -> tuple[bytes, bytes]:
    """Front-code a run into compressed metadata and tails (the bytes after each common prefix)."""
    lcps = np.r_[0, lcps[1:]]
    tails = [string[lcp:] for string, lcp in zip(strings, lcps.tolist(), strict=True)]
    metadata = np.vstack(
        [lcps, np.fromiter(map(len, tails), np.int64, len(tails)), positions.T]
    )
    # Most high-order bytes are zero, so grouping them into byte planes improves compression.
    planes = metadata.ravel().view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1), zstandard.compress(
        b"".join(tails), 1
    )


def decode(metadata: bytes, tails: bytes) -> Iterator[Entry]:
    planes = np.frombuffer(zstandard.decompress(metadata), np.uint8).reshape(8, -1)
    lcps, lengths, *positions = map(
        memoryview, planes.T.ravel().view(np.int64).reshape(4, -1)
    )
    tails = zstandard.decompress(tails)
    string = b""
    end = 0
    for lcp, length, position in zip(lcps, lengths, zip(*positions)):
        string = string[:lcp] + tails[end : (end := end + length)]
        yield lcp, string, position


def merge(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """K-way merge sorted ``runs``, skipping comparisons of known common prefixes.

    Each loser in the tree stores its LCP with the string that beat it. On the path from the last
    winner's run to the root, all LCPs are relative to that winner, so the string with the longer
    LCP sorts first. Bytes are compared only on a tie, starting after the common prefix.
    """
    if not runs:
        return
    k = len(runs)
    lcps, strings, positions = map(list, zip(*(next(run, _EXHAUSTED) for run in runs)))

    def wins_tiebreak(other: int, winner: int, lcp: int) -> bool:
        winner_bytes = strings[winner]
        other_bytes = strings[other]
        if winner_bytes[lcp:] == other_bytes[lcp:]:
            lcps[other] = len(winner_bytes)
            return False
        try:
            while winner_bytes[lcp] == other_bytes[lcp]:
                lcp += 1
            other_wins = other_bytes[lcp] < winner_bytes[lcp]
        except IndexError:
            other_wins = len(other_bytes) < len(winner_bytes)
        lcps[winner if other_wins else other] = lcp
        return other_wins

    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        winner, other = winners[2 * node : 2 * node + 2]
        lcp = lcps[winner]
        if (
            lcps[other] > lcp
            or lcps[other] == lcp >= 0
            and wins_tiebreak(other, winner, lcp)
        ):
            winner, other = other, winner
        winners[node], losers[node] = winner, other

    paths = [
        [leaf >> n for n in range(1, leaf.bit_length())] for leaf in range(k, 2 * k)
    ]
    winner = winners[1]
    lcp = lcps[winner]
    while lcp >= 0:
        yield lcp, strings[winner], positions[winner]
        lcp, strings[winner], positions[winner] = next(runs[winner], _EXHAUSTED)
        lcps[winner] = lcp
        for node in paths[winner]:
            other = losers[node]
            other_lcp = lcps[other]
            if (
                other_lcp > lcp
                or other_lcp == lcp >= 0
                and wins_tiebreak(other, winner, lcp)
            ):
                losers[node], winner, lcp = winner, other, other_lcp
