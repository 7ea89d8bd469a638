"""Match claims to offered amounts without a cross join."""

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame

from fareloom.functions.columns import exprs
from fareloom.operators.asof import asof_join
from fareloom.operators.joins import skew_join, bloom_prefilter
from fareloom.operators.running import (
    before,
    running_min,
    add_running_aggregates,
    total,
)
from fareloom.scratch import checkpointed

_MAX_COLLECTED_OFFERS = 256
_MAX_COLLECTED_ACCOUNTS = 8
_AMOUNT_COUNT_THRESHOLD = 64
_BLOCKS_PER_SPLIT = 8
_MAX_ROWS_PER_BLOCK = 200_000

# Descending by amount. Claims sort before offers of the same amount so that they can match them.
_SWEEP_ORDER = ("-amount", "is_offer", "id")


def match_largest_amount(
    claims: DataFrame,
    links: DataFrame,
    offers: DataFrame,
    owner: str,
    account: str,
    ceiling: str,
    amount: str,
) -> DataFrame:
    """Match each claim to the largest ``amount`` <= its ``ceiling`` across its owner's accounts.

    ``claims`` are distinct rows with an ``owner``, and ``links`` are distinct owner and ``account``
    pairs. ``offers`` have an account and an amount, and are read twice. Most owners have few
    accounts and offers, so their claims are joined to a small array of amounts. The remaining
    claims fall back to a sort-based as-of join. Both paths are exact.
    """
    links = checkpointed(links)
    by_account = _collect_bounded_lists(offers, account, amount, _MAX_COLLECTED_OFFERS)
    linked = skew_join(links, by_account, [account], "inner")
    by_owner = _collect_bounded_lists(
        linked, owner, "struct(_list AS amounts)", _MAX_COLLECTED_ACCOUNTS, account
    )
    candidates = by_owner.selectExpr(
        owner, "flatten(_list.amounts) AS _list", "true AS _has_offers"
    )
    initial_matches = checkpointed(
        skew_join(
            claims.selectExpr("*", f"{ceiling} AS _ceiling"), candidates, [owner]
        ).selectExpr(
            *claims.columns,
            f"array_max(filter(_list, _offer -> _offer <= _ceiling)) AS {amount}",
            "_has_offers IS TRUE AND _list IS NULL AS _unlisted",
        )
    )

    fallback_claims = checkpointed(
        initial_matches.filter("_unlisted").select(claims.columns)
    )
    fallback_links = checkpointed(bloom_prefilter(links, fallback_claims, owner))
    fallback_offers = bloom_prefilter(offers, fallback_links, account)
    fallback_matches = _match_largest_asof(
        fallback_claims,
        fallback_links,
        fallback_offers,
        owner,
        account,
        ceiling,
        amount,
    )
    return (
        initial_matches.filter("NOT _unlisted")
        .drop("_unlisted")
        .union(fallback_matches)
    )


def _collect_bounded_lists(
    rows: DataFrame, key: str, value: str, max_size: int, order: str | None = None
) -> DataFrame:
    """Collect values per ``key`` into ``_list``, which is null for keys over ``max_size`` rows.

    Each task shuffles at most ``max_size + 1`` rows per key, which is enough to detect overflow.
    """
    row_number = f"row_number() OVER (PARTITION BY {key} ORDER BY {order or value})"
    return (
        rows.selectExpr(key, f"{value} AS _value", f"{row_number} AS _place")
        .filter(f"_place <= {max_size + 1}")
        .groupBy(key)
        .agg(*exprs(f"IF(count(*) <= {max_size}, collect_list(_value), NULL) AS _list"))
    )


def _match_largest_asof(
    claims: DataFrame,
    links: DataFrame,
    offers: DataFrame,
    owner: str,
    account: str,
    ceiling: str,
    amount: str,
) -> DataFrame:
    """Run the ``match_largest_amount`` fallback, which handles any number of accounts and offers.

    Uses an as-of join on the amount; ``claims`` must be checkpointed. The smaller side of each link
    is replicated: an account's amounts go to the owner, unless they outnumber both the owner's
    claims and ``_AMOUNT_COUNT_THRESHOLD``, in which case the claims go to the account. This avoids
    row explosion for widely shared accounts and for owners with many accounts.
    """
    amounts = checkpointed(offers.select(account, amount).distinct())
    amount_counts = amounts.groupBy(account).agg(*exprs("count(*) AS _amount_cnt"))
    claim_counts = claims.groupBy(owner).agg(*exprs("count(*) AS _claim_cnt"))
    link_stats = skew_join(
        skew_join(links, amount_counts, [account], "inner"),
        claim_counts,
        [owner],
        "inner",
    )
    routes = checkpointed(
        link_stats.selectExpr(
            owner,
            account,
            f"_amount_cnt > greatest(_claim_cnt, {_AMOUNT_COUNT_THRESHOLD}) AS _at_account",
        )
    )

    join_key = f"IF(_at_account, {account}, {owner}) AS _venue"
    account_join_keys = routes.selectExpr(account, "_at_account", join_key).distinct()
    keyed_amounts = skew_join(amounts, account_join_keys, [account], "inner").drop(
        account
    )
    claims_by_owner = claims.selectExpr(
        "*", "false AS _at_account", f"{owner} AS _venue"
    )
    claims_by_account = skew_join(
        claims, routes.filter("_at_account"), [owner], "inner"
    ).selectExpr(*claims.columns, "_at_account", join_key)
    matches = asof_join(
        claims_by_owner.union(claims_by_account),
        keyed_amounts,
        ["_at_account", "_venue"],
        at=ceiling,
        since=amount,
        slicer=None,
    )
    return matches.groupBy(claims.columns).agg(*exprs(f"max({amount}) AS {amount}"))


def match_greedily(
    claims: DataFrame, offers: DataFrame, max_rows_per_block: int = _MAX_ROWS_PER_BLOCK
) -> DataFrame:
    """Greedily match each claim to the largest remaining offer in its pool, up to its amount.

    Both inputs have a ``pool``, an ``amount`` and a unique integer ``id``; claims also have an
    integer or timestamp ``turn``. Claims are processed by turn, then id, and ties between offers
    are broken by lowest id. Returns ``claim_id``, ``offer_id`` pairs.

    Matching is sequential, but the *set* of offers matched by a group of claims is independent of
    their order. Large pools are therefore split into blocks of consecutive claims, each with
    exactly the offers it will match, until every block fits in one task. The result is exact.
    """
    if max_rows_per_block < 2:
        raise ValueError("a block must have room for a claim and its offer")
    rows = checkpointed(
        claims.selectExpr("pool", "amount", "id", "turn", "false AS is_offer")
        .union(offers.selectExpr("pool", "amount", "id", "NULL", "true"))
        .selectExpr("*", "0L AS block")
    )
    while True:
        large_blocks = (
            rows.groupBy("pool", "block")
            .count()
            .filter(f"count > {max_rows_per_block}")
        )
        if large_blocks.isEmpty():
            return _match_within_blocks(rows)
        small_block_rows = skew_join(rows, large_blocks, ["pool", "block"], "left_anti")
        split_rows = _split_blocks(
            skew_join(rows, large_blocks, ["pool", "block"], "left_semi")
        )
        rows = checkpointed(small_block_rows.unionByName(split_rows))


def _split_blocks(rows: DataFrame) -> DataFrame:
    """Split each block's claims into equal sub-blocks by turn, each with the offers it matches.

    In descending amount order, a prefix of sub-blocks leaves an offer unmatched exactly when it has
    no pending claims, i.e. when its running balance of claims minus offers hits a new negative
    minimum. An offer goes to the first sub-block whose prefix matches it, or is dropped if none do.
    """
    block_keys = ["pool", "block"]
    sub_blocks = range(_BLOCKS_PER_SPLIT)
    claims = rows.filter("NOT is_offer")
    claim_counts = claims.groupBy(block_keys).agg(*exprs("count(*) AS claim_cnt"))
    ranked_claims = skew_join(
        add_running_aggregates(claims, block_keys, ["turn", "id"], place=total("1")),
        claim_counts,
        block_keys,
    )
    sweep = checkpointed(
        ranked_claims.selectExpr(
            *rows.columns, f"(place - 1) * {_BLOCKS_PER_SPLIT} DIV claim_cnt AS part"
        ).union(rows.filter("is_offer").selectExpr("*", "NULL"))
    )
    balances = {
        f"waiting{n}": total(f"IF(is_offer, -1, IF(part <= {n}, 1, 0))")
        for n in sub_blocks
    }
    sweep = checkpointed(
        add_running_aggregates(sweep, block_keys, _SWEEP_ORDER, **balances)
    )
    min_balances = {f"low{n}": before(running_min(f"waiting{n}")) for n in sub_blocks}
    sweep = add_running_aggregates(sweep, block_keys, _SWEEP_ORDER, **min_balances)
    when_clauses = " ".join(
        f"WHEN waiting{n} >= least(low{n}, 0) THEN {n}" for n in sub_blocks
    )
    return sweep.selectExpr(
        *(name for name in rows.columns if name != "block"),
        f"block * {_BLOCKS_PER_SPLIT} + coalesce(part, CASE {when_clauses} END) AS block",
    ).filter("block IS NOT NULL")


def _match_within_blocks(rows: DataFrame) -> DataFrame:
    """Match each offer, by descending amount, to the pending claim with the earliest turn."""

    def match_partition(batches):
        current_block, pending_claims = None, []
        for batch in batches:
            claim_ids, offer_ids = [], []
            turns = batch["turn"].cast(pa.int64()).to_pylist()
            other_columns = (
                batch.select(["pool", "block", "is_offer", "id"]).to_pydict().values()
            )
            for turn, pool, block, is_offer, row_id in zip(turns, *other_columns):
                if (pool, block) != current_block:
                    current_block, pending_claims = (pool, block), []
                if not is_offer:
                    heapq.heappush(pending_claims, (turn, row_id))
                elif pending_claims:
                    claim_ids.append(heapq.heappop(pending_claims)[1])
                    offer_ids.append(row_id)
            id_arrays = [
                pa.array(claim_ids, pa.int64()),
                pa.array(offer_ids, pa.int64()),
            ]
            yield pa.record_batch(id_arrays, ["claim_id", "offer_id"])

    return (
        rows.repartition("pool", "block")
        .sortWithinPartitions(*exprs("pool", "block", *_SWEEP_ORDER))
        .drop("amount")
        .mapInArrow(match_partition, "claim_id BIGINT, offer_id BIGINT")
    )
