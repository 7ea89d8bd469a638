import random
from decimal import Decimal

import pytest

from fareloom.operators import matching
from fareloom.operators.matching import match_largest_amount, match_greedily
from fareloom.plans.billing.queries import settle_leftover_rides
from tests.support import bag, make_df

CLAIMS_SCHEMA = "pool STRING, amount DECIMAL(12, 2), id BIGINT, turn INT"
OFFERS_SCHEMA = "pool STRING, amount DECIMAL(12, 2), id BIGINT"


def reference_greedy_match(claims, offers):
    """Map claim IDs to matched offers using a sequential greedy algorithm."""
    remaining = sorted(offers, key=lambda offer: (-offer[1], offer[2]))
    matches = {}
    for pool, amount, claim_id, _ in sorted(
        claims, key=lambda claim: (claim[3], claim[2])
    ):
        best_offer = next(
            (offer for offer in remaining if offer[0] == pool and offer[1] <= amount),
            None,
        )
        if best_offer:
            remaining.remove(best_offer)
            matches[claim_id] = best_offer
    return matches


def test_match_largest_amount_equals_brute_force(spark):
    rng = random.Random(1)
    # Cover both skew paths: a hot account, whose claims are shuffled by account,
    # and a hot owner, whose offers are joined onto its claims.
    offers = [("busy", Decimal(rng.randrange(-500, 9000)) / 100) for _ in range(150)]
    offers += [(f"c{rng.randrange(9)}", Decimal(rng.randrange(90))) for _ in range(30)]
    claims = {("desk", Decimal(rng.randrange(-900, 9900)) / 100) for _ in range(300)}
    claims |= {
        (f"o{rng.randrange(12)}", Decimal(rng.randrange(-9, 99))) for _ in range(90)
    }
    links = {(f"o{rng.randrange(10)}", f"c{rng.randrange(12)}") for _ in range(15)}
    links |= {("desk", "busy"), ("desk", "c1"), ("o1", "busy"), ("o2", "busy")}

    result = match_largest_amount(
        make_df(spark, "who STRING, most DECIMAL(12, 2)", claims),
        make_df(spark, "who STRING, card STRING", links),
        make_df(spark, "card STRING, paid DECIMAL(12, 2)", offers),
        owner="who",
        account="card",
        ceiling="most",
        amount="paid",
    )
    assert bag(result) == bag(
        (
            owner,
            limit,
            max(
                (p for c, p in offers if (owner, c) in links and p <= limit),
                default=None,
            ),
        )
        for owner, limit in claims
    )


def test_asof_join_is_used_only_for_owners_with_many_offers_or_accounts(
    spark, monkeypatch
):
    original_asof_join = matching.asof_join
    asof_owners = set()

    def spy_asof_join(df, *args, **kwargs):
        asof_owners.update(row.who for row in df.collect())
        return original_asof_join(df, *args, **kwargs)

    monkeypatch.setattr(matching, "asof_join", spy_asof_join)
    offers = [("full", 2 * n) for n in range(256)] + [
        ("busy", 3 * n) for n in range(257)
    ]
    offers += [(f"c{n}", 100 * n) for n in range(9)] + [("c1", None), (None, 1)]
    links = {("full", "full"), ("mixed", "busy"), ("mixed", "c1"), ("unpaid", "unused")}
    links |= {
        (owner, f"c{n}")
        for owner, count in (("eight", 8), ("nine", 9))
        for n in range(count)
    }
    owners = {owner for owner, _ in links} | {"unlinked", None}
    claims = [(owner, limit) for owner in owners for limit in (-1, 0, 101, 510, 9000)]
    result = match_largest_amount(
        make_df(spark, "who STRING, most INT", claims),
        make_df(spark, "who STRING, card STRING", links),
        make_df(spark, "card STRING, paid INT", offers),
        owner="who",
        account="card",
        ceiling="most",
        amount="paid",
    )
    valid_offers = [offer for offer in offers if None not in offer]
    assert bag(result) == bag(
        (
            owner,
            limit,
            max(
                (p for c, p in valid_offers if (owner, c) in links and p <= limit),
                default=None,
            ),
        )
        for owner, limit in claims
    )
    assert asof_owners == {"mixed", "nine"}


@pytest.mark.parametrize("most_rows_per_block", [1000, 25])
def test_greedy_matching_equals_reference_regardless_of_block_size(
    spark, configure, most_rows_per_block
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(2)
    pools = ["hot"] * 8 + ["cold"]
    claims = [
        (rng.choice(pools), Decimal(rng.randrange(40)), n, rng.randrange(50))
        for n in range(200)
    ]
    offers = [(rng.choice(pools), Decimal(rng.randrange(45)), n) for n in range(170)]
    claims += [("no offers", Decimal(5), 1000 + n, 0) for n in range(30)]
    offers += [("no claims", Decimal(5), 1000 + n) for n in range(30)]
    result = match_greedily(
        make_df(spark, CLAIMS_SCHEMA, claims),
        make_df(spark, OFFERS_SCHEMA, offers),
        most_rows_per_block,
    )
    assert bag(result) == bag(
        (claim_id, offer[2])
        for claim_id, offer in reference_greedy_match(claims, offers).items()
    )
