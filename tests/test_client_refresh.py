from datetime import date
from decimal import Decimal

from fareloom.days import Days
from fareloom.operators import joins
from fareloom.warehouse import clients, reports
from fareloom.warehouse.tables import (
    DIM_CLIENTS,
    FACT_PAYMENTS,
    FACT_RIDES,
    REP_CLIENTS,
)
from tests.support import at, bag, make_partial_df
from tests.test_scale import filter_stages_with_column, collect_shuffle_stages

EVE, DAY = date(2024, 3, 4), date(2024, 3, 5)


def test_refresh_filters_facts_without_shuffle(
    spark, warehouse, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    original_client_history = reports.client_history
    shuffle_stages = []

    def client_history_spy(rides, versions, payments):
        shuffle_stages.append(
            filter_stages_with_column(collect_shuffle_stages(rides), "price_amt")
        )
        shuffle_stages.append(
            filter_stages_with_column(
                collect_shuffle_stages(payments), "transaction_amt"
            )
        )
        return original_client_history(rides, versions, payments)

    monkeypatch.setattr(reports, "client_history", client_history_spy)
    # Shrink the filter so that many unaffected phone numbers pass as false positives.
    monkeypatch.setattr(joins, "_FILTER_WORDS", 1)
    table_rows = {
        (FACT_RIDES, "ride_id client_phone_num price_amt load_date"): [
            (n, f"p{n}", Decimal(9), DAY if n < 40 else EVE) for n in range(100)
        ],
        (DIM_CLIENTS, "phone_num card_num start_dt"): [
            (f"p{n}", f"c{n}", at("09:00")) for n in range(100)
        ],
        (FACT_PAYMENTS, "card_num transaction_amt load_date"): [
            (f"c{n}", Decimal(5), EVE) for n in range(100)
        ],
    }
    with warehouse.run() as run:
        for (table, columns), rows in table_rows.items():
            run.replace(table, make_partial_df(spark, table, columns, rows))
    clients.refresh_report(warehouse, Days.only(DAY))
    assert shuffle_stages == [[], []]
    report = warehouse.read(REP_CLIENTS).select("phone_num", "spent_amt")
    assert bag(report) == bag((f"p{n}", 5) for n in range(40))
