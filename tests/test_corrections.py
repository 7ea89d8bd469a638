from datetime import date

from fareloom.days import Days
from fareloom.warehouse import corrections, facts
from fareloom.warehouse.stages import Load
from fareloom.warehouse.tables import FACT_RIDES, LICENSED_WAYBILLS, REJECTED_RIDES
from tests.support import at, bag, make_partial_df

MISSED, LATER = date(2024, 3, 4), date(2024, 3, 5)


def test_backfilled_waybill_rematches_only_rides_within_its_shift(
    spark, warehouse, monkeypatch
):
    original_match_shifts = facts.match_shifts
    rematched_ids = []

    def match_shifts_spy(rides, shifts):
        rematched_ids.extend(row.ride_id for row in rides.collect())
        return original_match_shifts(rides, shifts)

    monkeypatch.setattr(facts, "match_shifts", match_shifts_spy)
    waybills = make_partial_df(
        spark,
        LICENSED_WAYBILLS,
        "driver_pers_num car_plate_num work_start_dt work_end_dt load_date",
        [(7, "A1", at("22:00"), at("03-05 06:00"), MISSED)],
    )
    arrivals = enumerate([at("03-05 06:00"), at("03-05 06:00:01"), None], start=1)
    rides = make_partial_df(
        spark,
        REJECTED_RIDES,
        "ride_id ride_arrival_dt car_plate_num load_date",
        [(*arrival, "A1", LATER) for arrival in arrivals],
    )
    with warehouse.run() as run:
        run.replace(LICENSED_WAYBILLS, waybills)
        run.replace(REJECTED_RIDES, rides)
        corrections.later_facts(Load(run, None, Days.only(MISSED), Days.of([LATER])))
    assert rematched_ids == [1]
    assert bag(warehouse.read(FACT_RIDES).select("ride_id", "driver_pers_num")) == bag(
        [(1, 7)]
    )
    assert bag(warehouse.read(REJECTED_RIDES).select("ride_id")) == bag([(2,), (3,)])
