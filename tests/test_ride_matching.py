from datetime import date

from fareloom.sources.tables import EVENTS, ORDERS
from fareloom.warehouse.facts import index_shifts, matched_rides
from fareloom.warehouse.tables import FACT_WAYBILLS
from tests.support import at, bag, make_partial_df
from tests.test_scale import filter_stages_with_column, collect_shuffle_stages


def test_rides_match_same_drivers_without_shuffling_waybill_columns(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    waybill_rows = [
        ("late", 1, "07:00", 6),
        ("early", 9, "08:00", 5),
        ("other", 2, "09:00", 4),
    ]
    waybills_df = make_partial_df(
        spark,
        FACT_WAYBILLS,
        "waybill_num driver_pers_num work_start_dt load_date work_end_dt car_plate_num",
        [
            (*ids, at(start), date(2024, 3, day), at("18:00"), "A1")
            for *ids, start, day in waybill_rows
        ],
    )
    days = (3, 4, 5, 6)
    orders_df = make_partial_df(
        spark, ORDERS, "ride_id dt", [(n, at(f"03-0{n} 09:00")) for n in days]
    )
    event_rows = [
        (n, event, "A1", at("10:00")) for n in days for event in ("READY", "END")
    ]
    events_df = make_partial_df(
        spark, EVENTS, "ride event car_plate_num dt", event_rows
    )

    without_shifts_df = matched_rides(
        orders_df, events_df, index_shifts(waybills_df), with_shifts=False
    )
    with_shifts_df = matched_rides(orders_df, events_df, index_shifts(waybills_df))
    assert bag(without_shifts_df) == bag(
        with_shifts_df.select(without_shifts_df.columns)
    )
    driver_by_ride = {
        row.ride_id: row.driver_pers_num for row in without_shifts_df.collect()
    }
    assert driver_by_ride == {3: None, 4: 2, 5: 9, 6: 1}
    (stage,) = filter_stages_with_column(
        collect_shuffle_stages(without_shifts_df), "covering"
    )
    assert "waybill_num" not in stage.schema().catalogString()
