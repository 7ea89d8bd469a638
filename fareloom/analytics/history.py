"""Dimension history analytics: change detection, point-in-time queries and SCD Type 2 audits."""

from pyspark.sql import DataFrame

from fareloom.days import Days
from fareloom.functions.columns import exprs, comma_separated, nulls_last
from fareloom.functions.money import round_money, money_sum
from fareloom.functions.times import second_before
from fareloom.operators.asof import asof_join
from fareloom.operators.joins import skew_join
from fareloom.operators.layout import repeated
from fareloom.operators.running import (
    FRAME_THROUGH_CURRENT_ROW,
    lag_struct,
    add_running_aggregates,
    time_slices,
    total,
)
from fareloom.operators.versions import EVER_VALID
from fareloom.scratch import checkpointed
from fareloom.warehouse.clients import get_latest_versions

# Driver record fields, in tie-breaking order for edits made in the same second.
DRIVER_FIELDS = (
    "card_num",
    "last_name",
    "first_name",
    "middle_name",
    "birth_dt",
    "driver_valid_to",
)


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows ``removed`` and ``added`` between two snapshots, preserving duplicates."""
    differences = (
        before.selectExpr("*", "-1 AS sign")
        .unionByName(after.selectExpr("*", "1 AS sign"))
        .groupBy(before.columns)
        .agg(*exprs("sum(sign) AS surplus"))
        .filter("surplus != 0")
    )
    return repeated(differences, "abs(surplus)").selectExpr(
        "IF(surplus > 0, 'added', 'removed') AS change", *before.columns
    )


def compare_cards(clients: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare each phone's latest card in the client dimension with the card on its latest order.

    The status is ``new`` (not in the dimension), ``dormant`` (no orders), ``same`` or ``changed``.
    """
    latest_orders = (
        orders.filter("client_phone IS NOT NULL AND dt IS NOT NULL")
        .groupBy(*exprs("client_phone AS phone_num"))
        .agg(*exprs("max(struct(dt, ride_id, card_num)) AS last"))
    )
    return (
        get_latest_versions(clients)
        .join(latest_orders, "phone_num", "full")
        .selectExpr(
            "phone_num",
            "card_num AS stored_card",
            "start_dt AS stored_start_dt",
            "last.card_num AS order_card",
            "last.dt AS order_dt",
            """CASE WHEN start_dt IS NULL THEN 'new'
                    WHEN last IS NULL THEN 'dormant'
                    WHEN card_num <=> last.card_num THEN 'same'
                    ELSE 'changed'
               END AS status""",
        )
    )


def audit_client_versions(clients: DataFrame) -> DataFrame:
    """Return phones with an invalid client dimension history, with a count per issue type."""
    version_counts = clients.groupBy(clients.columns).agg(*exprs("count(*) AS copies"))
    with_prior = add_running_aggregates(
        version_counts,
        ["phone_num"],
        ["start_dt", "end_dt", "card_num", "deleted_flag"],
        time_slices(clients, "start_dt"),
        prior=lag_struct("end_dt", "card_num", "end_dt IS NULL AS is_open"),
    )
    return (
        with_prior.groupBy("phone_num")
        .agg(
            *exprs(
                "sum(copies - 1) AS repeated_cnt",
                "count_if(end_dt IS NULL) AS open_cnt",
                "count_if(end_dt < start_dt) AS backward_cnt",
                f"count_if(prior.end_dt < {second_before('start_dt')}) AS gap_cnt",
                "count_if(prior.is_open OR prior.end_dt >= start_dt) AS overlap_cnt",
                "count_if(prior IS NOT NULL AND prior.card_num <=> card_num) AS same_card_cnt",
            )
        )
        .filter(
            "open_cnt != 1"
            " OR greatest(repeated_cnt, backward_cnt, gap_cnt, overlap_cnt, same_card_cnt) > 0"
        )
    )


def build_driver_change_log(edits: DataFrame) -> DataFrame:
    """Return one row per changed field in each driver edit, with the old and new values."""
    with_prior = add_running_aggregates(
        edits.filter("update_dt IS NOT NULL").distinct(),
        ["driver_license_num"],
        ["update_dt", *DRIVER_FIELDS],
        time_slices(edits, "update_dt"),
        edit_num=total("1"),
        prior=lag_struct(*DRIVER_FIELDS),
    )
    stack_args = comma_separated(
        f"'{name}', string(prior.{name}), string({name})" for name in DRIVER_FIELDS
    )
    return (
        with_prior.filter("edit_num > 1")
        .selectExpr(
            "driver_license_num",
            "edit_num",
            "update_dt",
            f"stack({len(DRIVER_FIELDS)}, {stack_args}) AS (field, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
    )


def _join_valid_version(
    df: DataFrame, versions: DataFrame, join_key: str, time_col: str
) -> DataFrame:
    return asof_join(
        df,
        versions.filter(EVER_VALID),
        [join_key],
        time_col,
        "start_dt",
        until="end_dt",
    )


def join_dimensions_point_in_time(
    rides: DataFrame, cars: DataFrame, drivers: DataFrame, clients: DataFrame
) -> DataFrame:
    """Join each ride fact to the car, driver and client versions valid at the car's arrival time.

    Duplicates share a timestamp and would skew a time bucket, so they are collapsed for the joins.
    """
    ride_cols = ["ride_id", "car_plate_num", "ride_arrival_dt", "price_amt"]
    validity_cols = ["start_dt", "end_dt"]
    dimensions = {
        "car_plate_num": cars.selectExpr(
            "plate_num AS car_plate_num",
            "model_name",
            "deleted_flag AS car_deleted_flag",
            *validity_cols,
        ),
        "driver_license_num": drivers.selectExpr(
            "driver_license_num", "card_num AS driver_card", *validity_cols
        ),
        "client_phone_num": clients.selectExpr(
            "phone_num AS client_phone_num", "card_num AS client_card", *validity_cols
        ),
    }
    licences = drivers.selectExpr(
        "personnel_num AS driver_pers_num", "driver_license_num"
    )
    ride_counts = rides.groupBy(
        *ride_cols, "driver_pers_num", "client_phone_num"
    ).count()
    enriched = checkpointed(skew_join(ride_counts, licences, ["driver_pers_num"]))
    for join_key, versions in dimensions.items():
        enriched = _join_valid_version(
            enriched, versions, join_key, "ride_arrival_dt"
        ).drop(*validity_cols)
    return repeated(enriched, "count").select(
        *ride_cols,
        "model_name",
        "car_deleted_flag",
        "driver_license_num",
        "driver_card",
        "client_card",
    )


def build_daily_fleet_snapshot(car_changes: DataFrame, date_range: Days) -> DataFrame:
    """Count active and retired cars by model at the end of each day in ``date_range``.

    To avoid a row per car per day, each change emits -1 for the old state and +1 for the new one.
    Only the running totals per model are forward-filled across dates.
    """
    last_change = (
        f"max({nulls_last('start_dt', 'model_name', 'revision_dt', 'deleted_flag')})"
    )
    states = (
        car_changes.filter(Days(last=date_range.last).holds("start_dt"))
        .groupBy(
            *exprs(
                "plate_num",
                f"greatest(to_date(start_dt), DATE '{date_range.first}') AS since",
            )
        )
        .agg(*exprs(f"{last_change} AS car"))
        .selectExpr(
            "coalesce(car.model_name, 'unknown') AS model_name",
            "car.deleted_flag <=> 'Y' AS retired",
            "since",
            "lead(since) OVER (PARTITION BY plate_num ORDER BY since) AS until",
        )
    )
    window_spec = "PARTITION BY model_name ORDER BY day"
    return (
        states.selectExpr(
            "model_name", "retired", "stack(2, since, 1, until, -1) AS (day, step)"
        )
        .filter("day IS NOT NULL")
        .groupBy("model_name", "day")
        .agg(
            *exprs(
                "sum(IF(retired, 0, step)) AS active",
                "sum(IF(retired, step, 0)) AS retired",
            )
        )
        .selectExpr(
            "model_name",
            "day",
            f"nvl(date_sub(lead(day) OVER ({window_spec}), 1), DATE '{date_range.last}') AS last_day",
            f"sum(active) OVER ({window_spec} {FRAME_THROUGH_CURRENT_ROW}) AS active_cnt",
            f"sum(retired) OVER ({window_spec} {FRAME_THROUGH_CURRENT_ROW}) AS retired_cnt",
        )
        .filter("active_cnt + retired_cnt > 0")
        .selectExpr(
            "explode(sequence(day, last_day)) AS snapshot_date",
            "model_name",
            "active_cnt",
            "retired_cnt",
        )
    )


def aggregate_rides_by_client_version(
    rides: DataFrame, clients: DataFrame
) -> DataFrame:
    """Aggregate rides, cancellations and fares per client version, with running totals per phone.

    ``rides`` holds ride facts plus ``order_dt``, which determines the matching version.
    """
    versions = checkpointed(clients.filter(EVER_VALID).drop("deleted_flag"))
    distinct_rides = rides.selectExpr(
        "ride_id",
        "client_phone_num AS phone_num",
        "order_dt",
        "price_amt",
        "ride_start_dt IS NULL AS cancelled",
    ).distinct()
    ride_totals = (
        _join_valid_version(
            distinct_rides, versions.drop("card_num"), "phone_num", "order_dt"
        )
        .groupBy("phone_num", "start_dt")
        .agg(
            *exprs(
                "count(*) AS rides_cnt",
                "count_if(cancelled) AS cancelled_cnt",
                f"{money_sum('IF(cancelled, NULL, price_amt)')} AS fare_amt",
            )
        )
    )
    version_totals = versions.join(
        ride_totals, ["phone_num", "start_dt"], "left"
    ).selectExpr(
        *versions.columns,
        *(f"coalesce({name}, 0) AS {name}" for name in ride_totals.columns[2:]),
    )
    return add_running_aggregates(
        version_totals,
        ["phone_num"],
        ["start_dt"],
        time_slices(version_totals, "start_dt"),
        total_rides=total("rides_cnt"),
        total_fare=total("fare_amt"),
    ).selectExpr("* EXCEPT (total_fare)", f"{round_money('total_fare')} AS total_fare")
