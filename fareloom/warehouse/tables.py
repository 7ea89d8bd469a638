"""Warehouse table definitions."""

from dataclasses import replace

from fareloom.warehouse.store import Table

DIM_DRIVERS = Table(
    "dim_drivers",
    """personnel_num BIGINT, start_dt TIMESTAMP_NTZ, last_name STRING, first_name STRING,
    middle_name STRING, birth_dt DATE, card_num STRING, driver_license_num STRING,
    driver_license_dt DATE, end_dt TIMESTAMP_NTZ""",
    versioned=True,
)
DIM_CARS = Table(
    "dim_cars",
    """plate_num STRING, start_dt TIMESTAMP_NTZ, model_name STRING, revision_dt TIMESTAMP_NTZ,
    deleted_flag STRING, end_dt TIMESTAMP_NTZ""",
    versioned=True,
)
DIM_CLIENTS = Table(
    "dim_clients",
    """phone_num STRING, start_dt TIMESTAMP_NTZ, card_num STRING, deleted_flag STRING,
    end_dt TIMESTAMP_NTZ""",
    versioned=True,
)

FACT_WAYBILLS = Table(
    "fact_waybills",
    """waybill_num STRING, driver_pers_num BIGINT, car_plate_num STRING,
    work_start_dt TIMESTAMP_NTZ, work_end_dt TIMESTAMP_NTZ, issue_dt TIMESTAMP_NTZ,
    load_date DATE""",
    day="load_date",
)
# The physical schema of FACT_WAYBILLS. It includes the license so a backfill can re-resolve drivers.
LICENSED_WAYBILLS = replace(
    FACT_WAYBILLS, schema=f"{FACT_WAYBILLS.schema}, driver_license_num STRING"
)
FACT_PAYMENTS = Table(
    "fact_payments",
    """transaction_id BIGINT, card_num STRING, transaction_amt DECIMAL(12, 2),
    transaction_dt TIMESTAMP_NTZ, load_date DATE""",
    day="load_date",
)
FACT_RIDES = Table(
    "fact_rides",
    """ride_id BIGINT, point_from_txt STRING, point_to_txt STRING, distance_val DECIMAL(8, 2),
    price_amt DECIMAL(12, 2), client_phone_num STRING, driver_pers_num BIGINT,
    car_plate_num STRING, ride_arrival_dt TIMESTAMP_NTZ, ride_start_dt TIMESTAMP_NTZ,
    ride_end_dt TIMESTAMP_NTZ, load_date DATE""",
    day="load_date",
)

REP_PAYOUTS = Table(
    "rep_drivers_payments",
    """personnel_num BIGINT, last_name STRING, first_name STRING, middle_name STRING,
    card_num STRING, amount DECIMAL(18, 2), report_dt DATE""",
    day="report_dt",
)
REP_VIOLATIONS = Table(
    "rep_drivers_violations",
    "personnel_num BIGINT, ride BIGINT, speed DOUBLE, violations_cnt BIGINT",
    order=("personnel_num", "ride"),
)
REP_OVERTIME = Table(
    "rep_drivers_overtime",
    "personnel_num BIGINT, start_waybill TIMESTAMP_NTZ, sum_work_time BIGINT",
    order=("personnel_num", "start_waybill"),
)
REP_CLIENTS = Table(
    "rep_clients_hist",
    """phone_num STRING, rides_cnt BIGINT, cancelled_cnt BIGINT, spent_amt DECIMAL(18, 2),
    debt_amt DECIMAL(18, 2), start_dt TIMESTAMP_NTZ""",
    key=("phone_num",),
    order=("start_dt", "phone_num"),
)

PUBLISHED_TABLES = (
    DIM_DRIVERS,
    DIM_CARS,
    DIM_CLIENTS,
    FACT_WAYBILLS,
    FACT_PAYMENTS,
    FACT_RIDES,
    REP_PAYOUTS,
    REP_VIOLATIONS,
    REP_OVERTIME,
    REP_CLIENTS,
)

REJECTED_WAYBILLS = Table(
    "rejected_waybills",
    "file_name STRING, position BIGINT, reason STRING, load_date DATE",
    day="load_date",
)
REJECTED_PAYMENTS = Table(
    "rejected_payments",
    "file_name STRING, line_num BIGINT, raw_line STRING, reason STRING, load_date DATE",
    day="load_date",
)
# Rejected rides retain everything needed to build the fact row, so retries don't reread the sources.
REJECTED_RIDES = Table(
    "rejected_rides",
    """ride_id BIGINT, event STRING, car_plate_num STRING, ride_arrival_dt TIMESTAMP_NTZ,
    ride_start_dt TIMESTAMP_NTZ, ride_end_dt TIMESTAMP_NTZ, point_from_txt STRING,
    point_to_txt STRING, distance_val DECIMAL(8, 2), price_amt DECIMAL(12, 2),
    client_phone_num STRING, reason STRING, load_date DATE""",
    day="load_date",
)
RECOVERED_RIDES = Table(
    "recovered_rides",
    """ride_id BIGINT, car_plate_num STRING, ride_end_dt TIMESTAMP_NTZ, distance_val DECIMAL(8, 2),
    price_amt DECIMAL(12, 2), load_date DATE, waybill_num STRING, driver_pers_num BIGINT,
    recovered_on DATE""",
)

# Late-arriving orders that predate a migrated client history, which can't be rebuilt.
# Each is stored as JSON in ``change``.
LATE_CLIENT_CHANGES = Table(
    "late_client_changes",
    "natural_key STRING, start_dt TIMESTAMP_NTZ, change STRING, load_date DATE",
    day="load_date",
)

STAGED_WAYBILLS = Table(
    "staged_waybills",
    """file_name STRING, position BIGINT, waybill_num STRING, issue_dt TIMESTAMP_NTZ,
    car_plate_num STRING, driver_name STRING, driver_license_num STRING,
    work_start_dt TIMESTAMP_NTZ, work_end_dt TIMESTAMP_NTZ, load_date DATE""",
    day="load_date",
)
STAGED_PAYMENTS = Table(
    "staged_payments",
    """file_name STRING, line_num BIGINT, transaction_dt TIMESTAMP_NTZ, card_num STRING,
    transaction_amt DECIMAL(12, 2), load_date DATE""",
    day="load_date",
)
FILE_RECEIPTS = Table(
    "file_receipts",
    """folder STRING, file_name STRING, modified_at TIMESTAMP_NTZ, byte_cnt BIGINT,
    valid_cnt BIGINT, rejected_cnt BIGINT, load_date DATE""",
    day="load_date",
)

_LEDGER_SCHEMA = "id_load BIGINT, date_load DATE"
LEDGER = Table("work_load_check", _LEDGER_SCHEMA)
# Payment-only loads are tracked separately so their dates aren't treated as fully loaded.
PAYMENT_LEDGER = Table("payment_load_check", _LEDGER_SCHEMA)

BOOKKEEPING_TABLES = (
    REJECTED_WAYBILLS,
    REJECTED_PAYMENTS,
    REJECTED_RIDES,
    RECOVERED_RIDES,
    LATE_CLIENT_CHANGES,
    STAGED_WAYBILLS,
    STAGED_PAYMENTS,
    FILE_RECEIPTS,
    LEDGER,
    PAYMENT_LEDGER,
)
