"""Source table definitions. Schemas are explicit, never inferred, and columns resolve by name."""

from dataclasses import dataclass


@dataclass(frozen=True)
class SourceTable:
    """A source table. ``time`` names the timestamp column that determines a row's business date."""

    name: str
    schema: str
    time: str | None = None


DRIVERS = SourceTable(
    "drivers",
    """driver_license_num STRING, first_name STRING, last_name STRING, middle_name STRING,
    driver_valid_to DATE, card_num STRING, update_dt TIMESTAMP_NTZ, birth_dt DATE""",
    time="update_dt",
)
CARS = SourceTable(
    "car_pool",
    """plate_num STRING, model STRING, revision_dt TIMESTAMP_NTZ, register_dt TIMESTAMP_NTZ,
    finished_flag STRING, update_dt TIMESTAMP_NTZ""",
    time="update_dt",
)
ORDERS = SourceTable(
    "rides",
    """ride_id BIGINT, dt TIMESTAMP_NTZ, client_phone STRING, card_num STRING,
    point_from STRING, point_to STRING, distance DECIMAL(8, 2), price DECIMAL(12, 2)""",
    time="dt",
)
EVENTS = SourceTable(
    "movement",
    "ride BIGINT, event STRING, car_plate_num STRING, dt TIMESTAMP_NTZ",
    time="dt",
)

_FILE_SCHEMA = (
    "file_name STRING, modified_at TIMESTAMP_NTZ, listing STRING, body STRING"
)
WAYBILL_FILES = SourceTable("waybill_files", _FILE_SCHEMA, time="modified_at")
PAYMENT_FILES = SourceTable("payment_files", _FILE_SCHEMA, time="modified_at")

# Tables from the legacy loader: its client dimension and its log of loaded dates.
INHERITED_CLIENTS = SourceTable(
    "stored_clients",
    """phone_num STRING, start_dt TIMESTAMP_NTZ, card_num STRING, deleted_flag STRING,
    end_dt TIMESTAMP_NTZ""",
)
INHERITED_LEDGER = SourceTable("work_load_check", "id_load BIGINT, date_load DATE")

OPERATIONAL_TABLES = (DRIVERS, CARS, ORDERS, EVENTS)

# Maps each file drop to its landing folder name.
FILE_DROPS = {WAYBILL_FILES: "waybills", PAYMENT_FILES: "payments"}
