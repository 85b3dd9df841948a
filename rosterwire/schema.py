"""Roster message fields and the schemas of the tables derived from them.

Every field is a string. Dates, numbers and codes are stored exactly as they were sent.
"""

from collections.abc import Iterable

# XML element names, in the order in which senders write them.
SYSTEM_FIELDS = (
    "MessageSequenceID",
    "ServiceType",
    "MessageType",
    "SendDateTime",
    "CreateDateTime",
)
FLIGHT_FIELDS = (
    "Flight_Id",
    "Mm_Leg_Id",
    "Flight_Date",
    "Carrier",
    "Flight_No",
    "Departure_Airport",
    "Arrival_Airport",
    "Crew_Link_Line",
    "Ac_Type",
    "Flight_Flag",
    "Op_Time",
    "Weather_Standard",
)
MEMBER_FIELDS = (
    "Flight_Id",
    "Fxw_Id",
    "Org_Code",
    "Post",
    "Prank",
    "Staff_Code",
    "Staff_Name",
    "Eng_Surname",
    "Eng_Name",
    "License_No",
    "Operate",
    "FirstLaunch",
    "Board_Card_No",
    "Passport_Code",
    "Visa_Code",
    "Sex",
    "Birthday",
    "Nationality",
    "Mobile_Tel",
    "P_Code",
    "Id_No",
    "Rank_No",
    "Rank_Name",
    "Rec_Id",
    "Fjs_Order",
    "Ts_Flag",
    "Op_Time",
)
GROUP_ELEMENTS = ("SysInfo", "FlightInfo", "CrewInfo", "PolitInfo")

# Member fields that are sent but have no column in the crew table.
UNSTORED_MEMBER_FIELDS = ("Flight_Id", "FirstLaunch", "Op_Time")
STORED_MEMBER_FIELDS = tuple(
    name for name in MEMBER_FIELDS if name not in UNSTORED_MEMBER_FIELDS
)

# A member matching all three values is a dummy record: a seat booking, not a person on duty.
DUMMY_MEMBER = {"rank_no": "S004", "rank_name": "航班任务搭机", "fjs_order": "0"}


def column_names(fields: Iterable[str]) -> tuple[str, ...]:
    """Return the column names for the given message fields."""
    return tuple(name.lower() for name in fields)


def string_columns_ddl(names: Iterable[str]) -> str:
    """Build a DDL schema string that declares every column as STRING."""
    return ", ".join(f"{name} STRING" for name in names)


SYSTEM_COLUMNS = column_names(SYSTEM_FIELDS)
FLIGHT_COLUMNS = column_names(FLIGHT_FIELDS)
MEMBER_COLUMNS = column_names(MEMBER_FIELDS)
STORED_MEMBER_COLUMNS = column_names(STORED_MEMBER_FIELDS)
HEADER_COLUMNS = SYSTEM_COLUMNS + FLIGHT_COLUMNS
CREW_COLUMNS = HEADER_COLUMNS + STORED_MEMBER_COLUMNS
TABLE_COLUMNS = (*CREW_COLUMNS, "create_time", "update_time")

# The message ID is part of the key, so the crew table stores message history rather than just the latest crew.
KEY_COLUMNS = ("messagesequenceid", "flight_id", "mm_leg_id", "id_no")
VALUE_COLUMNS = tuple(name for name in CREW_COLUMNS if name not in KEY_COLUMNS)
LEG_COLUMNS = ("flight_id", "mm_leg_id")
ARRIVAL_ORDER = ("seq", "endpoint")

# Maximum length of a database text column, in characters.
MAX_VALUE_CHARS = 4000

# Message status codes used in ledgers and counts.
STATUS_STORED = 1
STATUS_FAILED = -1

_QUEUE_METADATA = "seq BIGINT, enqueued_at TIMESTAMP"
QUEUE_TEXT = f"{_QUEUE_METADATA}, body STRING"
QUEUE_BYTES = f"{_QUEUE_METADATA}, body BINARY"
ARRIVAL = f"endpoint INT, {_QUEUE_METADATA}"
MESSAGES = f"{ARRIVAL}, message STRING"
CREW_RECORDS = (
    f"{_QUEUE_METADATA}, sys_info STRUCT<{string_columns_ddl(SYSTEM_COLUMNS)}>, "
    f"flight_info STRUCT<{string_columns_ddl(FLIGHT_COLUMNS)}>, "
    f"crew_info ARRAY<STRUCT<{string_columns_ddl(MEMBER_COLUMNS)}>>"
)
CREW_UPDATES = f"write_no BIGINT, delivery_no BIGINT, received_at TIMESTAMP, {string_columns_ddl(CREW_COLUMNS)}"
CREW_TABLE = (
    f"{string_columns_ddl(CREW_COLUMNS)}, create_time TIMESTAMP, update_time TIMESTAMP"
)
FAILED_MESSAGES = (
    "failure_no BIGINT, failed_at TIMESTAMP, error_text STRING, payload STRING"
)
