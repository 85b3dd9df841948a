"""Test data builders. All people, identifiers and malformed messages are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from rosterwire import schema
from rosterwire.functions.envelope import BYTE_ORDER_MARK, CLOSE_MARKER, OPEN_MARKER

START = datetime(2024, 2, 28, 23, tzinfo=UTC)
DUMMY_MEMBER = {"rank_no": "S004", "rank_name": "航班任务搭机", "fjs_order": "0"}

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")


def _string_fields(names):
    return [(name, pa.string()) for name in names]


_QUEUE_METADATA_FIELDS = [("seq", pa.int64()), ("enqueued_at", _TIMESTAMP_TYPE)]
SCHEMAS = {
    "queue_text": [*_QUEUE_METADATA_FIELDS, ("body", pa.string())],
    "queue_bytes": [*_QUEUE_METADATA_FIELDS, ("body", pa.binary())],
    "crew_records": [
        *_QUEUE_METADATA_FIELDS,
        ("sys_info", pa.struct(_string_fields(schema.SYSTEM_COLUMNS))),
        ("flight_info", pa.struct(_string_fields(schema.FLIGHT_COLUMNS))),
        ("crew_info", pa.list_(pa.struct(_string_fields(schema.MEMBER_COLUMNS)))),
    ],
    "crew_updates": [
        ("write_no", pa.int64()),
        ("delivery_no", pa.int64()),
        ("received_at", _TIMESTAMP_TYPE),
        *_string_fields(schema.CREW_COLUMNS),
    ],
    "crew_table": [
        *_string_fields(schema.CREW_COLUMNS),
        ("create_time", _TIMESTAMP_TYPE),
        ("update_time", _TIMESTAMP_TYPE),
    ],
    "failed_messages": [
        ("failure_no", pa.int64()),
        ("failed_at", _TIMESTAMP_TYPE),
        *_string_fields(["error_text", "payload"]),
    ],
}


def land_file(data_dir, table: str, rows: list[dict]) -> None:
    """Atomically add one Parquet file to a table, as an endpoint does."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{uuid4().hex}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table])),
        table_dir / f"_{filename}",
    )
    (table_dir / f"_{filename}").rename(table_dir / filename)


def write_tables(data_dir, **tables: list[dict]) -> str:
    """Write the given tables to ``data_dir``, create all other tables empty, and return the path."""
    for table in SCHEMAS:
        land_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def _group(tag: str, fields, values: dict) -> str:
    non_null_fields = [
        (field, values[field.lower()])
        for field in fields
        if values.get(field.lower()) is not None
    ]
    return (
        f"<{tag}>"
        + "".join(
            f"<{field}>{escape(value)}</{field}>" for field, value in non_null_fields
        )
        + f"</{tag}>"
    )


def make_payload(header: dict, members: list[dict]) -> str:
    crew_xml = "".join(
        _group("PolitInfo", schema.MEMBER_FIELDS, member) for member in members
    )
    header_xml = _group("SysInfo", schema.SYSTEM_FIELDS, header) + _group(
        "FlightInfo", schema.FLIGHT_FIELDS, header
    )
    return f"<Crew>{header_xml}<CrewInfo>{crew_xml}</CrewInfo></Crew>"


def enveloped(text: str) -> str:
    return f"<Msg>{OPEN_MARKER}{text}{CLOSE_MARKER}</Msg>"


def make_message(
    seq: int, message_id: str | None, members: list[dict], **header: str
) -> dict:
    """Build a ``queue_text`` row, defaulting to flight F and leg L."""
    header = {
        "messagesequenceid": message_id,
        "flight_id": "F",
        "mm_leg_id": "L",
        **header,
    }
    return {
        "seq": seq,
        "enqueued_at": START + timedelta(seconds=seq),
        "body": enveloped(make_payload(header, members)),
    }


def as_bytes(landed: dict, charset: str = "utf-8") -> dict:
    return {**landed, "body": landed["body"].encode(charset)}


def make_table_row(**overrides) -> dict:
    return {
        **dict.fromkeys(schema.CREW_COLUMNS),
        "create_time": START,
        "update_time": START,
        **overrides,
    }


class _DirtyDataGenerator:
    """Generates low-cardinality values to force key collisions, and randomly corrupts many of them."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def spoiled(self, value: str, corruption_rate: float = 0.12) -> str | None:
        variants = (
            None,
            "",
            " ",
            f"{value} ",
            value.lower(),
            f"{value}𠮷",
            f"{value}�",
            f"<{value}&>",
        )
        return self.pick(*variants) if self.random.random() < corruption_rate else value

    def moment(self) -> datetime:
        offset = timedelta(
            minutes=30 * self.random.randrange(200),
            microseconds=self.pick(0, 0, 1, 999_999),
        )
        return (
            START + self.pick(timedelta(0), timedelta(0), timedelta(days=10)) + offset
        )

    def time_text(self) -> str | None:
        edge_cases = (
            "2024-02-30 10:00:00",
            "2024-03-10 02:30:00",
            "2024-03-01 24:00:00",
            "2024-03-01 10:00:00\n",
            "2024-3-1",
        )
        return (
            self.pick(*edge_cases)
            if self.random.random() < 0.2
            else self.spoiled(f"{self.moment():%Y-%m-%d %H:%M:%S}")
        )

    def date_text(self) -> str | None:
        edge_cases = (
            "2024-02-30",
            "1899-12-31",
            "1900-01-01",
            "2099-12-31",
            "2024/01/12",
            "２０２４-01-12",
        )
        if self.random.random() < 0.1:
            return self.pick(*edge_cases)
        return self.spoiled(f"2024-01-{self.random.randint(7, 22):02}")

    def header(self) -> dict:
        message_id = str(self.random.randrange(3, 130))
        edge_case_id = self.pick(
            f"00{message_id}",
            f"A{message_id}",
            "9" * 18,
            "1" * 19,
            "0",
            f"-{message_id}",
            f"{message_id}\n",
        )
        leg = "9" if self.random.random() < 0.33 else str(self.random.randrange(10, 70))
        return {
            "messagesequenceid": self.spoiled(
                edge_case_id if self.random.random() < 0.1 else message_id, 0.06
            ),
            "messagetype": self.spoiled(self.pick("NEW", "UPDATE")),
            "senddatetime": self.time_text(),
            "createdatetime": self.time_text(),
            "op_time": self.time_text(),
            "flight_id": self.spoiled(f"F{leg}", 0.05),
            "mm_leg_id": self.spoiled(f"L{leg}", 0.05),
            "flight_date": self.date_text(),
            "carrier": self.spoiled(self.pick("ZA", "ZB")),
            "departure_airport": self.spoiled(self.pick("AAA", "BBB", "CCC")),
            "arrival_airport": self.spoiled(self.pick("AAA", "BBB", "CCC")),
            "crew_link_line": self.spoiled(f"T{self.random.randrange(6)}"),
            "flight_flag": self.spoiled(self.pick("D", "I")),
            "weather_standard": (
                self.pick("𠮷" * 4000, "x" * 4001)
                if self.random.random() < 0.05
                else "CAT I"
            ),
        }

    def member(self) -> dict:
        person_id = self.pick(
            0,
            self.random.randrange(12),
            self.random.randrange(150),
            self.random.randrange(150),
        )
        member = {
            "flight_id": self.pick(None, "F9"),
            "op_time": "the member's own",
            "staff_code": self.spoiled(f"E{person_id}"),
            "staff_name": self.spoiled(f"Name {person_id}"),
            "id_no": (
                self.pick("000", f"ID{person_id + 1}")
                if self.random.random() < 0.04
                else f"ID{person_id}"
            ),
            "passport_code": self.pick(
                None, "", "00", f"P{person_id}", f"P{person_id}", f"ID{person_id + 2}x"
            ),
            "org_code": self.spoiled(self.pick("O1", "O1", "O2")),
            "post": self.spoiled(self.pick("PILOT", "CABIN", "SECURITY")),
            "prank": self.spoiled("L1"),
            "birthday": self.date_text(),
            "rank_no": self.pick("P001", "C001", "S004"),
            "fjs_order": self.spoiled(self.pick("0", "007", "1234567890", "+1")),
        }
        if self.random.random() < 0.15:
            member |= {
                name: self.spoiled(value, 0.15) for name, value in DUMMY_MEMBER.items()
            }
        return (
            member | {"id_no": self.pick(None, "", " ", f"ID{person_id} ")}
            if self.random.random() < 0.1
            else member
        )

    def members(self) -> list[dict]:
        return [self.member() for _ in range(self.pick(0, 1, 2, 3, 5, 8))]

    def spoiled_payload(self, text: str) -> str:
        variants = (
            text[: len(text) // 2],
            text + "x",
            text + text,
            f"{text}\n<!-- end -->\n",
            "",
            "plain text",
            "<Ping/>",
            text.replace("<SysInfo>", "<SysInfo><Extra><Id_No>1</Id_No></Extra>"),
            text.replace("Carrier>", "carrier>"),
            text.replace("</CrewInfo>", "</CrewInfo><CrewInfo><PolitInfo/></CrewInfo>"),
            text.replace("><", ">\r\n <"),
            text.replace("<Post>", "<Post a='1'><!-- c --><b>x</b>&#x41;"),
            text.replace("<Post>", "<Post>A & B"),
            text.replace(
                "</FlightInfo>",
                "</FlightInfo><FlightInfo><Carrier><![CDATA[<2>]]></Carrier></FlightInfo>",
            ),
            f'<?xml version="1.0" encoding="UTF-8"?>{text}',
        )
        return self.pick(*variants) if self.random.random() < 0.3 else text

    def spoiled_envelope(self, text: str) -> str | None:
        bom = BYTE_ORDER_MARK
        variants = (
            None,
            "",
            " \r\n",
            text,
            f"{OPEN_MARKER}{text}{CLOSE_MARKER}",
            f"p{OPEN_MARKER}",
            f"p{OPEN_MARKER}{text}",
            f"p{OPEN_MARKER}{CLOSE_MARKER}{text}",
            f"{bom}{OPEN_MARKER}{bom}{bom}{text}{CLOSE_MARKER}",
            f"p{OPEN_MARKER}{OPEN_MARKER}{text}{CLOSE_MARKER}{CLOSE_MARKER}",
            enveloped(text) * 2,
            OPEN_MARKER,
            f"p{OPEN_MARKER}{bom}",
            f"{OPEN_MARKER}x{OPEN_MARKER}{text}{CLOSE_MARKER}",
            f"p{OPEN_MARKER}{CLOSE_MARKER}{bom}{text}",
        )
        return self.pick(*variants) if self.random.random() < 0.25 else enveloped(text)


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate six small, unordered tables with hot keys, an oversized crew, duplicates, updates and malformed data."""
    generator = _DirtyDataGenerator(seed)
    rosters = [(generator.header(), generator.members()) for _ in range(260)]

    def sample_redelivery() -> tuple[dict, list[dict]]:
        header, members = generator.pick(*rosters)
        return header, generator.pick(
            members,
            members,
            [{**m, "prank": generator.spoiled("L2", 0.5)} for m in members[1:]],
        )

    def flatten_roster(header: dict, members: list[dict]) -> list[dict]:
        rows = (
            member | {"flight_id": None, "op_time": None} | header for member in members
        )
        return [{name: row.get(name) for name in schema.CREW_COLUMNS} for row in rows]

    def make_queue_row(seq: int) -> dict:
        metadata = {"seq": seq, "enqueued_at": generator.moment()}
        return {
            **metadata,
            "body": generator.spoiled_envelope(
                generator.spoiled_payload(make_payload(*sample_redelivery()))
            ),
        }

    def make_failed_payload() -> str:
        return generator.spoiled_payload(
            make_payload(*generator.pick(sample_redelivery(), (generator.header(), [])))
        )

    large_crew_header = dict(
        generator.header(),
        messagesequenceid="500",
        flight_id="F8",
        mm_leg_id="L8",
        flight_date="2024-01-20",
    )
    stored_rosters = [
        *rosters[:200],
        *(sample_redelivery() for _ in range(60)),
        (large_crew_header, [generator.member() for _ in range(260)]),
    ]
    tables = {name: [] for name in SCHEMAS}
    for roster in stored_rosters:
        tables["crew_table"] += [
            {
                **row,
                "create_time": generator.moment(),
                "update_time": generator.moment(),
            }
            for row in flatten_roster(*roster)
        ]
    for i in range(240):
        tables["queue_text"].append(make_queue_row(3 * i))
        header, members = sample_redelivery()
        tables["crew_records"].append(
            {
                "seq": 5 * i - 100,
                "enqueued_at": generator.moment(),
                "sys_info": None if i % 31 == 0 else header,
                "flight_info": None if i % 37 == 0 else header,
                "crew_info": generator.pick(
                    members,
                    members,
                    members,
                    generator.members(),
                    [*members, None],
                    [DUMMY_MEMBER],
                    None,
                ),
            }
        )
        received_at = generator.moment()
        tables["crew_updates"] += [
            {
                **row,
                "write_no": 100 * i + position,
                "delivery_no": i,
                "received_at": received_at,
            }
            for position, row in enumerate(flatten_roster(*sample_redelivery()))
        ]
    for i in range(120):
        row = make_queue_row(4 * i)
        body = row["body"] and row["body"].encode()
        invalid_utf8_body = body and body.replace(
            b"Name", generator.pick(b"\xff\xfe", b"\xe5\xb2", b"\xed\xa0\x80")
        )
        tables["queue_bytes"].append(
            {
                **row,
                "body": (
                    generator.pick(body, body, invalid_utf8_body) if body != "" else b""
                ),
            }
        )
        tables["failed_messages"].append(
            {
                "failure_no": 7 * i,
                "failed_at": generator.moment(),
                "error_text": generator.pick(
                    None,
                    "",
                    "db-1234",
                    "DB-123 DB-72301\nDB-1111",
                    "at x\nDB-7101: reset",
                ),
                "payload": make_failed_payload() if i % 20 else None,
            }
        )
    for rows in tables.values():
        generator.random.shuffle(rows)
    return tables
