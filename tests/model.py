"""Pure-Python, row-by-row reference implementation of the feed rules, used to verify the Spark jobs."""

import re
from collections import defaultdict
from datetime import UTC, datetime
from xml.etree import ElementTree

from rosterwire import schema
from rosterwire.functions.envelope import BYTE_ORDER_MARK, CLOSE_MARKER, OPEN_MARKER
from tests.compare import read_table_rows


def extract_payload(message: str) -> str | None:
    segments = [segment for segment in message.split(OPEN_MARKER) if segment]
    if len(segments) < 2:
        return None
    body_parts = [
        part for part in segments[1].lstrip(BYTE_ORDER_MARK).split(CLOSE_MARKER) if part
    ]
    return body_parts[0].lstrip(BYTE_ORDER_MARK) if body_parts else ""


def parse_xml(payload: str | None):
    if payload is None or payload.startswith(BYTE_ORDER_MARK):
        return None
    try:
        return ElementTree.fromstring(payload)
    except ElementTree.ParseError:
        return None


def _extract_fields(parent, prefix: str, names) -> dict:
    return {
        name.lower(): "".join(
            "".join(element.itertext()) for element in parent.findall(prefix + name)
        )
        for name in names
    }


def parse_record(payload: str | None) -> dict | None:
    """Parse a payload into its ``header`` and ``members``, or return None if it is missing or malformed."""
    root = parse_xml(payload)
    if root is None:
        return None
    header = _extract_fields(root, "SysInfo/", schema.SYSTEM_FIELDS) | _extract_fields(
        root, "FlightInfo/", schema.FLIGHT_FIELDS
    )
    members = [
        _extract_fields(member, "", schema.MEMBER_FIELDS)
        for member in root.findall("CrewInfo/PolitInfo")
    ]
    return {"header": header, "members": members}


def is_dummy(member: dict) -> bool:
    return (member["rank_no"], member["rank_name"], member["fjs_order"]) == (
        "S004",
        "航班任务搭机",
        "0",
    )


def crew_rows(record: dict | None) -> list[dict]:
    members = (
        [member for member in record["members"] if not is_dummy(member)]
        if record
        else []
    )
    return [
        {
            name: (member | record["header"])[name] or None
            for name in schema.CREW_COLUMNS
        }
        for member in members
    ]


def get_frame_status(message: str) -> str:
    segments = [segment for segment in message.split(OPEN_MARKER) if segment]
    if OPEN_MARKER not in message:
        return "no_open"
    if len(segments) < 2:
        return "no_prefix" if message.startswith(OPEN_MARKER) else "empty_body"
    return (
        "extra_open"
        if len(segments) > 2
        else {0: "no_close", 1: "ok"}.get(
            segments[1].count(CLOSE_MARKER), "extra_close"
        )
    )


def get_reject_reason(message: str) -> str | None:
    if extract_payload(message) is None:
        return get_frame_status(message)
    return "bad_xml" if parse_xml(extract_payload(message)) is None else None


def read_feed(data_dir: str, endpoints=(1, 2)) -> list[dict]:
    """Read the messages in arrival order, each with its payload, parsed record, crew rows and reject reason."""
    messages = []
    for endpoint in endpoints:
        for row in read_table_rows(
            data_dir, "queue_text" if endpoint == 1 else "queue_bytes"
        ):
            if row["body"]:
                text = (
                    row["body"]
                    if endpoint == 1
                    else row["body"].decode("utf-8", "replace")
                )
                record = parse_record(extract_payload(text))
                messages.append(
                    {
                        **row,
                        "endpoint": endpoint,
                        "message": text,
                        "payload": extract_payload(text),
                        "record": record,
                        "rows": crew_rows(record),
                        "reason": get_reject_reason(text),
                        "status": 1 if record else -1,
                    }
                )
    return sorted(messages, key=lambda message: (message["seq"], message["endpoint"]))


def rejected_messages(messages: list[dict]) -> list[dict]:
    return [
        {**message, "raw": message["message"]}
        for message in messages
        if message["reason"]
    ]


def get_merge_key(row: dict) -> tuple | None:
    key = tuple(row[name] for name in schema.KEY_COLUMNS)
    return key if all(key) else None


def merge(table: list[dict], writes) -> list[dict]:
    """Upsert (crew row, timestamp) pairs in order, flagging inserted and updated rows as ``written``."""
    table = [{**row, "written": False} for row in table]
    rows_by_key = defaultdict(list)
    for row in table:
        rows_by_key[get_merge_key(row)].append(row)
    for source_row, write_time in writes:
        key = get_merge_key(source_row)
        target_rows = rows_by_key[key] if key else []
        if not target_rows:
            table.append({"create_time": write_time})
            target_rows.append(table[-1])
        for row in target_rows:
            row.update(source_row, update_time=write_time, written=True)
    return table


def written_rows(table: list[dict]) -> list[dict]:
    return [row for row in table if row["written"]]


def feed_writes(messages: list[dict], write_time: datetime | None = None):
    return [
        (row, write_time or message["enqueued_at"])
        for message in messages
        for row in message["rows"]
    ]


def message_number(message_id: str | None) -> int | None:
    return int(message_id) if re.fullmatch("[0-9]{1,18}", message_id or "") else None


def valid_time(text: str | None) -> datetime | None:
    if not re.fullmatch(
        r"(19|20)\d\d-\d\d-\d\d \d\d:\d\d:[0-5]\d", text or "", re.ASCII
    ):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
    except ValueError:
        return None


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups
