"""Tests for storing and compacting a high-volume feed."""

import random
from datetime import timedelta

from pyspark.sql.functions import col

from rosterwire import schema
from rosterwire.functions import xml
from rosterwire.operators import upsert
from rosterwire.plans import DEFAULT_CLOCK
from rosterwire.sinks import crew_table
from rosterwire.sinks.batches import Batch
from tests import model, traffic
from tests.compare import assert_same_rows, make_frame, rows_of

WRITES_SCHEMA = f"{schema.CREW_TABLE}, write_order ARRAY<BIGINT>"


def write(order: int, row: dict) -> dict:
    timestamps = dict.fromkeys(
        ["create_time", "update_time"], DEFAULT_CLOCK + timedelta(seconds=order)
    )
    return {
        **dict.fromkeys(schema.CREW_COLUMNS),
        **row,
        **timestamps,
        "write_order": [order],
    }


def test_large_compaction_shuffles_values_only_for_conflicting_messages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(crew_table, "_FEW_WRITES_BYTES", 0)
    table = crew_table.CrewTable(spark, str(tmp_path / "crew table"))
    existing = [write(i, traffic.make_wide_row(i)) for i in range(1000)]
    pending = [
        write(1000 + i, traffic.make_wide_row(i, post="new")) for i in range(990, 1990)
    ]
    table.commit(make_frame(spark, WRITES_SCHEMA, existing), Batch("feed", 0))
    table.compact()
    table.commit(make_frame(spark, WRITES_SCHEMA, pending), Batch("feed", 1))
    with traffic.measured(spark) as metrics:
        table.compact()
    assert_same_rows(table.read(), existing[:990] + pending, ignore=["create_time"])
    assert 0 < metrics["shuffled"] < len(pending) * traffic.VALUE_BYTES / 10


def test_large_compaction_applies_late_duplicate_and_null_key_writes_in_order(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(crew_table, "_FEW_WRITES_BYTES", 0)
    rng = random.Random(3)
    table = crew_table.CrewTable(spark, out_dir)
    writes = [
        write(
            order,
            traffic.make_wide_row(
                rng.randrange(300), id_no=rng.choice(["A", "B", None]), post=str(order)
            ),
        )
        for order in range(600)
    ]
    for batch_id in range(2):
        table.commit(
            make_frame(spark, WRITES_SCHEMA, writes[batch_id::2]),
            Batch("feed", batch_id),
        )
        table.compact()
    key_groups = model.group_by(
        writes, lambda row: (row["messagesequenceid"], row["id_no"] or row["post"])
    ).values()
    assert_same_rows(
        table.read(),
        [{**rows[-1], "create_time": rows[0]["create_time"]} for rows in key_groups],
    )


def test_materialized_keys_are_split_across_files(spark, monkeypatch):
    monkeypatch.setattr(upsert, "_KEYS_PER_FILE", 10)
    writes_df = make_frame(
        spark, WRITES_SCHEMA, [write(i, traffic.make_wide_row(i)) for i in range(50)]
    )
    table_df = writes_df.withColumn("first_order", col("write_order")).coalesce(1)
    assert (
        len(upsert.upsert_in_any_order(table_df, writes_df, eager=True).inputFiles())
        == 5
    )


def test_parse_plain_members_extracts_exact_values(spark):
    members_xml = (
        "<PolitInfo>\n<Fxw_Id>1</Fxw_Id><Post> &amp;lt;$1\\&lt;&gt;&quot;&apos; </Post>\n<Id_No>🛫</Id_No></PolitInfo>"
        "<PolitInfo></PolitInfo> <PolitInfo><Post/><Id_No> </Id_No><Posting>new</Posting></PolitInfo>"
    )
    header = "<SysInfo></SysInfo><FlightInfo><Post>none</Post></FlightInfo>"
    rows = [
        (f"<Roster>{header}<CrewInfo>{crew}</CrewInfo></Roster>",)
        for crew in (members_xml, "")
    ]
    payloads_df = make_frame(spark, "payload STRING", rows).filter(
        xml.is_plain_layout(col("payload"))
    )
    actual = rows_of(
        payloads_df.select(
            xml.parse_plain_members(col("payload"), ["id_no", "post"]).alias("members")
        )
    )
    expected = [
        {"post": " &lt;$1\\<>\"' ", "id_no": "🛫"},
        {"post": "", "id_no": ""},
        {"post": "", "id_no": " "},
    ]
    assert [row["members"] for row in actual] == [expected, []]
