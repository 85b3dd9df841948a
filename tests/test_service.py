"""Tests for the feed service: configuration, sources, stops and restarts, the supervisor and the CLI."""

import threading
import time
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest

from rosterwire import cli, files, schema
from tests import model, samples

EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "examples" / "feed.toml"


def _make_incomplete_key_message(seq: int, staff_code: str) -> dict:
    """Build a message whose row has an incomplete key, so a replayed write would appear as a duplicate."""
    return samples.make_message(seq, str(seq), [{"staff_code": staff_code}])


def _wait_for(condition, timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "waited in vain"
        time.sleep(0.1)


def test_cli_parses_typed_options_and_requires_an_output():
    args = cli.build_parser().parse_args(
        ["run", "crew_table_as_of", "data", "--as-of", "2024-02-01"]
    )
    assert args.as_of == datetime(2024, 2, 1, tzinfo=UTC)
    with pytest.raises(SystemExit):
        cli.main(["run", "last_write_wins", "data"])


def test_cli_requires_user_supplied_salt_for_masking():
    with pytest.raises(SystemExit):
        cli.main(["run", "masked_crew_export", "data", "--show", "1"])
