"""Fixtures shared by all tests."""

import pytest

from stashlens.session import build_session
from stashlens.sources.files import Location
from tests import odd_tables
from tests.support import ALL_TABLES, Stopped, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.maxMetadataStringLength": "1000",
        # Use a zone with daylight saving to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("stashlens-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(ALL_TABLES, ()))


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Fail the next commit to a path containing a given substring, after its data is written."""
    create_text = Location.create_text
    move_to = Location.move_to
    crash_patterns = []

    def create_or_crash(location, text):
        if crash_patterns and crash_patterns[0] in str(location):
            raise Stopped(crash_patterns.pop())
        create_text(location, text)

    def move_or_crash(location, path):
        if crash_patterns and crash_patterns[0] in path:
            raise Stopped(crash_patterns.pop())
        move_to(location, path)

    monkeypatch.setattr(Location, "create_text", create_or_crash)
    monkeypatch.setattr(Location, "move_to", move_or_crash)
    return crash_patterns.append
