"""Tests for the broadcast size limit."""

from types import SimpleNamespace

import pytest

from stashlens.llm.sides import BROADCAST_BYTES, broadcast_limit


@pytest.mark.parametrize(
    ("settings", "megabytes"),
    [
        ({}, 64),
        ({"spark.driver.memory": "750m", "spark.executor.memory": "32g"}, 64),
        ({"spark.driver.memory": "32G", "spark.executor.memory": "8192"}, 512),
        ({"spark.driver.memory": "1t", "spark.executor.memory": "200gb"}, 2048),
        ({BROADCAST_BYTES: "3g"}, 3072),
        ({BROADCAST_BYTES: "1048576"}, 1),
        ({BROADCAST_BYTES: "0"}, 0),
    ],
)
def test_limit_is_derived_from_smallest_heap_unless_configured(settings, megabytes):
    assert broadcast_limit(SimpleNamespace(conf=settings)) == megabytes << 20


def test_rejects_malformed_limit():
    with pytest.raises(ValueError, match="not a size"):
        broadcast_limit(SimpleNamespace(conf={BROADCAST_BYTES: "large"}))
