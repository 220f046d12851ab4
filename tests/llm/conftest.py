"""Fixtures shared by the text operator tests."""

import pytest


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins so small tables use the same join strategy as large ones."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
