"""Shared fixtures. Set ``TEST_DATA_DIR`` to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from macropanel import build_session
from macropanel.operators import joins
from tests.odd_tables import write_edge_case_tables
from tests.support import session_options


def samples(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths: no broadcasts, no partition coalescing, and hot key splitting."""
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 5)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
    }
    with session_options(spark, options):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return samples("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return samples("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
