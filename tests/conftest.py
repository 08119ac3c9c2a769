"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from halfstar.model.study import Study
from halfstar.operators.lookup import BROADCAST_SETTING
from tests import awkward
from tests.support import override_setting, start_session


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def data_dir():
    """Path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    """Path to a sample dataset large enough to train the models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def out_dir(tmp_path_factory):
    """Shared output directory, so sample-data tests reuse the same splits and fitted model."""
    return str(tmp_path_factory.mktemp("sample-out"))


@pytest.fixture(scope="session")
def study(spark, data_dir, out_dir):
    return Study.read(spark, data_dir, out_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to synthetic tables with hot keys, duplicates, nulls and extreme values."""
    return awkward.write_all_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcasting so that every lookup uses the code path for very large tables."""
    with override_setting(spark, BROADCAST_SETTING, "-1"):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    """Run a test once per lookup join strategy."""
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcasts")
