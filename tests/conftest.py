import pytest

from lureline.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.brute_force import ExpectedResults
from tests.support import get_sample_folder


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,awkward",
        help="table sets to check whole jobs on: folders of TEST_DATA_DIR, or 'awkward' for those the tests build",
    )


def pytest_generate_tests(metafunc):
    if "table_set" in metafunc.fixturenames:
        metafunc.parametrize(
            "table_set",
            metafunc.config.getoption("--tables").split(","),
            scope="session",
        )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST and small Arrow batches to expose bugs that depend on either.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def data_dir(table_set, awkward_dir):
    return awkward_dir if table_set == "awkward" else get_sample_folder(table_set)


@pytest.fixture(scope="session")
def truth(data_dir):
    return ExpectedResults(data_dir)
