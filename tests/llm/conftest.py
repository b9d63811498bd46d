import pytest

from tests.support import get_sample_folder


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_folder("sf0.01")
