import pytest

from webloom.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="webloom-tests")
    yield session
