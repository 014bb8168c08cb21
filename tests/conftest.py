import os

import pytest

from starflow.session import local_session


def data_dir(scale: str) -> str:
    """A data set folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = local_session(4, "starflow-tests", str(tmp_path_factory.mktemp("shared")))
    s.conf.set("spark.sql.shuffle.partitions", "8")
    yield s
    s.stop()
