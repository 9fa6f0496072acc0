import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def _session():
    from candela.session import local_session

    return local_session(cores=4, shuffle_partitions=4, app="candela-tests")


@pytest.fixture(scope="session")
def spark():
    yield _session()


@pytest.fixture(scope="session")
def tables():
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd datasets."""
    return os.environ["TEST_DATA_DIR"]
