import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from tickwatch.session import build_session

    s = build_session(
        "local[4]", shuffle_partitions=4, app="tickwatch-tests", checkpoint_dir=str(tmp_path_factory.mktemp("checkpoints"))
    )
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")
