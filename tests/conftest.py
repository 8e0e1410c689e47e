import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import data_folder, start_spark


@pytest.fixture(scope="session")
def spark():
    return start_spark()


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(spark, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(params=[True, False], ids=["sample", "odd"])
def learnable(request) -> bool:
    """Whether ``folder`` holds the sample tables. The edge-case tables have no learnable signal."""
    return request.param


@pytest.fixture
def folder(learnable, odd_folder) -> str:
    return data_folder("sf0.01") if learnable else odd_folder
