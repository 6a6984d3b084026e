import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def documents(data_dir) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
