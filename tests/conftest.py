"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from taxonloom.schemas import LANDED_TABLES
from taxonloom.session import build_session
from taxonloom.sources.landing import Landing
from tests.builders import land_file
from tests.damage import write_corrupted_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local SparkSession in a time zone far from UTC to expose time zone bugs."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "10g",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    """Return the path to the medium-sized sample tables."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def damaged_data_dir(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of ``data_dir`` with nulls, empty values and duplicates added."""
    output_dir = tmp_path_factory.mktemp("damaged")
    write_corrupted_copy(Path(data_dir), output_dir)
    return str(output_dir)


@pytest.fixture
def frame(spark: SparkSession) -> Callable[[str, list], DataFrame]:
    """Return a DataFrame factory taking a DDL schema or landed table name, and tuples or dicts."""

    def create_df(schema_or_table: str, rows: list) -> DataFrame:
        schema = LANDED_TABLES.get(schema_or_table) or StructType.fromDDL(
            schema_or_table
        )
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def land(spark: SparkSession, tmp_path: Path) -> Callable[..., Landing]:
    """Return a function that appends rows to a landing zone whose tables all start empty."""
    landing_dir = tmp_path / "landing"
    for table in LANDED_TABLES:
        land_file(landing_dir, table, [])

    def append_rows(**tables: list[dict]) -> Landing:
        for table, rows in tables.items():
            land_file(landing_dir, table, rows)
        return Landing(spark, str(landing_dir))

    return append_rows
