import os

import pytest

from auditsift.session import session_builder
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder(local_cores=6)
        .config(
            map={
                "spark.sql.shuffle.partitions": 3,
                "spark.driver.memory": "4g",
                "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
                "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
                # Results must not depend on the time zone. This one has a half-hour offset and a DST change within the data.
                "spark.sql.session.timeZone": "America/St_Johns",
            }
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables():
    """Return the directory containing the sample tables at three scale factors."""
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "Set TEST_DATA_DIR to the folder of the sample tables."
    )


@pytest.fixture(scope="session")
def data_dir(tables, tmp_path_factory):
    """Return a directory containing the smallest sample tables, with edge-case rows added to each."""
    output_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(f"{tables}/sf0.001", output_dir, seed=7)
    return str(output_dir)
