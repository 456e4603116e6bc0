import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from cohortmill.plans.refresh import RefreshConfig
from cohortmill.scores.catalogue import Catalogue
from cohortmill.session import (
    BROADCAST_BYTES_KEY,
    MIN_BLOCK_ROWS_KEY,
    temporary_settings,
)
from cohortmill.sources.catalog import TableTarget
from tests import building

# Short runs on small data don't benefit from the optimising JIT, large buffers or diagnostics.
# They do benefit from caching generated code, since the same plans run on several inputs.
TEST_SPARK_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "3g",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_sample_tables_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config(map=TEST_SPARK_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return get_sample_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return get_sample_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return building.write_tables(
        tmp_path_factory.mktemp("awkward"), **building.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return building.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def catalogue(spark):
    return Catalogue.from_table(building.table(spark, "subtests", building.SUBTESTS))


@pytest.fixture
def degrees(spark):
    return building.table(spark, "degrees", building.DEGREES)


@pytest.fixture
def target(tmp_path):
    return TableTarget(str(tmp_path / "warehouse"), f"db_{uuid.uuid4().hex}", "cohort")


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths (salted joins and groups split into blocks) on small data."""
    with temporary_settings(
        spark, {BROADCAST_BYTES_KEY: "-1", MIN_BLOCK_ROWS_KEY: "2"}
    ):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(plan_of, monkeypatch):
    """Capture the query plan of every DataFrame written to Parquet during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


@pytest.fixture
def config(tmp_path):
    config = RefreshConfig.for_environment(
        "dev", str(tmp_path), database=f"db_{uuid.uuid4().hex}"
    )
    lookup_path = Path(config.source_root, config.degrees_file)
    lookup_path.parent.mkdir(parents=True)
    lookup_path.write_text("education_level,description\n7,Doctor\n")
    return config
