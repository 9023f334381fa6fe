import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from gageledger.catalog import QUERIES
from gageledger.operators.skew import HOT_ROWS_SETTING
from gageledger.schemas import Table
from gageledger.store import Store
from tests.odd_data import EdgeCaseGenerator, arrow_table, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    # The tests run thousands of tiny Spark jobs, so the JVM is tuned to start them quickly.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", jvm_options)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _create_stress_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    session.conf.set(HOT_ROWS_SETTING, "5")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark) -> SparkSession:
    """Return a session that simulates large tables by disabling auto-broadcast and lowering the hot key threshold."""
    return _create_stress_session(spark)


@pytest.fixture
def unreliable_spark(strained_spark, monkeypatch):
    """Yield a session in which every write task fails on its first attempt, after emitting its last row."""
    dataframe_cls = type(strained_spark.range(0))
    get_writer = dataframe_cls.write.fget

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("This loss of an executor is made up for the test.")

    def get_flaky_writer(df):
        return get_writer(
            df.mapInArrow(fail_first_attempt, df.schema)
            if df.sparkSession is strained_spark
            else df
        )

    monkeypatch.setattr(dataframe_cls, "write", property(get_flaky_writer))
    strained_spark.sparkContext.setLogLevel("OFF")
    yield strained_spark
    strained_spark.sparkContext.setLogLevel("ERROR")


@pytest.fixture(scope="session")
def sample_dataset() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.01.",
            returncode=pytest.ExitCode.USAGE_ERROR,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def datasets(tmp_path_factory, sample_dataset) -> dict[str, str]:
    return {
        "sample": sample_dataset,
        "odd": write_dataset(
            tmp_path_factory.mktemp("odd"), EdgeCaseGenerator(1).tables()
        ),
        "empty": write_dataset(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="session")
def result(request, spark, datasets):
    """Provide `result(query, dataset)`, which returns a cached query result. The "odd" dataset uses a stress session.

    The queries that the selected tests are parametrized with are submitted up front and run concurrently.
    """
    futures: dict[tuple[str, str], Future] = {}
    pool = ThreadPoolExecutor(6)

    def run_query(query: str, dataset: str) -> pa.Table:
        session = (
            _create_stress_session(spark) if dataset == "odd" else spark.newSession()
        )
        return QUERIES[query](session, datasets[dataset]).toArrow()

    def submit_query(query: str, dataset: str) -> Future:
        if (query, dataset) not in futures:
            futures[query, dataset] = pool.submit(run_query, query, dataset)
        return futures[query, dataset]

    for item in request.session.items:
        parameters = item.callspec.params if hasattr(item, "callspec") else {}
        if {"query", "dataset"} <= parameters.keys():
            submit_query(parameters["query"], parameters["dataset"])
    yield lambda query, dataset: submit_query(query, dataset).result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def frame(spark):
    """Provide `frame(table, rows)`, which builds a table's DataFrame from dicts. Missing columns are null."""

    def create_df(table: Table, rows: list[dict]) -> DataFrame:
        return spark.createDataFrame(arrow_table(table, rows), table.schema)

    return create_df
