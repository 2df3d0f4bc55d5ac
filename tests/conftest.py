"""Shared fixtures for the Spark session and input datasets."""

import os
import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from docmart.session import open_session
from docmart.sources.store import Store
from tests.support.odd_tables import write_edge_case_tables, write_tables

# "made-up" and "empty" are generated by the tests; any other name is a directory in TEST_DATA_DIR.
TABLE_SETS = os.environ.get("TEST_TABLE_SETS", "sf0.001,made-up").split(",")


@pytest.fixture(scope="session")
def spark():
    session = open_session(
        "docmart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(folder, seed=int(os.environ.get("TEST_SEED", "1")))
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-tables")
    write_tables(folder, {})
    return str(folder)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session", params=TABLE_SETS)
def data_dir(request, odd_dir, empty_dir):
    generated_dirs = {"made-up": odd_dir, "empty": empty_dir}
    return generated_dirs.get(request.param) or os.path.join(
        os.environ["TEST_DATA_DIR"], request.param
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every table written during a test."""
    plans = []

    def with_plan_capture(write):
        def wrapper(writer, *args, **kwargs):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            return write(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans


@pytest.fixture
def cost_of(spark):
    """Return a function that runs a job and reports its input and shuffle write record counts."""
    sc = spark.sparkContext

    def measure(job):
        group_id = uuid.uuid4().hex
        tracker = sc.statusTracker()
        jvm_context = sc._jsc.sc()
        sc.setLocalProperty("spark.jobGroup.id", group_id)
        try:
            job()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        jvm_context.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
        # Spark may already have evicted skipped stages from its status store.
        stage_ids = filter(
            tracker.getStageInfo,
            {stage_id for info in jobs for stage_id in info.stageIds},
        )
        stages = list(map(jvm_context.statusStore().lastStageAttempt, stage_ids))
        return SimpleNamespace(
            read=sum(stage.inputRecords() for stage in stages),
            shuffled=sum(stage.shuffleWriteRecords() for stage in stages),
        )

    return measure
