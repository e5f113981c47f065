"""Shared Spark fixtures and pytest hooks for running tests concurrently.

A single small query leaves most cores idle, so tests marked `background` are submitted to a thread pool at session
start and report their results when pytest reaches them. They may use their parameters, `tmp_path` and the fixtures
defined in this file.
"""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from lendgauge.session import SESSION_CONFIG

# Short queries gain nothing from the JVM's slow optimising compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)

RESULT_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=SESSION_CONFIG)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def in_background(item):
    return item.get_closest_marker("background") is not None


def pytest_collection_modifyitems(items):
    items.sort(key=in_background)


@pytest.fixture(scope="session", autouse=True)
def background_tests(request, tmp_path_factory):
    def resolve_argument(item, name):
        if hasattr(item, "callspec") and name in item.callspec.params:
            return item.callspec.params[name]
        return (
            tmp_path_factory.mktemp("case")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    pool = ThreadPoolExecutor(6)
    # Submit in reverse order because the training jobs are collected last and take longest.
    for item in filter(in_background, reversed(request.session.items)):
        kwargs = {
            name: resolve_argument(item, name)
            for name in inspect.signature(item.obj).parameters
        }
        item.stash[RESULT_FUTURE_KEY] = pool.submit(item.obj, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem):
    if RESULT_FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[RESULT_FUTURE_KEY].result()
    return True
