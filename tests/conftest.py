import pytest

from ebbline.plans.outputs import Outputs
from ebbline.session import build_session
from tests import books
from tests.support import get_sample_data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.hadoop.fs.viewfs.mounttable.far.link./store": (
                tmp_path_factory.getbasetemp().as_uri()
            ),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def scattered(settings):
    """Disable partition coalescing and auto-broadcast joins to mimic execution at scale."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(scope="session")
def remote(tmp_path_factory):
    """Return a function that maps a temporary path to a ViewFs URI that only Hadoop can open."""
    return (
        lambda path: f"viewfs://far/store/{path.relative_to(tmp_path_factory.getbasetemp())}"
    )


@pytest.fixture(params=["mounted", "remote"])
def address(request, remote):
    """Return a temporary path formatter, parametrized over local paths and `remote` URIs."""
    return remote if request.param == "remote" else str


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def sample():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_sample():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_sample():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **books.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def brief(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("brief"), **books.make_short_history_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
