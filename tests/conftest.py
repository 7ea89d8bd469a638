import pytest
from hypothesis import HealthCheck, Phase, settings

from fareloom.session import build_session
from fareloom.sources.reader import FolderSources
from fareloom.warehouse.store import Warehouse
from tests.odd_fleet import EdgeCaseFleet
from tests.support import write_sources

# Each example runs a Spark job, so use a few deterministic examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # One JVM compiles thousands of small jobs, so enlarge the code cache and cap UI history.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small shuffles stay partitioned like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "ware house")


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("odd"), EdgeCaseFleet(seed=1).rows())


@pytest.fixture
def odd_sources(spark, odd_folder):
    return FolderSources(spark, odd_folder)
