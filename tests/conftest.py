import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import make_edge_case_tables
from tests.rows import write_input_tables
from tokenwharf.plans.site import Site, set_up
from tokenwharf.session import build_session, overridden
from tokenwharf.sources.storage import generate_unique_name
from tokenwharf.sources.tables import InputTables

# The tests run thousands of tiny jobs, for which the optimising JIT compiler costs more time than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=0)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def without_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast so small tables use the large-table plans: shuffle joins with salted hot keys."""
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def make_site(spark: SparkSession, tmp_path: Path) -> Callable[..., Site]:
    """Return a factory that sets up a site from input tables and seeds its target with `loaded_transfers`."""

    def create_site(**tables: list[dict]) -> Site:
        name = generate_unique_name("site")
        sources = InputTables(
            spark, write_input_tables(tmp_path / name / "sources", **tables)
        )
        site = Site(
            sources, str(tmp_path / name), namespace=name, retry_delay_seconds=0
        )
        set_up(site)
        if tables.get("loaded_transfers"):
            with site.target.change() as change:
                change.append(sources.loaded())
        return site

    return create_site
