import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import product
from pathlib import Path

import pytest

from shelfledger.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import EXTREME_AMOUNTS, write_raw_tables

_OUTCOME = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("shelfledger tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark):
    """A session that forces large-table query plans on small inputs: no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def extreme_dir(spark, tmp_path_factory) -> str:
    """Tables with each extreme value in every amount column, once for a unique product and once for a shared one."""
    amount_columns = {
        "sales": ("sales_dollars", "sales_price"),
        "purchases": ("purchase_price", "dollars"),
        "invoices": ("dollars", "freight"),
        **dict.fromkeys(
            ("prices", "begin_inventory", "end_inventory", "price_updates"), ("price",)
        ),
    }
    tables = {name: [{}] for name in amount_columns}
    for row_id, (amount, is_shared) in enumerate(
        product(EXTREME_AMOUNTS, (True, False)), start=2
    ):
        keys = {
            "brand": 1 if is_shared else row_id,
            "po_number": row_id,
            "inventory_id": str(row_id),
            "update_id": row_id,
        }
        for name, columns in amount_columns.items():
            tables[name].append(
                keys
                | dict.fromkeys(columns, amount if name == "sales" else repr(amount))
            )
    return write_raw_tables(tmp_path_factory.mktemp("extreme"), **tables)


@pytest.fixture
def raw_dir(spark, tmp_path_factory) -> Callable[..., str]:
    """A factory that writes raw tables to a temporary folder, with rows given as overrides of a default row."""
    return lambda **tables: write_raw_tables(tmp_path_factory.mktemp("raw"), **tables)


@pytest.fixture
def side_by_side(request) -> Callable[[Callable], None]:
    """Run a check concurrently for all selected cases of a parametrized test and report the current case's outcome.

    Small Spark jobs spend most of their time in query planning, which leaves the other cores idle.
    """

    def run(check: Callable) -> None:
        if _OUTCOME not in request.node.stash:
            with ThreadPoolExecutor(5) as pool:
                for case in request.session.items:
                    if case.function is request.function:
                        case.stash[_OUTCOME] = pool.submit(
                            check, **case.callspec.params
                        )
        request.node.stash[_OUTCOME].result()

    return run
