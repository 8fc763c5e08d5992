import contextlib
import os

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dialworth import presets
from dialworth.operators import joins, ranking
from dialworth.session import session_builder
from tests import odd_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        session_builder("dialworth-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
    )
    # Start outside the repository so Python workers cannot import the package, as on a cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("session")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Build a DataFrame from a DDL schema and rows; single-column tables take bare values."""

    def create_df(ddl, rows):
        schema = StructType.fromDDL(ddl)
        tuples = rows if len(schema) > 1 else [(value,) for value in rows]
        records = [dict(zip(schema.names, row, strict=True)) for row in tuples]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture(scope="session")
def small_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return odd_tables.write_all(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def few_trees(monkeypatch):
    """Use small ensembles with a high learning rate, since each tree level runs a Spark job."""
    n_trees = 8
    monkeypatch.setattr(presets, "FOREST_TREES", n_trees)
    for name in ("COMPARISON_BOOSTER", "SMALL_TREE_BOOSTER", "TUNED_BOOSTER"):
        settings = getattr(presets, name)._replace(n_trees=n_trees, learning_rate=0.9)
        monkeypatch.setattr(presets, name, settings)
    return n_trees


@pytest.fixture
def as_if_huge(monkeypatch):
    """Override the size thresholds so that small inputs use the large-input code paths."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(ranking, "ROWS_PER_SORT", -1)


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
