import pytest

from tests.helpers import setting


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Reduce parallelism, since the test tables are tiny and each partition costs a Python task."""
    with setting(spark, "spark.sql.leafNodeDefaultParallelism", "3"):
        with setting(spark, "spark.sql.shuffle.partitions", "3"):
            yield
