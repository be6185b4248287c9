"""SparkSession helpers for tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from troygram import build_session

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def start_session(base_dir: Path) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone far from UTC whose DST changes skipped midnight. Results must not depend on it.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={base_dir}",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
    }
    return build_session("local[*]", settings)


@contextmanager
def settings_changed(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``df.explain(mode)`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )
