"""Helpers for building inputs and comparing results."""

import io
import math
import zipfile
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.definitions import load_sql
from halfstar.session import build_session, temporary_settings
from halfstar.sources.tables import SCHEMAS

RATINGS_SCHEMA = SCHEMAS["ratings"]
MOVIES = SCHEMAS["movies"]

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    " -XX:ParallelGCThreads=2 -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=vfork"
)
_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
_DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def start_session():
    """Start a small local session with an unusual time zone to expose time zone dependence."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        # Checksum files would double the cost of the many tiny writes.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    spark = build_session("local[3]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def override_setting(spark, name, value):
    return temporary_settings(spark, {name: value})


def session_time_zone_args(spark):
    """Return CLI arguments that preserve the shared test session's time zone."""
    return [
        "--conf",
        f"spark.sql.session.timeZone={spark.conf.get('spark.sql.session.timeZone')}",
    ]


@contextmanager
def work_done(spark):
    """Collect a block's metrics: ``jobs``, records ``read`` and ``shuffled``, ``shuffled_bytes``."""
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark quickly evicts skipped stages from the status store.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage_data = context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            read=stage_data.inputRecords(), shuffled=stage_data.shuffleWriteRecords()
        )
        metrics.update(shuffled_bytes=stage_data.shuffleWriteBytes())
    metrics["jobs"] = len(job_ids)


def write_table(data_dir, name, rows, part=None, received_at=None):
    """Write an input table as one Parquet file or, given ``part``, add a part file to it."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    path = Path(data_dir) / f"{name}.parquet"
    if part is not None:
        path = path / f"part-{part:04d}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, schema)
    if received_at is not None:
        timestamps = pa.array(received_at, pa.timestamp("s", "UTC"))
        table = table.append_column(
            "received_at", timestamps.cast(pa.timestamp("us", "UTC"))
        )
    # Write to a hidden file and rename it so a running stream never sees a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(table, temp_path)
    temp_path.rename(path)


def zip_bytes(members, compression=zipfile.ZIP_DEFLATED):
    """Return the bytes of a zip archive built from (name, content) pairs."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def connect(data_dir):
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    # Subprocesses that only start a session import this module without DuckDB on their path.
    import duckdb

    connection = duckdb.connect()
    for name in (*SCHEMAS, "lineitem"):
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def run_sql_definition(data_dir, name):
    """Run a SQL definition against ``data_dir`` and return a pandas DataFrame."""
    return connect(data_dir).sql(load_sql(name)).df()


def assert_matches_sql(df, sql, connection):
    expected = connection.sql(sql)
    dtypes = [
        _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, dtypes, strict=True))
    assert_same_rows(df, expected.fetchall())


def assert_same_rows(df, expected):
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected, strict=True):
        assert len(left) == len(right) and all(map(_is_close, left, right)), (
            left,
            right,
        )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _is_close(found, wanted):
    if isinstance(found, float) and wanted is not None:
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return found == wanted


def _sort_key(row):
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [
        repr(round(float(value), 6) + 0.0) for value in row if isinstance(value, float)
    ]
