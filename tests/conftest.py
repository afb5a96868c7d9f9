import json
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession

from kvitto.session import configure

DAY_MS = 86_400_000


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="kvitto-tests-")
    session = (SparkSession.builder.master("local[4]").appName("kvitto-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.checkpoint.dir", scratch)
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def ms(day: str) -> int:
    """Epoch milliseconds of midnight UTC on an ISO date."""
    return int(datetime.fromisoformat(day).replace(tzinfo=timezone.utc).timestamp() * 1000)


def landed(spark, folder: str, feeds: dict[str, list[tuple[str, str, object]]]) -> str:
    """Write landed feed tables: each entry is (src_file, landed_at ISO, body),
    where a dict body is serialised as JSON and a str body is kept as is."""
    names = {"receipts": "receipt_docs", "users": "user_docs", "brands": "brand_docs"}
    for collection in names:
        rows, counters = [], {}
        for src, at, body in feeds.get(collection, []):
            counters[src] = counters.get(src, 0) + 1
            text = body if isinstance(body, str) else json.dumps(body)
            when = datetime.fromisoformat(at).replace(tzinfo=timezone.utc)
            rows.append((src, counters[src], when, text))
        df = spark.createDataFrame(rows, "src_file string, line_no bigint, landed_at timestamp, body string")
        df.write.mode("overwrite").parquet(f"{folder}/{names[collection]}.parquet")
    return folder
