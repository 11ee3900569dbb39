"""Library-specific Spark configuration, and a session builder tuned for the library's jobs."""

from pyspark.sql import SparkSession

from touchline.functions.values import ISO_DATE_FORMAT
from touchline.runtime import PAGES_PER_SCAN_BATCH, SCAN_BATCH_ROWS_CONF

SITE_URL_CONF = "spark.touchline.site"
DATE_FORMAT_CONF = "spark.touchline.dateFormat"
MAX_GROUP_ROWS_CONF = "spark.touchline.maxGroupRows"
KEY_FILTER_WORDS_CONF = "spark.touchline.keyFilterWords"
DATA_DIR_CONF = "spark.touchline.dataDir"
STORE_DIR_CONF = "spark.touchline.storeDir"

# Static settings, which can only be set before Spark starts.
LAUNCH_SETTINGS = {
    "spark.app.name": "touchline",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load has more distinct stages than the default cache size of 100, and streams rerun them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A page can be a megabyte, so the default of 4,096 rows per scan batch uses too much memory.
    SCAN_BATCH_ROWS_CONF: str(PAGES_PER_SCAN_BATCH),
    # Pages compress about 20x, so the default minimum split size of 4 MB is too much work for one task.
    "spark.sql.files.openCostInBytes": "256k",
    # Streams never drop late rows, so their state must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session, applying ``SQL_DEFAULTS`` for keys not set by ``overrides`` or the cluster."""
    spark = SparkSession.builder.config(
        map={**LAUNCH_SETTINGS, **(overrides or {})}
    ).getOrCreate()
    for key in SQL_DEFAULTS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, SQL_DEFAULTS[key])
    return spark


def get_site_url(spark: SparkSession) -> str:
    """Return the scheme and host of the statistics site that the pages were captured from."""
    return spark.conf.get(SITE_URL_CONF, "https://stats.example")


def get_date_format(spark: SparkSession) -> str:
    """Return the date format used on the site's schedule pages."""
    return spark.conf.get(DATE_FORMAT_CONF, ISO_DATE_FORMAT)


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group sent to one task. Larger groups are split, never truncated."""
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF, "500000"))


def get_key_filter_words(spark: SparkSession) -> int:
    """Return the maximum size, in 64-bit words, of a Bloom filter that is broadcast to prefilter a scan."""
    return int(spark.conf.get(KEY_FILTER_WORDS_CONF, "1000000"))
