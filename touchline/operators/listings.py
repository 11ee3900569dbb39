"""Extract the relay hosts available to a fetcher from captured listing pages. No host is contacted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from touchline.functions import addresses, tables
from touchline.functions.values import to_integer
from touchline.operators import grids
from touchline.sources import html

# Listing table headers, the flag value that marks a usable host, and the number of hosts a fetcher tries.
HOST, PORT, FLAG = "IP Address", "Port", "Https"
DEFAULT_FLAG_VALUE = "yes"
MAX_HOSTS_PER_PAGE = 50


def extract_flagged_hosts(
    pages: DataFrame,
    limit: int | None = None,
    flag: str = FLAG,
    value: str = DEFAULT_FLAG_VALUE,
) -> DataFrame:
    """Return the host and port of rows whose ``flag`` column equals ``value``, indexed by ``pos``, up to ``limit`` per page."""
    flagged_rows = grids.filter_flagged_rows(grids.data_rows(), flag, value)
    if limit is not None:
        flagged_rows = F.slice(flagged_rows, 1, limit)
    parsed_tables = html.extract_table_rows(pages.select("page_id", "html"))
    listings = parsed_tables.withColumn(
        "positions", tables.header_positions(sorted({HOST, PORT, flag}))
    )
    host, port = (
        tables.value_by_header(col("relay.row"), header) for header in (HOST, PORT)
    )
    return grids.explode_with_position(listings, flagged_rows, "pos", "relay").select(
        "page_id",
        "pos",
        "relay.row_no",
        host.alias("host"),
        to_integer(port).alias("port"),
    )


def with_endpoints(hosts: DataFrame) -> DataFrame:
    """Add each host's ``endpoint`` address, which is null if the host or port is missing."""
    return hosts.withColumn("endpoint", addresses.endpoint(col("host"), col("port")))
