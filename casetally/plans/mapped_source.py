"""Run the reports on another system's tables by mapping them to the case schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from casetally.operators.backlog import monthly_backlog
from casetally.operators.cases import build_cases
from casetally.plans.shared_sql import build_months_cte
from casetally.sources.tables import table_path


@dataclass(frozen=True)
class MappedTable:
    """A source table and a mapping from target column names to SQL expressions."""

    name: str
    columns: Mapping[str, str]

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        source_df = spark.read.parquet(table_path(data_dir, self.name))
        return source_df.select(
            *[
                expr(source_expr).alias(target_col)
                for target_col, source_expr in self.columns.items()
            ]
        )


@dataclass(frozen=True)
class CaseSource:
    """The table mappings for a source system's case data.

    `headers` must provide case_id, opened_on and status, and `activity` case_id and activity_on.
    `dimensions` are joined in order; each join key comes from the headers or an earlier dimension.
    """

    headers: MappedTable
    activity: MappedTable
    closed_statuses: Sequence[str]
    dimensions: Sequence[tuple[MappedTable, str]] = ()

    def read_cases(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return build_cases(
            self.headers.read(spark, data_dir),
            self.activity.read(spark, data_dir),
            [
                (table.read(spark, data_dir), join_key)
                for table, join_key in self.dimensions
            ],
            self.closed_statuses,
        )


# Each order maps to a case. A fulfilled order's closing date is its latest ship date.
ORDERS = CaseSource(
    headers=MappedTable(
        "orders",
        {
            "case_id": "o_orderkey",
            "opened_on": "date(o_orderdate)",
            "status": "o_orderstatus",
            "customer": "o_custkey",
        },
    ),
    activity=MappedTable(
        "lineitem", {"case_id": "l_orderkey", "activity_on": "date(l_shipdate)"}
    ),
    closed_statuses=("F",),
    dimensions=(
        (
            MappedTable("customer", {"customer": "c_custkey", "nation": "c_nationkey"}),
            "customer",
        ),
        (
            MappedTable(
                "nation", {"nation": "n_nationkey", "region_id": "n_regionkey"}
            ),
            "nation",
        ),
        (
            MappedTable("region", {"region_id": "r_regionkey", "region": "r_name"}),
            "region_id",
        ),
    ),
)


def mapped_source_report(
    spark: SparkSession,
    data_dir: str,
    source: CaseSource = ORDERS,
    by: Sequence[str] = ("region",),
) -> DataFrame:
    """Run the backlog report on a mapped source, by default sales orders per customer region."""
    return monthly_backlog(
        source.read_cases(spark, data_dir), source.closed_statuses, by
    )


MAPPED_SOURCE_REPORT_SQL = f"""
WITH usable AS (
    SELECT r_name AS region, date_trunc('month', o_orderdate) AS opened_in,
        CASE WHEN o_orderstatus = 'F' THEN date_trunc('month', shipped_at) END AS closed_in
    FROM orders
    LEFT JOIN (SELECT l_orderkey, max(l_shipdate) AS shipped_at FROM lineitem GROUP BY ALL)
        ON l_orderkey = o_orderkey
    LEFT JOIN customer ON c_custkey = o_custkey
    LEFT JOIN nation ON n_nationkey = c_nationkey
    LEFT JOIN region ON r_regionkey = n_regionkey
    WHERE o_orderdate IS NOT NULL
        AND (o_orderstatus IS DISTINCT FROM 'F' OR shipped_at::DATE >= o_orderdate::DATE)
),
{build_months_cte("opened_in", "coalesce(closed_in, opened_in)", "usable")}
SELECT month, region, count(*) FILTER (opened_in = month) AS n_opened,
    count(*) FILTER (closed_in = month) AS n_closed,
    count(*) FILTER (opened_in <= month AND coalesce(closed_in > month, true)) AS n_backlog
FROM (SELECT *, unnest((SELECT list(month) FROM months)) AS month FROM usable)
GROUP BY month, region
"""
