"""Read-only Spark SQL over the marts."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from aerolake.functions.parsing import json_object
from aerolake.operators.joins import union_batches
from aerolake.plans.marts.store import FLIGHTS_CURRENT, MARTS, MartStore
from aerolake.session import map_concurrently, new_scratch_path
from aerolake.sources.keyed_table import TableLayout

MAX_ROWS = 500

DATABASE = "flights"
LATEST_FLIGHTS_VIEW = "flights_in_newest_run"
VIEWS = (*(mart.name for mart in MARTS), LATEST_FLIGHTS_VIEW)

EXTERNAL_CODE_PATTERN = re.compile(
    r'"class":"[\w.]+\.(ScriptTransformation|CallMethodViaReflection|TryReflect)"'
)


def register_mart_views(
    marts: MartStore,
    layouts: Iterable[TableLayout] = MARTS,
    database: str | None = None,
) -> None:
    """Register marts as session-scoped temporary views, or as persistent views in ``database`` if given.

    Each query sees the latest version of every row written before it. Re-registering does not modify stored data.
    ``flights_in_newest_run`` filters the current-flights mart to the aircraft updated in the latest run.
    """
    spark, layouts = marts.spark, list(layouts)
    view_type, prefix = (
        ("VIEW", f"`{database}`.") if database else ("TEMPORARY VIEW", "")
    )
    if database:
        # The database holds only views. Dropping it deletes its location, so keep that separate from the mart data.
        location = new_scratch_path(spark, "database")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {{folder}}",
            folder=location,
        )
    for mart, query in zip(
        layouts, map_concurrently(spark, lambda mart: marts[mart].as_sql(), layouts)
    ):
        view = prefix + mart.name
        spark.sql(f"CREATE OR REPLACE {view_type} {view} AS {query}")
        if mart is FLIGHTS_CURRENT:
            in_last_run = f"updated_at = (SELECT max(updated_at) FROM {view})"
            spark.sql(
                f"CREATE OR REPLACE {view_type} {prefix}{LATEST_FLIGHTS_VIEW} AS SELECT * FROM {view} WHERE {in_last_run}"
            )


def list_tables(spark: SparkSession) -> DataFrame:
    """Return one row of catalog metadata per column of each registered mart, with the mart's row count."""

    def describe_mart(mart: TableLayout) -> DataFrame:
        view = spark.table(mart.name)
        columns = [
            struct(
                lit(field.name).alias("column_name"),
                lit(column_no).alias("column_no"),
                lit(field.dataType.simpleString()).alias("data_type"),
                lit(field.name in mart.key).alias("is_key"),
            )
            for column_no, field in enumerate(view.schema, start=1)
        ]
        row_count_df = view.agg(count("*").alias("table_rows"))
        return row_count_df.select(
            lit(mart.name).alias("table_name"), inline(array(*columns)), "table_rows"
        )

    return union_batches(*map(describe_mart, MARTS))


def run_read_only_query(
    spark: SparkSession, text: str, database: str = DATABASE
) -> DataFrame:
    """Run ``text`` if it is a single read-only query over the marts; otherwise raise before executing anything.

    Validation uses Spark's query parser, because checking the first keyword would miss ``WITH ... INSERT``.
    File reads, other tables, variable substitution, external scripts and Java method calls are also rejected.
    """
    query = text.strip().rstrip("; \t\r\n")
    if "${" in query:
        raise PermissionError("A query may not use variables")
    parsed_plan = spark._jsparkSession.sessionState().sqlParser().parseQuery(query)
    for name in _extract_table_names(json.loads(parsed_plan.toJSON())):
        # An unqualified name that is not in the catalog can only resolve to a CTE.
        is_cte = re.fullmatch(r"\w+", name) and not spark.catalog.tableExists(
            f"`{name}`"
        )
        if not is_cte and name.lower().removeprefix(f"{database}.") not in VIEWS:
            raise PermissionError(f"A query may read only the marts, and not {name}")
    result_df = spark.sql(query)
    if EXTERNAL_CODE_PATTERN.search(
        result_df._jdf.queryExecution().analyzed().toJSON()
    ):
        raise PermissionError("A query may not call programs or Java methods")
    return result_df


def run_sql(spark: SparkSession, text: str, max_rows: int = MAX_ROWS) -> str:
    """Return a read-only query's first ``max_rows`` as a JSON array, or ``{"error": ...}`` on rejection or failure."""
    try:
        rows = (
            run_read_only_query(spark, text)
            .limit(max_rows)
            .select(json_object("*"))
            .collect()
        )
    except (PySparkException, Py4JJavaError, PermissionError) as error:
        message = (
            error.java_exception.getMessage()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        return json.dumps(
            {"error": (message or type(error).__name__).strip().partition("\n")[0]}
        )
    return "[" + ",".join(row[0] for row in rows) + "]"


def _extract_table_names(node: object) -> Iterator[str]:
    """Recursively yield the dot-separated table names in the JSON representation of a parsed query plan."""
    if isinstance(node, dict):
        node_type = str(node.get("class")).rpartition(".")[2]
        if node_type == "PlanWithUnresolvedIdentifier":
            raise PermissionError("A query may not compute the name of a table")
        if node_type == "UnresolvedRelation":
            yield node["multipartIdentifier"][1:-1].replace(", ", ".")
        node = list(node.values())
    if isinstance(node, list):
        for child in node:
            yield from _extract_table_names(child)
