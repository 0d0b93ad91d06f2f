"""Discovery of tables and views in the session catalog, and resolution of view dependencies."""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import dropwhile, takewhile
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from snapledger.functions.sql import quoted
from snapledger.schemas import BASE_TABLE, VIEW
from snapledger.session import run_concurrently
from snapledger.sources.base import ObjectName
from snapledger.storage.files import FileSystem

# Query plan leaf nodes whose rows are determined by the query text alone.
_CONSTANT_LEAVES = {
    "CTERelationRef",
    "LocalRelation",
    "OneRowRelation",
    "Range",
    "UnionLoopRef",
}


class ObjectDependencies(NamedTuple):
    """The direct and transitive dependencies of an object's data.

    Attributes:
        definitions: The SQL text and creation time of each view, and the schema of each table.
        paths: The storage locations of those tables.
        complete: False if the object also reads a source that is not file-based, such as a remote database.
    """

    definitions: frozenset[str]
    paths: frozenset[str]
    complete: bool


@dataclass(frozen=True)
class CatalogObject:
    """A table or permanent view. For file-based tables, ``path`` is the location and ``layout`` the partition columns."""

    spark: SparkSession
    name: ObjectName
    table_type: str
    path: str | None
    layout: tuple[str, ...]

    def load(self) -> DataFrame:
        """Refresh and read the object. The session would otherwise reuse cached file listings from earlier reads."""
        df = self.spark.table(_qualified_name(self.name))
        for node in _nodes(df._jdf.queryExecution().analyzed()):
            if node.nodeName() == "LogicalRelation":
                node.refresh()
        self.spark.catalog.refreshTable(_qualified_name(self.name))
        return self.spark.table(_qualified_name(self.name))

    def inputs(self) -> ObjectDependencies:
        """Resolve dependencies from the analysed plan, including subqueries and other schemas. Reads no rows."""
        definitions = set()
        paths = set()
        is_complete = True
        for node in _nodes(
            self.spark.table(_qualified_name(self.name))
            ._jdf.queryExecution()
            .analyzed()
        ):
            node_type = node.nodeName()
            if node_type == "View":
                view = node.desc()
                definitions.add(
                    f"{view.qualifiedName()} {view.createTime()} {view.viewText()}"
                )
            elif node_type == "HiveTableRelation":
                definitions.add(node.schema().json())
                paths.add(
                    self.spark._jvm.org.apache.hadoop.fs.Path(
                        node.tableMeta().location()
                    ).toString()
                )
            elif (
                node_type == "LogicalRelation"
                and node.relation().getClass().getSimpleName() == "HadoopFsRelation"
            ):
                definitions.add(node.schema().json())
                paths.update(
                    path.toString()
                    for path in _items(node.relation().location().rootPaths())
                )
            elif node.children().isEmpty() and node_type not in _CONSTANT_LEAVES:
                is_complete = False
        existing_paths = (
            path for path in paths if FileSystem(self.spark, path).exists(path)
        )
        return ObjectDependencies(
            frozenset(definitions), frozenset(existing_paths), is_complete
        )


def discover(
    spark: SparkSession, schemas: Iterable[str], include: Collection[ObjectName] | None
) -> list[CatalogObject]:
    """List the tables and views in ``schemas``. If ``include`` is given, only those objects are inspected."""
    names = [
        (schema, table.tableName)
        for schema in schemas
        for table in spark.sql(f"SHOW TABLES IN {quoted(schema)}")
        .filter("NOT isTemporary")
        .toLocalIterator()
        if include is None or (schema, table.tableName) in include
    ]
    return run_concurrently(spark, lambda name: _describe_object(spark, name), names)


def _describe_object(spark: SparkSession, name: ObjectName) -> CatalogObject:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_qualified_name(name)}").collect()
    details = {row.col_name: row.data_type for row in rows}
    if details.get("Type") == VIEW:
        return CatalogObject(spark, name, VIEW, None, ())
    # The partition section has a title, a header row, and one row per column, terminated by an empty row.
    partition_info = takewhile(
        bool,
        dropwhile(
            lambda text: text != "# Partition Information", (row[0] for row in rows)
        ),
    )
    path = details.get("Location")
    existing_path = path if path and FileSystem(spark, path).exists(path) else None
    return CatalogObject(
        spark, name, BASE_TABLE, existing_path, tuple(partition_info)[2:]
    )


def _qualified_name(name: ObjectName) -> str:
    return ".".join(map(quoted, name))


def _nodes(plan: JavaObject) -> Iterator[JavaObject]:
    stack = [plan]
    while stack:
        yield (node := stack.pop())
        stack += [*_items(node.children()), *_items(node.subqueries())]


def _items(scala_seq: JavaObject) -> list[JavaObject]:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]
