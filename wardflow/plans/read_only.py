"""Validate that a SQL statement is read-only and references only the allowed views.

Validation runs on the unresolved logical plan from Spark's own parser, before analysis or execution.
"""

from collections.abc import Collection, Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Allowlist of logical plan nodes that only select, combine, aggregate or sort rows.
_READ_ONLY_PLAN_NODES = frozenset(
    """Aggregate Distinct Except Filter Generate GlobalLimit Intersect Join LateralJoin LocalLimit LocalRelation Offset
    OneRowRelation Pivot Project Sort SubqueryAlias Union Unpivot UnresolvedHaving UnresolvedInlineTable
    UnresolvedRelation UnresolvedSubqueryColumnAliases UnresolvedWith WithWindowDefinition""".split()
)
# Built-in functions that can invoke arbitrary Java methods.
_REFLECTION_FUNCTIONS = frozenset(["java_method", "reflect", "try_reflect"])


def require_read_only(
    spark: SparkSession, statement: str, allowed_views: Collection[str] = ()
) -> None:
    """Raise ValueError unless the statement only reads `allowed_views` and calls only safe built-in functions."""
    if "${" in statement:
        raise ValueError("Not allowed in a query of the views: variables")
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
    _PlanInspector(spark).inspect(plan, frozenset(allowed_views))


class _PlanInspector:
    def __init__(self, spark: SparkSession):
        load_class = spark._jvm.java.lang.Class.forName
        self._plan = load_class(
            "org.apache.spark.sql.catalyst.plans.logical.LogicalPlan"
        )
        self._collection = load_class("scala.collection.Iterable")
        self._record = load_class("scala.Product")
        builtin_registry = (
            spark._jvm.org.apache.spark.sql.catalyst.analysis.FunctionRegistry.builtin()
        )
        self._functions = (
            set(builtin_registry.listFunction().mkString(" ").split())
            - _REFLECTION_FUNCTIONS
        )
        self._fold = (
            str if spark.conf.get("spark.sql.caseSensitive") == "true" else str.lower
        )

    def inspect(self, node: JavaObject, allowed_tables: frozenset[str]) -> None:
        """Validate a node recursively. `allowed_tables` contains the allowed views and the CTEs in scope."""
        node_type = node.getClass().getSimpleName()
        if violation := self._refusal(node, node_type, allowed_tables):
            raise ValueError(f"Not allowed in a query of the views: {violation}")
        if node_type == "UnresolvedWith":
            for cte in self._members(node.cteRelations()):
                self.inspect(cte, allowed_tables)
                allowed_tables |= {self._fold(cte.productElement(0))}
            self.inspect(node.child(), allowed_tables)
        else:
            for member in self._members(node):
                self.inspect(member, allowed_tables)

    def _refusal(
        self, node: JavaObject, node_type: str, allowed_tables: frozenset[str]
    ) -> str | None:
        if node_type == "UnresolvedRelation":
            name = node.multipartIdentifier()
            return (
                None
                if name.size() == 1 and self._fold(name.head()) in allowed_tables
                else f"the table {node.tableName()}"
            )
        if node_type in ("UnresolvedFunction", "UnresolvedGenerator"):
            name = (
                node.nameParts().mkString(".")
                if node_type == "UnresolvedFunction"
                else node.name().unquotedString()
            )
            return None if name.lower() in self._functions else f"the function {name}"
        if node_type.endswith("WithUnresolvedIdentifier"):
            return "IDENTIFIER"
        return (
            node_type
            if node_type not in _READ_ONLY_PLAN_NODES and self._plan.isInstance(node)
            else None
        )

    def _members(self, node: JavaObject) -> Iterator[JavaObject]:
        """Yield all JVM object fields, since some nodes store expressions and subqueries outside their children."""
        if self._collection.isInstance(node):
            members = node.iterator()
        elif self._record.isInstance(node):
            members = node.productIterator()
        else:
            return
        while members.hasNext():
            if isinstance(member := members.next(), JavaObject):
                yield member
