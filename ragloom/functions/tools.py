"""Register agent tools as typed functions that can be called from SQL."""

import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ragloom.validation import require_identifier, require_non_blank

log = logging.getLogger(__name__)

_SQL_TYPES = {
    str: "string",
    int: "bigint",
    float: "double",
    bool: "boolean",
    bytes: "binary",
}


@dataclass(frozen=True)
class Tool:
    """A named function with SQL types. ``body`` is a SQL expression over the parameters, or a Python function.

    Prefer a SQL body where possible: it is inlined into the calling query and runs in the JVM.
    """

    name: str
    description: str
    parameters: Mapping[str, str]
    returns: str
    body: str | Callable
    deploy: bool = True

    def __post_init__(self) -> None:
        require_non_blank(description=self.description, returns=self.returns)
        for name in (self.name, *self.parameters):
            require_identifier(name)

    @classmethod
    def from_function(cls, function: Callable, *, deploy: bool = True) -> "Tool":
        """Create a tool from a function's name, docstring and type hints."""
        hints = typing.get_type_hints(function)
        names = [*inspect.signature(function).parameters, "return"]
        if unsupported := [name for name in names if hints.get(name) not in _SQL_TYPES]:
            raise TypeError(
                f"{function.__name__} needs a str, int, float, bool or bytes hint for {unsupported}"
            )
        sql_types = {name: _SQL_TYPES[hints[name]] for name in names}
        return_type = sql_types.pop("return")
        return cls(
            function.__name__,
            inspect.getdoc(function),
            sql_types,
            return_type,
            function,
            deploy,
        )

    def register(self, spark: SparkSession) -> None:
        """Register the tool in this session, replacing any function with the same name."""
        if callable(self.body):
            spark.udf.register(self.name, F.udf(self.body, self.returns, useArrow=True))
            return
        signature = ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.parameters.items()
        )
        # Drop first, because CREATE OR REPLACE cannot replace a Python UDF.
        spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS `{self.name}`")
        spark.sql(
            f"CREATE TEMPORARY FUNCTION `{self.name}`({signature}) RETURNS {self.returns} RETURN {self.body}"
        )


def deploy_tools(spark: SparkSession, tools: Sequence[Tool]) -> list[str]:
    """Register the tools that are marked for deployment, and return their names."""
    tools_to_deploy = {tool.name: tool for tool in tools if tool.deploy}
    for tool in tools_to_deploy.values():
        tool.register(spark)
    log.info("deployed tools: %s", ", ".join(tools_to_deploy))
    return list(tools_to_deploy)
