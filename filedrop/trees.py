"""Registry of the file trees that a job can access, keyed by name.

Rows reference a tree by name in a string column: ``"store"`` for the team's own files, or the
endpoint ID cast to a string for an endpoint.
"""

from __future__ import annotations

from collections.abc import Container, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filedrop.functions.sql import sql_name, sql_text
from filedrop.storage import Tree

STORE = "store"


def endpoint_tree(endpoint_id_col: str = "endpoint_id") -> Column:
    """Return the tree name for a column of endpoint IDs."""
    return F.col(endpoint_id_col).cast("string")


def _is_in(column: str, names: Iterable[str]) -> Column:
    return F.expr(
        f"({sql_name(column)} IN ({', '.join(map(sql_text, names)) or 'NULL'})) IS TRUE"
    )


class Trees:
    """Maps names to trees. If ``others`` is set, an unregistered name resolves to its subfolder of that name."""

    def __init__(
        self, trees_by_name: Mapping[str | int, Tree | str], others: Tree | None = None
    ):
        self.named = {
            str(name): Tree(tree) if isinstance(tree, str) else tree
            for name, tree in trees_by_name.items()
        }
        self.others = others

    @classmethod
    def of_endpoints(
        cls,
        endpoints: DataFrame,
        override_root: Tree | None = None,
        used_by: DataFrame | None = None,
    ) -> Trees:
        """Build the registry from an endpoints table.

        If ``override_root`` is set, each endpoint maps to a subfolder of it named after the endpoint ID.
        The registry is sent to every task, so pass ``used_by`` to keep only the endpoints whose
        ``endpoint_id`` appears in that DataFrame.
        """
        rows = (
            endpoints
            if used_by is None
            else endpoints.join(used_by, "endpoint_id", "semi")
        ).collect()

        def build_tree(row) -> Tree:
            if override_root:
                return override_root.subtree(str(row.endpoint_id), row.max_connections)
            port = f":{row.port}" if row.scheme == "sftp" and row.port else ""
            return Tree(f"{row.scheme}://{row.host}{port}/", row.max_connections)

        return cls({row.endpoint_id: build_tree(row) for row in rows})

    def __getitem__(self, name: str) -> Tree:
        if name in self.named or self.others is None:
            return self.named[name]
        return self.others.subtree(name)

    def with_tree(self, name: str, tree: Tree | str) -> Trees:
        return Trees({**self.named, name: tree}, self.others)

    def for_run(self, token: str, is_resumed: bool) -> Trees:
        trees_by_name = {
            name: tree.for_run(token, is_resumed) for name, tree in self.named.items()
        }
        return Trees(
            trees_by_name, self.others and self.others.for_run(token, is_resumed)
        )

    def without(self, names: Container[str]) -> Trees:
        return Trees(
            {name: tree for name, tree in self.named.items() if name not in names},
            self.others,
        )

    def knows(self, column: str) -> Column:
        """Return whether the column's value resolves to one of these trees. The result is never null."""
        return F.col(column).isNotNull() if self.others else _is_in(column, self.named)

    def allows_removal(self, column: str) -> Column:
        """Return whether the column refers to a working tree, the only kind that allows deleting files."""
        working_tree_names = {
            name for name, tree in self.named.items() if tree.is_working_tree
        }
        if self.others and self.others.is_working_tree:
            return ~_is_in(column, self.named.keys() - working_tree_names)
        return _is_in(column, working_tree_names)

    @property
    def all_working_trees(self) -> bool:
        return all(
            tree.is_working_tree for tree in (*self.named.values(), self.others) if tree
        )

    @property
    def connection_limits(self) -> dict[str, int]:
        return {
            name: max(tree.max_connections, 1)
            for name, tree in self.named.items()
            if tree.max_connections is not None
        }
