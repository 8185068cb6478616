"""The line-validation rules of :mod:`vecfold.sources.lines` as DuckDB SQL.

Used to build reference statements that check the Spark jobs against a
brute-force SQL evaluation over the same tables.  Each function returns a
common-table-expression body; ``$`` in RE2 (DuckDB's regex engine) matches
only at the very end of the text.
"""

from __future__ import annotations


def ws_labeled(table: str) -> str:
    """``id, features, label`` of a table under the whitespace-tolerant rule."""
    return f"""
    SELECT line_id AS id, list_transform(f[1:9], lambda x: x::DOUBLE) AS features, f[10]::INTEGER AS label
    FROM (SELECT line_id, regexp_split_to_array(s, '[ \\t]+') AS f
          FROM (SELECT DISTINCT line_id, regexp_replace(line, '[ \\t\\r]+$', '') AS s FROM {table})
          WHERE regexp_full_match(s, '[+-]?[0-9]+([ \\t]+[+-]?[0-9]+){{9}}'))"""


def strict_labeled(table: str) -> str:
    """``id, features, label`` of a table under the single-space rule."""
    return f"""
    SELECT line_id AS id, list_transform(f[1:9], lambda x: x::DOUBLE) AS features,
           trunc(f[10]::DOUBLE)::INTEGER AS label
    FROM (SELECT line_id, string_split(s, ' ') AS f
          FROM (SELECT DISTINCT line_id, regexp_replace(line, '\\r$', '') AS s FROM {table})
          WHERE regexp_full_match(s, '[+-]?[0-9]+(\\.[0-9]+)?( [+-]?[0-9]+(\\.[0-9]+)?){{9}}'))"""


def points(table: str = "point_lines", integer: bool = False) -> str:
    """``id, features`` of the tab-separated point lines."""
    field = "[+-]?[0-9]+" if integer else "[+-]?[0-9]+(\\.[0-9]+)?"
    return f"""
    SELECT line_id AS id, list_transform(regexp_split_to_array(s, '\\t'), lambda x: trim(x)::DOUBLE) AS features
    FROM (SELECT DISTINCT line_id, regexp_replace(line, '\\r$', '') AS s FROM {table})
    WHERE regexp_full_match(s, '( *{field} *\\t){{12}} *{field} *')"""


def dist2(a: str, b: str) -> str:
    """Squared distance of two DOUBLE lists, summed in index order."""
    a, b = f"({a})", f"({b})"
    return f"list_sum(list_transform(generate_series(1, len({a})), lambda i: ({a}[i] - {b}[i]) * ({a}[i] - {b}[i])))"


def keep_neighbors(k: int = 3, test: str = "test", train: str = "train") -> str:
    """Keep-ties neighbours: rank by distance, then id."""
    return f"""
    SELECT * FROM (
      SELECT q.id AS query_id, t.id AS neighbor_id, t.label, {dist2('q.features', 't.features')} AS dist2
      FROM {test} q, {train} t)
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY dist2, neighbor_id) <= {k}"""


def distinct_neighbors(k: int = 3, test: str = "test", train: str = "train") -> str:
    """Distinct-distance neighbours: the last row of each of the k smallest distances."""
    return f"""
    SELECT query_id, dist2, max(neighbor_id) AS neighbor_id, arg_max(label, neighbor_id) AS label FROM (
      SELECT q.id AS query_id, t.id AS neighbor_id, t.label, {dist2('q.features', 't.features')} AS dist2
      FROM {test} q, {train} t)
    GROUP BY query_id, dist2
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY dist2) <= {k}"""


def majority(neighbors: str = "nb") -> str:
    """Majority class per query, ties to the lowest class."""
    return f"""
    SELECT query_id, first(label ORDER BY votes DESC, label) AS prediction
    FROM (SELECT query_id, label, count(*) AS votes FROM {neighbors} GROUP BY query_id, label)
    GROUP BY query_id"""


def mean_list(col: str, dim: int) -> str:
    """Element-wise mean of a list column as a list of averages."""
    return "[" + ", ".join(f"avg({col}[{i}])" for i in range(1, dim + 1)) + "]"


def nearest(points: str = "p", centers: str = "start_centers", by_set: bool = True) -> str:
    """Nearest centre per (set, point), ties to the lowest cluster id."""
    s = "c.set_name, " if by_set else ""
    g = "set_name, " if by_set else ""
    return f"""
    SELECT {g}id, any_value(features) AS features, first(cluster_id ORDER BY dist2, cluster_id) AS cluster_id,
           min(dist2) AS dist2
    FROM (SELECT {s}p.id, p.features, c.cluster_id, {dist2('p.features', 'c.center')} AS dist2
          FROM {points} p, {centers} c)
    GROUP BY {g}id"""
