"""The environment ownership registry.

The registry maps an ``env`` label value to its owner, customer and
purpose. A sync adds environments seen in the export (with the owner from
their ``used_by`` label) that the registry does not list yet; existing rows
are never changed. A registry that lists an environment twice multiplies
that environment's cost in every attributed report, so conflicts are
reported separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.joins import lookup
from costlens.functions.labels import ENV, USED_BY, label_values, label_values_sql
from costlens.operators.allocation import positive_cost
from costlens.session import pin

MATCH_EXACT = "exact"
MATCH_SUBSTRING = "substring"


def env_owner_pairs(lines: DataFrame, *keep: str) -> DataFrame:
    """env, owner: every pairing of an env value with a ``used_by`` value on
    one positive-cost line, repeats included. Both labels are required.
    Columns ``keep`` come first."""
    return positive_cost(lines).select(
        *keep, F.explode(label_values(ENV)).alias("env"), F.col("labels")
    ).select(*keep, "env", F.explode(label_values(USED_BY)).alias("owner"))


def distinct_env_owners(lines: DataFrame, *within: str) -> DataFrame:
    """``env_owner_pairs`` without repeats, for each value of ``within``."""
    return env_owner_pairs(lines, *within).distinct()


def new_environments(
    env_owners: DataFrame,
    registry: DataFrame,
    match: str = MATCH_EXACT,
) -> DataFrame:
    """env, owner: environments the registry does not list, one owner each.

    Null and empty env values are skipped and the smallest owner wins, so the
    result does not depend on row order. ``match="exact"`` compares env
    values exactly. ``match="substring"`` treats an env as known when it
    occurs inside any registry cell, as a text search over a printed sheet
    would.
    """
    candidates = (
        env_owners.where(F.col("env").isNotNull() & (F.col("env") != ""))
        .groupBy("env")
        .agg(F.min("owner").alias("owner"))
    )
    if match == MATCH_EXACT:
        known = registry.select("env").where(F.col("env").isNotNull())
        return candidates.join(known, "env", "left_anti")
    if match == MATCH_SUBSTRING:
        cells = registry.select(
            F.explode(F.array(*[F.col(c).cast("string") for c in registry.columns])).alias("cell")
        )
        return candidates.join(contained_in(candidates.select("env"), cells.distinct()), "env", "left_anti")
    raise ValueError(f"unknown match mode {match!r}")


def _pieces(text: str, *sizes: int) -> Column:
    """The distinct runs of ``sizes`` characters of a text that isn't empty."""
    def of(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
        return F.transform(starts, lambda at: F.substr(F.col(text), at, F.lit(size)))

    return F.array_distinct(F.flatten(F.array(*map(of, sizes))))


def contained_in(names: DataFrame, cells: DataFrame) -> DataFrame:
    """env: the names of column ``env`` that occur inside any ``cell``.

    Names and cells meet on pieces of three characters, each name only on the
    one of its pieces that the fewest cells have. A name with a piece that no
    cell has is in none. Names that all begin alike thus don't meet on their
    beginning. Both columns must hold distinct values.
    """
    index = cells.where(F.length("cell") > 0).select("cell", F.explode(_pieces("cell", 1, 2, 3)).alias("piece"))
    # Written out, so that a piece of many names can be split in the join.
    frequency = pin(index.groupBy("piece").agg(F.count(F.lit(1)).alias("n")))
    pieces = names.where(F.length("env") > 0).select("env", F.explode(_pieces("env", 3)).alias("piece"))
    rarest = (
        pieces.join(lookup(frequency), "piece", "left")
        .groupBy("env")
        .agg(F.min_by("piece", "n").alias("piece"), F.bool_and(F.col("n").isNotNull()).alias("possible"))
        .where("possible")
    )
    return rarest.join(index, "piece").where(F.col("cell").contains(F.col("env"))).select("env").distinct()


def append_registry(registry: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Registry rows unchanged, followed by the new ones (other columns null)."""
    return registry.unionByName(new_rows, allowMissingColumns=True)


def registry_env_conflicts(registry: DataFrame) -> DataFrame:
    """env, rows, owners: environments listed on two rows or more.

    Exact values: envs differing only in case or spacing are different.
    ``owners`` holds the distinct non-null owners, ascending.
    """
    listed = registry.where(F.col("env").isNotNull())
    grouped = listed.groupBy("env").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("owner")).alias("owners"),
    )
    return grouped.where(F.col("rows") >= 2)


# Reference SQL (DuckDB dialect) for the conflict report.
REGISTRY_ENV_CONFLICTS_SQL = """
SELECT env, count(*) AS rows, list_sort(list_distinct(list(owner))) AS owners
FROM env_registry
WHERE env IS NOT NULL
GROUP BY env
HAVING count(*) >= 2
"""

_PAIRS_SQL = f"""WITH envs AS (
    SELECT labels, unnest({label_values_sql('env')}) AS env FROM billing_lines WHERE cost > 0
),
pairs AS (SELECT env, unnest({label_values_sql('used_by')}) AS owner FROM envs)"""

DISTINCT_ENV_OWNERS_SQL = _PAIRS_SQL + """
SELECT DISTINCT env, owner FROM pairs
"""

NEW_ENVIRONMENTS_SQL = _PAIRS_SQL + """
SELECT env, min(owner) AS owner FROM pairs
WHERE env IS NOT NULL AND env <> ''
  AND env NOT IN (SELECT env FROM env_registry WHERE env IS NOT NULL)
GROUP BY env
"""

SYNC_ENV_REGISTRY_SQL = _PAIRS_SQL + """,
new_envs AS (
    SELECT env, min(owner) AS owner FROM pairs
    WHERE env IS NOT NULL AND env <> ''
      AND env NOT IN (SELECT env FROM env_registry WHERE env IS NOT NULL)
    GROUP BY env
)
SELECT env, owner, customer, purpose, cost_center, channel, notes FROM env_registry
UNION ALL
SELECT env, owner, NULL, NULL, NULL, NULL, NULL FROM new_envs
"""

NEW_ENVIRONMENTS_TEXT_MATCH_SQL = _PAIRS_SQL + """,
candidates AS (
    SELECT env, min(owner) AS owner FROM pairs
    WHERE env IS NOT NULL AND env <> ''
    GROUP BY env
),
cells AS (
    SELECT unnest([env, owner, customer, purpose, cost_center, channel, notes]) AS cell FROM env_registry
)
SELECT c.env, c.owner FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM cells WHERE cells.cell IS NOT NULL AND contains(cells.cell, c.env))
"""
