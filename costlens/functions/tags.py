"""Tag predicates on inventory nodes.

``reported.tags`` is a ``map<string,string>``. The environment tag is read
under the exact key ``env``: ``Env`` is another key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENV_TAG = "env"

# Resource kinds the unlabeled audit covers, in report order.
AUDITED_KINDS = ["instance", "gcp_bucket", "volume", "gcp_address", "gcp_forwarding_rule"]
FORWARDING_RULE = "gcp_forwarding_rule"


def env_tag(tags: str | Column = "reported.tags") -> Column:
    """The ``env`` tag value; null for a null map, a missing key or a null value."""
    col = F.col(tags) if isinstance(tags, str) else tags
    return F.try_element_at(col, F.lit(ENV_TAG))


def env_tag_missing(tags: str | Column = "reported.tags") -> Column:
    """True when a node lacks the env tag. An empty value counts as tagged."""
    return env_tag(tags).isNull()


def env_tag_usable(tags: str | Column = "reported.tags") -> Column:
    """True when the env tag carries a value other than ``''``."""
    value = env_tag(tags)
    return value.isNotNull() & (value != F.lit(""))


def has_kind(kind: str, kinds: str | Column = "kinds") -> Column:
    """The node is of ``kind`` or of a subtype of it (kinds lists supertypes)."""
    col = F.col(kinds) if isinstance(kinds, str) else kinds
    return F.coalesce(F.array_contains(col, F.lit(kind)), F.lit(False))


def project_name() -> Column:
    """The owning project; null when any part of the ancestor path is null."""
    return F.col("ancestors.account.reported.name")
