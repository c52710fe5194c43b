"""Category-derived columns: the cultural flag and the learning tier.

Both compare the label exactly, so they compile to ``In``/``CaseWhen`` expressions that Catalyst
folds into sets; nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexispark.taxonomy import DEFAULT_TAXONOMY, Taxonomy


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cultural_flag(category: Column | str = "category", taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> Column:
    """True when the label is one of the cultural labels, else False; never null."""
    return F.coalesce(_col(category).isin(*taxonomy.cultural), F.lit(False))


def difficulty_tier(category: Column | str = "category", taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> Column:
    """Tier of a label: the first tier that lists it, else the fallback tier."""
    cat = _col(category)
    expr = None
    for name, labels in taxonomy.tiers:
        cond = cat.isin(*labels)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    if expr is None:
        return F.lit(taxonomy.fallback_tier)
    return expr.otherwise(F.lit(taxonomy.fallback_tier))


def tier_position(tier: Column | str, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> Column:
    """1-based teaching order of a tier name."""
    t = _col(tier)
    expr = None
    for i, name in enumerate(taxonomy.tier_names, start=1):
        expr = F.when(t == name, F.lit(i)) if expr is None else expr.when(t == name, F.lit(i))
    return expr
