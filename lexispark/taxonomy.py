"""Category rules of a lexicon: which labels are cultural and which tier a label teaches at.

The rules look at the category label alone and compare it exactly (no trimming or case folding),
so ``'Kinship'`` or ``'kinship '`` fall outside every list: not cultural, and in the fallback tier.
"""

from __future__ import annotations

from dataclasses import dataclass

# The five category labels that mark an entry as culturally loaded.
DEFAULT_CULTURAL = ("kinship", "virtue", "ritual", "philosophy", "social")

# Learning tiers in teaching order; a label takes the first tier that lists it.
DEFAULT_TIERS = (
    ("beginner", ("food", "sensory", "emotion")),
    ("intermediate", ("kinship", "time", "space")),
)

# The category labels of the built-in lexicon, in order of first appearance; the curated label set
# that label-variant reports compare against.
DEFAULT_LABELS = (
    "kinship", "emotion", "philosophy", "virtue", "social", "quality", "food", "ritual", "sensory",
    "time", "space", "manner", "grammar", "direction", "multiple", "spatial", "compound",
)

# Tier of every label that no tier above lists.
DEFAULT_FALLBACK_TIER = "advanced"

# Title line of the published Markdown guide.
DEFAULT_GUIDE_TITLE = "Vietnamese Concepts Without Direct English Translation"


@dataclass(frozen=True)
class Taxonomy:
    """Cultural label set, ordered tier lists and the fallback tier."""

    cultural: tuple[str, ...] = DEFAULT_CULTURAL
    tiers: tuple[tuple[str, tuple[str, ...]], ...] = DEFAULT_TIERS
    fallback_tier: str = DEFAULT_FALLBACK_TIER

    @property
    def tier_names(self) -> tuple[str, ...]:
        """All tier names in teaching order, the fallback last."""
        return tuple(name for name, _ in self.tiers) + (self.fallback_tier,)


DEFAULT_TAXONOMY = Taxonomy()
