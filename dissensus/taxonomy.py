"""The labels that raters choose from, and the valence of each."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import batched

# The 27 emotions by valence. "neutral" is a valid label, but it is not an emotion and has no valence.
VALENCES = {
    "positive": (
        "admiration",
        "amusement",
        "approval",
        "caring",
        "excitement",
        "gratitude",
        "joy",
        "love",
        "optimism",
        "pride",
        "relief",
    ),
    "negative": (
        "anger",
        "annoyance",
        "disappointment",
        "disapproval",
        "disgust",
        "embarrassment",
        "fear",
        "grief",
        "nervousness",
        "remorse",
        "sadness",
    ),
    "ambiguous": ("confusion", "curiosity", "desire", "realization", "surprise"),
}
NEUTRAL = "neutral"
EMOTIONS = tuple(sorted(name for names in VALENCES.values() for name in names))

# Sets of emotions are encoded as bitmasks in signed 64-bit integers.
MASK_BITS = 63


@dataclass(frozen=True)
class Taxonomy:
    """The emotion flag columns of an annotation table, in order. An emotion need not have a valence."""

    emotions: tuple[str, ...]
    valences: Mapping[str, tuple[str, ...]]

    def __post_init__(self) -> None:
        if not self.emotions or len(set(self.emotions)) < len(self.emotions):
            raise ValueError(
                f"expected one or more different emotions, got {list(self.emotions)}"
            )
        unknown = {name for names in self.valences.values() for name in names} - set(
            self.emotions
        )
        if unknown:
            raise ValueError(f"valences name unknown emotions: {sorted(unknown)}")

    @property
    def labels(self) -> tuple[str, ...]:
        """All flag columns: the emotions, followed by neutral."""
        return (*self.emotions, NEUTRAL)

    @property
    def parts(self) -> dict[str, tuple[str, ...]]:
        """The emotions in chunks that each fit one bitmask, keyed by column suffix. The first suffix is empty."""
        return {
            f"_{index}" if index else "": names
            for index, names in enumerate(batched(self.emotions, MASK_BITS))
        }

    def masks(self, emotions: Collection[str]) -> dict[str, int]:
        """Return the bitmask of the given emotions for each chunk, keyed by column suffix."""
        return {
            suffix: sum(1 << bit for bit, name in enumerate(names) if name in emotions)
            for suffix, names in self.parts.items()
        }


DEFAULT_TAXONOMY = Taxonomy(EMOTIONS, VALENCES)
