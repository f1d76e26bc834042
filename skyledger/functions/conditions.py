"""Weather-condition labels derived from the stored description.

Both labellings test the description case-insensitively for substrings;
the first matching rule wins.  The counting labels leave unmatched text
exactly as stored; the display labels add a symbol.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Counting categories: (substring, category), in match order.
CATEGORY_RULES = [
    ("STORM", "Stormy"),
    ("SNOW", "Snowy"),
    ("RAIN", "Rainy"),
    ("UNKNOWN", "Rainy"),
    ("WINDY", "Windy"),
    ("CLOUDY", "Cloudy"),
]
NULL_CATEGORY = "Fair"

# Display labels: word, one space, then these code points.
DISPLAY_LABELS = {
    "Stormy": "Stormy \u26c8",
    "Snowy": "Snowy \u2744\ufe0f",
    "Rainy": "Rainy \U0001f327",
    "Windy": "Windy \U0001f4a8",
    "Cloudy": "Cloudy \u2601\ufe0f",
    "Fair": "Fair \u2600\ufe0f",
}
# The display labelling also recognises FAIR, after the rules above.
DISPLAY_RULES = CATEGORY_RULES + [("FAIR", "Fair")]


def _chain(text: Column, rules, null_value: str, mapper) -> Column:
    upper = F.upper(text)
    expr = F.when(text.isNull(), F.lit(mapper(null_value)))
    for needle, word in rules:
        expr = expr.when(upper.contains(needle), F.lit(mapper(word)))
    return expr.otherwise(text)


def category(text: Column) -> Column:
    """Counting category of a stored description."""
    return _chain(text, CATEGORY_RULES, NULL_CATEGORY, lambda w: w)


def display_label(text: Column) -> Column:
    """Display label of a stored description."""
    return _chain(text, DISPLAY_RULES, NULL_CATEGORY, lambda w: DISPLAY_LABELS[w])
