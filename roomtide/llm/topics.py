"""Coarse keyword-based topic classification for unlabelled corpora, as a column expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER_TOPIC = "general"
# Lowercase substrings that indicate each topic.
TOPIC_KEYWORDS = {
    "legal": ("licens", "copyright", "rights reserved"),
    "computing": ("software", "password", "token"),
    "commerce": ("price", "shipping", "discount"),
    "science": ("theorem", "hypothesis", "molecul"),
    "directory": (" | ", "@", "phone"),
}


def classify_topic_by_keywords(
    text: Column, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the topic with the most matching keywords, or ``OTHER_TOPIC`` if none match.

    Ties go to the topic listed first.
    """

    def select_topic(lowercase_text: Column) -> Column:
        scores = [F.lit(0)] + [
            sum(
                (
                    lowercase_text.contains(keyword).cast("int")
                    for keyword in topic_keywords
                ),
                F.lit(0),
            )
            for topic_keywords in keywords.values()
        ]
        candidates = [
            F.struct(
                (-score).alias("rank"),
                F.lit(index).alias("place"),
                F.lit(topic).alias("name"),
            )
            for index, (topic, score) in enumerate(
                zip([OTHER_TOPIC, *keywords], scores)
            )
        ]
        return F.array_min(F.array(*candidates))["name"]

    # Bind the text to a lambda argument so it is lowercased once rather than once per keyword.
    return F.transform(F.array(F.lower(F.coalesce(text, F.lit("")))), select_topic)[0]
