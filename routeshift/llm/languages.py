"""Count and encode the language labels of a corpus."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, desc, lit

from routeshift.llm.batches import column

# About twice the number of ISO 639-3 language codes.
MAX_LANGUAGES = 2**14


def count_top_languages(docs: DataFrame, lang: str, limit: int) -> dict[str, int]:
    """Return document counts for the ``limit`` most frequent non-null labels, breaking ties by name."""
    label_counts = (
        docs.select(column(lang).cast("string").alias("label"))
        .dropna()
        .groupBy("label")
        .count()
    )
    return dict(label_counts.orderBy(desc("count"), "label").limit(limit).collect())


def encode_language_label(lang: str, languages: Sequence[str]) -> Column:
    """Return the 1-based index of each row's label in ``languages``, or 0 if it is null or unknown."""
    known_labels = lit(list(languages)).cast("array<string>")
    return coalesce(
        array_position(known_labels, column(lang).cast("string")), lit(0)
    ).cast("int")
