"""Estimate the normal perplexity range per language, using statistics robust to outliers and duplicates."""

from pyspark.sql import DataFrame

from routeshift.primitives.groups import summarize

# Converts the median absolute deviation of a normal distribution to its standard deviation.
_MAD_TO_STDDEV = 1.4826


def compute_perplexity_bands(
    scored: DataFrame, num_stddevs: float, margin: float
) -> DataFrame:
    """Return ``min_perplexity`` and ``max_perplexity`` per ``language``, deduplicating rows by ``digest``.

    Each band is centred on the median log ``perplexity``. On each side it extends ``num_stddevs`` standard deviations,
    estimated from the median absolute deviation, and at least a factor of ``margin``. Both medians are robust while
    under half of the texts are outliers. Rounding leaves a few thousand distinct values, so exact medians are cheap.
    """
    distinct_texts = scored.selectExpr(
        "language", "digest", "round(ln(perplexity), 2) AS level"
    ).distinct()
    histogram = summarize(
        distinct_texts, ["language", "level"], n="count(*)"
    ).selectExpr(
        "*", "percentile(level, 0.5, n) OVER (PARTITION BY language) AS centre"
    )
    half_width = f"greatest({num_stddevs * _MAD_TO_STDDEV}D * percentile(abs(level - centre), 0.5, n), ln({margin}D))"
    return summarize(histogram, ["language", "centre"], reach=half_width).selectExpr(
        "language",
        "exp(centre - reach) AS min_perplexity",
        "exp(centre + reach) AS max_perplexity",
    )
