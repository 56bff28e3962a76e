"""Select the most frequent rows of a count table, up to a size safe to collect or broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log2

_LEVELS_PER_DOUBLING = 8


def select_most_frequent(
    counts: DataFrame, frequency: Column, size: Column, budget: int
) -> DataFrame:
    """Return the top rows by positive ``frequency`` whose total ``size`` is at most ``budget``.

    The cutoff comes from a log-scale histogram of at most 512 bins, which avoids sorting the table.
    Rows with the same frequency are either all kept or all dropped.
    """
    frequency_bin = floor(log2(frequency) * _LEVELS_PER_DOUBLING)
    histogram = counts.groupBy(frequency_bin).agg(F.sum(size)).collect()
    for bin_index, bin_size in sorted(histogram, reverse=True):
        budget -= bin_size
        if budget < 0:
            return counts.where(frequency_bin > bin_index)
    return counts
