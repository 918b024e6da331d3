"""Column -> Column helpers used across the jobs."""

from featloom.functions.money import dec, enc
from featloom.functions.hashing import unit_hash
from featloom.functions.moments import corrected_kurtosis, corrected_skewness
from featloom.functions.normal import normal_cdf, two_sided_tail
from featloom.functions.dates import day_age, month_index, epoch_micros

__all__ = [
    "dec", "enc", "unit_hash", "corrected_kurtosis", "corrected_skewness",
    "normal_cdf", "two_sided_tail", "day_age", "month_index", "epoch_micros",
]
