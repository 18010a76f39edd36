"""Hash-based random draws that are deterministic across task retries and repartitioning."""

import itertools
import math

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, conv, lit, md5, substring, when, xxhash64

# A Poisson variable with mean 1 exceeds this less than once in 10^14 draws.
MAX_POISSON_DRAW = 16


def uniform_draw(key_col: str, salt: str, seed: int) -> Column:
    """Return a uniform value in [0, 1) for each key. Different salts and seeds give independent draws.

    Uses MD5 so that the resulting splits can be reproduced in any SQL database.
    """
    return uniform_from_text(
        concat(lit(f"{salt}:{seed}:"), col(key_col).cast("string"))
    )


def uniform_from_text(text: Column) -> Column:
    """Map a string to [0, 1) using the first eight hex digits of its MD5 hash."""
    return conv(substring(md5(text), 1, 8), 16, 10).cast("bigint") / float(16**8)


def poisson_draw(*key_cols: str, seed: int) -> Column:
    """Return a Poisson(1) draw for each key combination, for use as a bootstrap resampling weight."""
    key_hash = xxhash64(lit(seed), *key_cols)
    pmf = (math.exp(-1) / math.factorial(count) for count in range(MAX_POISSON_DRAW))
    thresholds = [int((cdf - 0.5) * 2**64) for cdf in itertools.accumulate(pmf)]
    draw = when(key_hash < thresholds[0], 0)
    for count, threshold in enumerate(thresholds[1:], start=1):
        draw = draw.when(key_hash < threshold, count)
    return draw.otherwise(MAX_POISSON_DRAW)
