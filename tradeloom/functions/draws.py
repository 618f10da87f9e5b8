"""Deterministic random values derived only from a seed, the draw name and the row key.

`rand()` depends on partitioning, so a task recomputed after executor loss can be inconsistent with output
that other tasks already wrote. A keyed draw returns the same value on every executor and every retry.
"""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeloom.functions.text import quoted

ROW_KEY = "_row_key"


def salt(seed: int, *names: object) -> int:
    """Derive a signed 64-bit salt from `seed` and `names`."""
    digest = hashlib.blake2b(
        "/".join(map(str, (seed, *names))).encode(), digest_size=8
    ).digest()
    return int.from_bytes(digest, "big", signed=True)


class Draws:
    """Deterministic per-row random draws for one job step. Draws with different names are independent.

    Rows with equal `key` columns get the same values; `operators.copies.with_row_key` adds the
    default key to tables that have none.
    """

    def __init__(self, seed: int, step: str, *key: str) -> None:
        self._seed = seed
        self._step = step
        self._key = ", ".join(map(quoted, key or (ROW_KEY,)))

    def _bits_sql(self, name: str) -> str:
        return f"xxhash64({salt(self._seed, self._step, name)}L, {self._key})"

    def bits(self, name: str) -> Column:
        """Draw a uniform 64-bit integer. If the key is a single bigint, distinct keys never collide."""
        return F.expr(self._bits_sql(name))

    def uniform(self, name: str) -> Column:
        """Draw a uniform double in [0, 1)."""
        return F.expr(f"shiftrightunsigned({self._bits_sql(name)}, 11) / {2**53}D")

    def below(self, name: str, bound: Column | int) -> Column:
        """Draw a uniform integer in [0, `bound`)."""
        return F.pmod(self.bits(name), bound)

    def chance(self, name: str, probability: Column | float) -> Column:
        """Return true with the given probability."""
        return self.uniform(name) < probability

    def whole_number(self, name: str, max_value: int) -> Column:
        """Draw a uniform int from 0 to `max_value`, inclusive."""
        return self.below(name, max_value + 1).cast("int")

    def decimal(self, name: str, max_value: int, places: int) -> Column:
        """Draw a uniform double from 0 to `max_value`, inclusive, with `places` decimal places."""
        return self.below(name, max_value * 10**places + 1) / float(10**places)
