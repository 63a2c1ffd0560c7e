"""Filter rows against a key set of any size without shuffling them.

A semi-join shuffles all rows once the key set is too large to broadcast. A Bloom filter of bounded size can always be
broadcast (Bloom, "Space/time trade-offs in hash coding with allowable errors", 1970). This is a blocked Bloom filter
stored as a table of bitmap pages. All bits for a key are on the same page, so a lookup needs only one join.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castline.sources.scratch import Workspace, materialize

MOST_BYTES = 32 * 2**20

# Size of the bitmaps produced by Spark's `bitmap_construct_agg`.
_PAGE_BYTES = 4_096

_BYTES_PER_KEY, _PROBES = 2, 4


def _page(key: str, num_pages: int) -> str:
    return f"pmod(xxhash64({key}), {num_pages})"


def _bit_positions_sql(key: str) -> list[str]:
    return [
        f"int(pmod(xxhash64({key}, {probe}), {8 * _PAGE_BYTES}))"
        for probe in range(_PROBES)
    ]


@dataclass(frozen=True)
class BloomFilter:
    """A membership filter that matches every inserted key, including null, but may return false positives.

    The false positive rate is about 1 in 400 for up to 16 million keys. Beyond that, the size is capped at `MOST_BYTES`
    and the filter starts to saturate: the rate is one third at 100 million keys and nearly 100% at 300 million.
    """

    key: str
    pages: int
    table: DataFrame
    """A materialized table with the `_bits` bitmap of each non-empty `_page`."""

    @classmethod
    def of(cls, keys_df: DataFrame, key: str) -> BloomFilter:
        """Build a Bloom filter from the `key` column, which may contain duplicates."""
        with Workspace() as workspace:
            distinct_keys, num_keys = workspace.counted(keys_df.select(key).distinct())
            num_pages = max(
                1, ceil(min(num_keys * _BYTES_PER_KEY, MOST_BYTES) / _PAGE_BYTES)
            )
            # Repartition by page first; otherwise every task would shuffle its own copy of every page.
            paged_df = distinct_keys.selectExpr(
                key, f"{_page(key, num_pages)} AS _page"
            ).repartition("_page")
            bits_df = paged_df.selectExpr(
                "_page", f"explode(array({', '.join(_bit_positions_sql(key))})) AS _bit"
            )
            bitmaps_df = bits_df.groupBy("_page").agg(
                F.expr("bitmap_construct_agg(_bit) AS _bits")
            )
            return cls(key, num_pages, materialize(bitmaps_df))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows by key into possible matches and definite non-matches."""
        bit_checks = (
            f"bit_get(int(conv(hex(substring(_bits, shiftright({bit}, 3) + 1, 1)), 16, 10)), {bit} % 8) = 1"
            for bit in _bit_positions_sql(self.key)
        )
        may_match = F.expr(" AND ".join(["_bits IS NOT NULL", *bit_checks]))
        joined_df = df.join(
            F.broadcast(self.table),
            F.expr(f"{_page(self.key, self.pages)} = _page"),
            "left",
        )
        return joined_df.filter(may_match).drop("_page", "_bits"), joined_df.filter(
            ~may_match
        ).drop("_page", "_bits")
