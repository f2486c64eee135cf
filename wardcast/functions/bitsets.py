"""Exact distinct counts of integer IDs using bitsets.

Each ID maps to a 64-bit block and a bit within that block. Group by block and OR the bit masks, then sum the
bit counts. Sequential IDs, such as encounter numbers, share blocks, so this shuffles far fewer rows than
grouping by ID. A hot key is still distributed across all of its blocks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, expr, lit, shiftright


def block_index(id_col: str) -> Column:
    return shiftright(id_col, 6)


def bit_mask(id_col: str) -> Column:
    return expr(f"shiftleft(1L, int(`{id_col}` & 63))")


def count_ids(bitset: Column | str) -> Column:
    """Count the IDs in a group's bitsets. No ID may appear in more than one bitset."""
    return coalesce(F.sum(bit_count(bitset)), lit(0))
