"""Pseudorandom identifiers that cannot collide, because each one encodes a unique serial number.

Truly random 12-digit ids would start to collide at a few million entities.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeloom.functions.draws import Draws, salt
from tradeloom.functions.text import sql_literal, quoted


def generate_system_id(serial_column: str, prefix: str, seed: int) -> Column:
    """Return `prefix` plus 12 uppercase hex digits: a keyed permutation of the bigint `serial_column` (below 2^48)."""
    mask = 2**24 - 1
    high = f"shiftright({quoted(serial_column)}, 24)"
    low = f"({quoted(serial_column)} & {mask})"
    # A Feistel network is bijective regardless of the hash function.
    for round_index in range(3):
        high, low = (
            low,
            f"({high} ^ (xxhash64({salt(seed, prefix, round_index)}L, {low}) & {mask}))",
        )
    return F.expr(
        f"{sql_literal(prefix)} || lpad(hex(shiftleft({high}, 24) | {low}), 12, '0')"
    )


def compact_uuid(draws: Draws, name: str) -> Column:
    """Generate a version-4 UUID as 32 uppercase hex digits; unique if `draws` is keyed by a unique bigint.

    All 64 bits of one collision-free draw are kept: the four that the version digit displaces move to the second half.
    """
    version_mask = 0xF000
    version_4 = 0x4000
    variant_bit = -(2**63)
    unique_bits = draws.bits(f"{name}/unique")
    filler_bits = F.shiftrightunsigned(draws.bits(f"{name}/filler"), 2).bitwiseAND(
        ~version_mask
    )
    first_half = unique_bits.bitwiseAND(~version_mask).bitwiseOR(version_4)
    second_half = (
        unique_bits.bitwiseAND(version_mask)
        .bitwiseOR(filler_bits)
        .bitwiseOR(variant_bit)
    )
    return F.concat(F.lpad(F.hex(first_half), 16, "0"), F.hex(second_half))


def dashed_uuid(draws: Draws, name: str) -> Column:
    """Generate the same UUID as `compact_uuid`, in lowercase with dashes."""
    return F.regexp_replace(
        F.lower(compact_uuid(draws, name)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )
