"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression.

This is a Feistel network whose rounds alternately shift the digits at even and odd positions by a keyed
SHA-256 of the other half (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). Anyone with the
key can invert it. It is not the standardised FF1 cipher.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    substring,
    transform,
    when,
)

from quietdesk.llm.columns import let

ROUNDS = 10


@dataclass(frozen=True)
class Feistel:
    key: str = field(repr=False)
    inverse: bool = False

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError("the key must not be empty")

    def permute(self, digits: Column, radices: Column, domain: str) -> Column:
        """Apply the permutation specific to ``domain`` to an array of ``digits``, each less than its radix."""
        subkey = lit(hashlib.sha256(f"{domain}\0{self.key}".encode()).hexdigest())
        first_round, last_round, sign = (
            (ROUNDS, 1, -1) if self.inverse else (1, ROUNDS, 1)
        )

        def apply_round(state: Column, round_number: Column) -> Column:
            def shift_digits(seed: Column) -> Column:
                def shift_digit(digit: Column, position: Column) -> Column:
                    offset_hex = substring(
                        sha2(concat_ws(",", seed, position), 256), 1, 15
                    )
                    shifted = pmod(
                        digit + sign * conv(offset_hex, 16, 10).cast("long"),
                        radices[position],
                    )
                    return when((position + round_number) % 2 == 0, shifted).otherwise(
                        digit
                    )

                return transform(state, shift_digit)

            fixed_half = F.filter(
                state, lambda _, position: (position + round_number) % 2 == 1
            ).cast("array<string>")
            return let(
                sha2(
                    concat_ws(",", subkey, round_number, size(state), fixed_half), 256
                ),
                shift_digits,
            )

        return aggregate(
            sequence(lit(first_round), lit(last_round)),
            digits.cast("array<long>"),
            apply_round,
        )
