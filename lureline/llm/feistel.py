"""A keyed permutation of mixed-radix numbers, as a Spark expression."""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat_ws,
    conv,
    length,
    lit,
    pmod,
    sha2,
    split,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from lureline.llm.columns import bind

ROUNDS = 10


def digit_or_letter(character: Column, _position: Column) -> Column:
    """Return the format-preserving alphabet for a character: digits or lowercase letters."""
    return when(character <= "9", string.digits).otherwise(string.ascii_lowercase)


class Feistel:
    """An alternating Feistel network whose halves are the symbols at even and at odd positions.

    Each round adds a keyed SHA-256 of one half to every symbol of the other, modulo that symbol's
    radix. Rounds are invertible regardless of the hash output, so the network is a permutation for any
    list of radices and every symbol stays in range. Set ``inverse`` to apply the inverse permutation.
    """

    def __init__(self, key: str, *, inverse: bool = False) -> None:
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(key.encode()).hexdigest()
        self._direction = -1 if inverse else 1

    def permute(self, symbols: Column, radices: Column, tweak: str) -> Column:
        """Apply the permutation selected by ``tweak`` to an array of integers, each less than its radix."""

        def apply_round(state: Column, round_index: Column, bases: Column) -> Column:
            def is_active(position: Column) -> Column:
                return position % 2 == round_index % 2

            def shift_symbol(symbol: Column, position: Column, seed: Column) -> Column:
                digest = sha2(concat_ws(":", seed, position), 256)
                shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
                shifted = pmod(symbol + self._direction * shift, bases[position])
                return when(is_active(position), shifted).otherwise(symbol)

            inactive_half = F.filter(state, lambda _, position: ~is_active(position))
            message = concat_ws(
                ":",
                lit(self._key),
                lit(tweak),
                round_index,
                _join_with_commas(bases),
                _join_with_commas(inactive_half),
            )
            return bind(
                sha2(message, 256),
                lambda seed: transform(state, lambda s, i: shift_symbol(s, i, seed)),
            )

        rounds = lit(list(range(ROUNDS))[:: self._direction])
        initial = symbols.cast("array<long>")
        return bind(
            radices,
            lambda bases: aggregate(
                rounds, initial, lambda state, n: apply_round(state, n, bases)
            ),
        )

    def permute_text(
        self,
        text: Column,
        tweak: str,
        alphabet: Callable[[Column, Column], Column] = digit_or_letter,
    ) -> Column:
        """Apply the permutation to a string, keeping each character within ``alphabet(character, position)``."""
        characters = split(text, "")

        def permute_characters(alphabets: Column) -> Column:
            symbols = zip_with(
                characters,
                alphabets,
                lambda character, letters: F.position(character, letters) - 1,
            )
            permuted = self.permute(
                symbols, transform(alphabets, lambda letters: length(letters)), tweak
            )
            return zip_with(
                alphabets,
                permuted,
                lambda letters, symbol: substr(letters, symbol + 1, lit(1)),
            )

        return array_join(bind(transform(characters, alphabet), permute_characters), "")


def _join_with_commas(numbers: Column) -> Column:
    return array_join(numbers.cast("array<string>"), ",")
