"""Keyed permutations of formatted values, in built-in functions alone.

A value is a list of digits, each below its own radix. An alternating Feistel network (Black and Rogaway, 2002)
adds a keyed hash of the odd digits to the even ones, then the reverse, and so on. Every step can be undone, so
different values stay different and the result fits the format without any retries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat_ws,
    conv,
    from_json,
    left,
    lit,
    pmod,
    position,
    regexp_extract_all,
    reverse,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    when,
    zip_with,
)

_NUM_ROUNDS = 10


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `use` refers to it."""
    return transform(array(value), lambda bound: use(bound))[0]


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """The text with the matches of `pattern` replaced by the strings of an array, in order."""
    pieces = zip_with(
        split(text, pattern), replacements, lambda gap, new: concat_ws("", gap, new)
    )
    return array_join(pieces, "")


@dataclass(frozen=True, repr=False)
class FeistelCipher:
    """The permutations that one key chooses, or with `inverse` those that undo them."""

    key: str
    inverse: bool = False

    def permute(self, digits: Column, radices: Column) -> Column:
        """Map an array of digits to another with the same radices."""
        forward = sequence(lit(1), lit(_NUM_ROUNDS))
        steps, sign = (reverse(forward), -1) if self.inverse else (forward, 1)

        def advance(state: Column, step: Column) -> Column:
            resting = F.filter(state, lambda _, place: (place + step) % 2 == 0)
            seed = sha2(
                concat_ws(
                    ",", lit(self.key), step, size(state), resting.cast("array<string>")
                ),
                256,
            )

            def shifts(hashed: Column) -> Column:
                def shift(radix: Column, place: Column) -> Column:
                    drawn = conv(
                        left(sha2(concat_ws(",", hashed, place), 256), lit(15)), 16, 10
                    ).cast("long")
                    moved = pmod(state[place] + sign * drawn, radix)
                    return when((place + step) % 2 == 1, moved).otherwise(state[place])

                return transform(radices, shift)

            return let(seed, shifts)

        return aggregate(steps, digits.cast("array<long>"), advance)

    def permute_numbers(
        self, numbers: Sequence[Column], bounds: Sequence[range]
    ) -> Column:
        """Map numbers, each within its range, to an array of others within the same ranges."""
        digits = array(
            *(
                (number - bound.start) / bound.step
                for number, bound in zip(numbers, bounds)
            )
        )
        moved = self.permute(digits, lit([len(bound) for bound in bounds]))
        return let(
            moved,
            lambda new: array(
                *(new[at] * bound.step + bound.start for at, bound in enumerate(bounds))
            ),
        )

    def permute_text(self, text: Column, alphabets: Sequence[str]) -> Column:
        """Replace each character by one of the same alphabet. Others stay and have no say in the result."""
        symbols = "".join(alphabets)
        firsts = accumulate(map(len, alphabets), initial=1)
        first_of = _int_array_literal(
            [first for first, alphabet in zip(firsts, alphabets) for _ in alphabet]
        )
        radix_of = _int_array_literal(
            [len(alphabet) for alphabet in alphabets for _ in alphabet]
        )

        def replacements(places: Column) -> Column:
            moved = self.permute(
                transform(places, lambda place: place - first_of[place - 1]),
                transform(places, lambda place: radix_of[place - 1]),
            )
            new_places = zip_with(
                places,
                moved,
                lambda place, digit: first_of[place - 1] + digit.cast("int"),
            )
            return transform(
                new_places, lambda place: substring(lit(symbols), place, 1)
            )

        found = regexp_extract_all(text, lit(f"[{symbols}]"), 0)
        places = transform(found, lambda symbol: position(symbol, lit(symbols)))
        return replace_matches(text, f"[{symbols}]", let(places, replacements))


def _int_array_literal(values: list[int]) -> Column:
    return from_json(lit(str(values)), "array<int>")
