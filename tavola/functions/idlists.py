"""Interpreting comma-separated id lists held as text.

Order lines list excluded and extra ingredients, and recipes list their ingredients, as text such
as ``'3, 11'``, ``' 1 ,9'`` or ``'5,,6'``; a missing list is written ``''``, ``'null'`` or NULL and
junk tokens (``'none'``, ``'2;5'``, ``'x1'``) occur. The rule everywhere: split at commas, trim
each piece, and keep the pieces made only of ASCII digits as int ids, in written order with
repeats kept. Anything else names no id. Lists may be of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma-separated piece that, trimmed of spaces, is made only of ASCII digits.
ID_PIECE = r"(?:^|,) *([0-9]+) *(?=,|$)"


def id_array(text: Column) -> Column:
    """``array<int>`` of the ids a list names, in written order, repeats kept, never NULL.

    One native regular-expression pass picks the digit-only pieces; a piece too large for an int
    names no id.
    """
    pieces = F.coalesce(F.regexp_extract_all(text, F.lit(ID_PIECE), 1),
                        F.array().cast("array<string>"))
    return F.filter(pieces.try_cast("array<int>"), lambda value: value.isNotNull())


def slot_digits(text: Column, slot: int) -> Column:
    """Int made of the ASCII digits of the ``slot``-th comma piece (1-based), NULL when none.

    This is the fixed two-slot layout of older exports: a missing slot or a NULL list is ``''``,
    and a piece such as ``'x1'`` still yields ``1``.
    """
    piece = F.coalesce(F.split_part(text, F.lit(","), F.lit(slot)), F.lit(""))
    digits = F.regexp_replace(piece, r"[^0-9]", "")
    return F.when(digits != "", digits.try_cast("int"))
