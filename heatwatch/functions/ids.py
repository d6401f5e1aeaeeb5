"""Machine ids: ``<TYPE>_<NUMBER>`` such as ``ROTOR_000417``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole id: ASCII capital letters, one underscore, ASCII digits.
STANDARD_ID = r"^[A-Z]+_[0-9]+\z"
# A final underscore followed by one or more ASCII digits.
NUMBER_SUFFIX = r"_[0-9]+\z"
SPACES_AND_CONTROLS = r"[\p{Z}\p{Cc}\p{Cf}]"


def machine_type(machine_id: Column) -> Column:
    """The id without its trailing ``_<digits>``; an id without one is its own type."""
    return F.regexp_replace(machine_id, NUMBER_SUFFIX, "")


def is_standard_id(machine_id: Column) -> Column:
    return machine_id.rlike(STANDARD_ID)


def clean_id(machine_id: Column) -> Column:
    """The id without spaces, control and invisible characters, in capitals (A to Z), with underscores for hyphens."""
    lower, upper = "abcdefghijklmnopqrstuvwxyz-", "ABCDEFGHIJKLMNOPQRSTUVWXYZ_"
    return F.translate(F.regexp_replace(machine_id, SPACES_AND_CONTROLS, ""), lower, upper)
