"""Email tests used for classifying requesters."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.functions.text import col_of


def on_domains(email: Column | str, domains: Iterable[str]) -> Column:
    """True when the email ends with '@' plus one of ``domains``; never NULL.

    The '@' is part of the test, so subdomains do not match.
    """
    e = col_of(email)
    tests = [e.endswith("@" + d) for d in domains]
    if not tests:
        return F.lit(False)
    return F.coalesce(reduce(lambda a, b: a | b, tests), F.lit(False))


def email_domain(email: Column | str) -> Column:
    """Text after the last '@'; NULL when there is no '@'."""
    e = col_of(email)
    return F.when(F.instr(e, "@") > 0, F.substring_index(e, "@", -1))
