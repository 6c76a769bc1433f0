"""Cleaning of contact fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def phone_digits(phone: Column) -> Column:
    """The ASCII digits of a phone, read as a base-10 long.  NULL when the phone is
    NULL, has no digit or overflows a long; leading zeros are lost."""
    return F.regexp_replace(phone, "[^0-9]", "").try_cast("long")


def phone_digit_count(phone: Column) -> Column:
    return F.length(F.regexp_replace(phone, "[^0-9]", ""))


def clean_url(url: Column) -> Column:
    """Trim spaces, lower-case, then delete every character outside a-z 0-9 . - / :
    The result is lossy ('?', '=', '&', '#', '_', '%' and '~' vanish) and idempotent."""
    return F.regexp_replace(F.lower(F.trim(url)), "[^a-z0-9./:-]", "")


def site_key(url: Column) -> Column:
    """A cleaned website reduced to its site: no scheme, no leading 'www.', no
    trailing '/'.  NULL when nothing is left."""
    s = F.regexp_replace(clean_url(url), "^https?://", "")
    s = F.regexp_replace(s, r"^www\.", "")
    s = F.regexp_replace(s, "/$", "")
    return F.when(F.length(s) > 0, s)
