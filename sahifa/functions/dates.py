"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SECONDS_PER_DAY = 86400


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds, rounded down."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / 1_000_000).cast("bigint")


# Arabic-Indic digits U+0660 to U+0669, in order zero to nine.
ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"

_DMY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_RFC822 = (r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun), ([0-9]{2} "
           r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4} "
           r"[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\z")
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})\z"


def parse_feed_date(text: Column) -> tuple[Column, Column]:
    """Parse a feed's free-text publication date.

    Returns ``(published_at, published_day)``.  ``d/m/yyyy`` (Western or
    Arabic-Indic digits) gives only a day; the RFC-822-like and ISO-8601 forms
    give an instant and its UTC date.  Anything else gives nulls.
    """
    s = F.trim(text)
    western = F.translate(s, ARABIC_INDIC_DIGITS, "0123456789")
    dmy_iso = F.concat_ws(
        "-",
        F.regexp_extract(western, _DMY, 3),
        F.lpad(F.regexp_extract(western, _DMY, 2), 2, "0"),
        F.lpad(F.regexp_extract(western, _DMY, 1), 2, "0"),
    )
    day_only = F.when(western.rlike(_DMY), F.try_to_date(dmy_iso, "yyyy-MM-dd"))
    rfc = F.when(
        s.rlike(_RFC822),
        F.try_to_timestamp(F.regexp_extract(s, _RFC822, 2), F.lit("dd MMM yyyy HH:mm:ss Z")),
    )
    iso = F.when(s.rlike(_ISO), F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
    published_at = F.coalesce(rfc, iso)
    published_day = F.coalesce(day_only, utc_date(published_at))
    return published_at, published_day
