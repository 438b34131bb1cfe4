"""Title normalisation and entity keys.

A film is matched across feeds on its normalised title and its release year.
Normalisation lower-cases, turns every run of ASCII whitespace (space, tab,
line feed, carriage return, vertical tab, form feed) into one space and then
strips leading and trailing spaces.  Lower case is taken letter by letter,
whatever stands around a letter.  Punctuation, accents, articles and
non-ASCII spaces such as the no-break space are left alone, so two spellings
match only when they differ in case or in ASCII whitespace.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters: space, tab, LF, CR, vertical tab, form feed.
ASCII_WHITESPACE_RUN = r"[ \t\n\r\x0B\f]+"

# Letters that lower() would turn into another form at the end of a word, or into two characters.
SPECIAL_CAPITALS, THEIR_LOWER = "\u03a3\u0130", "\u03c3i"


def _as_column(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalise_title(col: str | Column) -> Column:
    """Matching form of a title column; NULL stays NULL.

    Whitespace runs are collapsed before trimming, so a leading tab becomes
    nothing rather than a leading space.  The result is idempotent.
    """
    title = _as_column(col)
    # translate() takes longer than all the rest, and few titles hold a special capital.
    special = reduce(Column.__or__, [F.contains(title, F.lit(letter)) for letter in SPECIAL_CAPITALS])
    plain = F.when(special, F.translate(title, SPECIAL_CAPITALS, THEIR_LOWER)).otherwise(title)
    return F.trim(F.regexp_replace(F.lower(plain), ASCII_WHITESPACE_RUN, " "))


def normalise_text(text: str | None) -> str | None:
    """The same normalisation for a Python string, for lookup arguments."""
    import re

    if text is None:
        return None
    return re.sub(r"[ \t\n\r\x0b\f]+", " ", text.translate(str.maketrans(SPECIAL_CAPITALS, THEIR_LOWER)).lower()).strip(" ")


def entity_key(norm_title: str | Column, year: str | Column) -> Column:
    """Printable merge key: normalised title and year joined by ``__``.

    NULL parts are skipped, so the key is for display and joins on printed
    reports; grouping always uses the two columns, which keeps
    ``('1917', NULL)`` and ``(NULL, 1917)`` apart.
    """
    return F.concat_ws("__", _as_column(norm_title), _as_column(year).cast("string"))
