"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a text value: the Unicode White_Space
# characters (tab, line feed, vertical tab, form feed, carriage return, space,
# next line, no-break space, ogham space mark, en quad through hair space,
# line separator, paragraph separator, narrow no-break space, medium
# mathematical space, ideographic space) plus the information separators
# U+001C to U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A maximal run of letters of any script, or a maximal run of anything else.
_RUNS = r"(\p{L}+|\P{L}+)"
_STARTS_WITH_LETTER = r"^\p{L}"
_NOT_A_LETTER = r"\P{L}"


def strip_whitespace(c: Column) -> Column:
    """Remove all leading and trailing white space (see ``WHITESPACE``).

    Unlike ``trim``, this also removes tabs, newlines and no-break spaces.
    Inner white space is kept and null stays null.
    """
    return F.trim(c, F.lit(WHITESPACE))


# Text made only of Latin-1 characters other than the sharp s, whose upper
# case is two letters: here no non-letter has a case mapping and every
# letter's title case is its upper case.
_LATIN1 = r"^[\x00-\xde\xe0-\xff]*$"
# A non-letter followed by a letter: where a new letter run starts.
_RUN_START = r"(\P{L})(?=\p{L})"
# Private-use marker placed before a space at each run start, removed after.
_MARK = "\ue000"


def title_case(c: Column) -> Column:
    """Capitalise every run of letters: first letter upper case, rest lower case.

    A word starts after any non-letter, so ``t-shirt`` gives ``T-Shirt``,
    ``o'neil`` gives ``O'Neil``, ``4k tv`` gives ``4K Tv`` and ``TV`` gives
    ``Tv``. Non-letter runs are kept exactly. ``initcap`` alone differs: it
    only starts words after spaces.

    Latin-1 text takes a fused path: a marker and a space go in at every run
    start, ``initcap`` capitalises, and the markers come out again. Other text
    splits into runs and cases each letter run, which is exact for every
    script but runs outside whole-stage code generation.
    """
    marked = F.regexp_replace(c, F.lit(_RUN_START), F.lit("$1" + _MARK + " "))
    fused = F.replace(F.initcap(marked), F.lit(_MARK + " "), F.lit(""))
    return F.when(c.rlike(_LATIN1), fused).otherwise(_title_case_by_runs(c))


def _title_case_by_runs(c: Column) -> Column:
    runs = F.regexp_extract_all(c, F.lit(_RUNS), 1)

    def first_letter(w: Column) -> Column:
        # The upper case of one letter may be several; only the first stays upper. One that
        # needs a separate accent would split the word, so such a letter stays as it is.
        letter = w.substr(1, 1)
        upper = F.upper(letter)
        cased = F.concat(upper.substr(1, 1), F.lower(upper.substr(2, 2147483647)))
        return F.when(upper.rlike(_NOT_A_LETTER), letter).otherwise(cased)

    cased = F.transform(
        runs,
        lambda w: F.when(
            w.rlike(_STARTS_WITH_LETTER),
            # The dotted capital I becomes a plain i, without a separate dot.
            F.concat(first_letter(w), F.lower(F.translate(w.substr(2, 2147483647), "\u0130", "i"))),
        ).otherwise(w),
    )
    return F.array_join(cased, "")
