"""Column expressions on text shared by the corpus operators.

White space means the six ASCII characters space, tab, line feed, vertical tab,
form feed and carriage return; case folding touches A-Z only, so results do not
depend on a locale or a Unicode version.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
HELD_OUT_FOLDS = 5


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def without_white(text: Column) -> Column:
    """The text with every white-space character removed."""
    return F.regexp_replace(text, r"[ \t-\r]+", "")


def word_count(text: Column) -> Column:
    """Number of words (runs of other characters than white space); null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of every training sample (one fold in five)."""
    return F.crc32(doc_id.cast("string")) % HELD_OUT_FOLDS == 0
