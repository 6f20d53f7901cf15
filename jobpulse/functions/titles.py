"""Title normalisation and keyword matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_title(title: Column) -> Column:
    """Lower-case a title and turn every ASCII hyphen into a space.

    Nothing else changes: no trimming, other dashes and no-break spaces stay.
    NULL stays NULL.
    """
    return F.replace(F.lower(title), F.lit("-"), F.lit(" "))


def alias_match(lower_name: Column, name: Column, en_name: Column) -> Column:
    """True when the normalised title contains either alias as a plain substring.

    Aliases are used as stored, so an alias holding a capital or a hyphen never
    matches. A NULL alias matches nothing; a NULL title matches nothing.
    """
    return F.coalesce(lower_name.contains(name), F.lit(False)) | F.coalesce(
        lower_name.contains(en_name), F.lit(False)
    )
