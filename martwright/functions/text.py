"""String column expressions."""

import json
import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Unlike ``trim``, this includes tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def indentation(text: Column | str) -> Column:
    """Count the leading whitespace characters."""
    return F.length(text) - F.length(F.ltrim(text, F.lit(WHITE_SPACE)))


def split_part(text: Column | str, delimiter: str, index: int) -> Column:
    """Split on a literal delimiter and return the part at the zero-based ``index``, or null if out of range."""
    return F.get(F.split(text, re.escape(delimiter)), index)


def identifier(text: Column | str) -> Column:
    """Normalize a header to a lowercase column name, replacing all but ASCII letters and digits with ``_``."""
    return F.lower(F.regexp_replace(text, "[^A-Za-z0-9]", "_"))


def map_lookup(key: Column, mapping: Mapping[str, str | None]) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(mapping)), "map<string,string>"), key
    )
