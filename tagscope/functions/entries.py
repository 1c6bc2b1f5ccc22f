"""Profile entries: a ``(tagid, tagweight)`` pair and its text forms.

An entry's text is ``tagid:tagweight``, or the bare tag when the weight is
NULL.  A profile renders as ``{e1, e2, ...}`` with the entry texts sorted by
code point; this brace text is what downstream consumers expect and is not
JSON.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_entry(tagid: Column | str, tagweight: Column | str) -> Column:
    """``tagid:tagweight``; the bare tag when the weight is NULL.  An empty
    weight keeps its separator (``tag:``)."""
    return F.concat_ws(":", _col(tagid), _col(tagweight))


def entry_tag(entry: Column | str) -> Column:
    """The tag of an entry text: its first ``:`` field, trimmed."""
    return F.trim(F.get(F.split(_col(entry), ":"), 0))


def entry_weight(entry: Column | str) -> Column:
    """The weight of an entry text: its second ``:`` field, NULL when absent.
    Any third field is discarded."""
    return F.get(F.split(_col(entry), ":"), 1)


def render_tag_list(entry_texts: Column | str) -> Column:
    """``{t1:w1, t2:w2}`` from an array of entry texts, sorted by code point."""
    return F.concat(F.lit("{"), F.array_join(F.sort_array(_col(entry_texts)), ", "), F.lit("}"))
