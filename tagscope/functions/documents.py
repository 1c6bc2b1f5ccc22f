"""JSON document functions: validity tests and the flat score document."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed leading keys of a score document.  "sorce" is the established
# field name for the score that index consumers query.
DOCUMENT_FIXED_KEYS = ("ip", "sorce", "tag_time", "tagList")
# Fields a score document must carry for the index to file it.
REQUIRED_FIELDS = ("ip", "sorce", "tag_time")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(doc: Column | str) -> Column:
    """True when the text parses as exactly one JSON object (duplicate keys,
    trailing text, arrays, scalars, empty and NULL texts are not).

    The parser stops after the first value, so the text is also parsed inside
    an array and inside an object: what follows the value breaks one of them."""
    doc = _col(doc)
    test = (
        F.try_parse_json(F.concat(F.lit("["), doc, F.lit("]"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"d":'), doc, F.lit("}"))).isNotNull()
        & F.json_object_keys(doc).isNotNull()
    )
    return F.coalesce(test, F.lit(False))


def score_document(ip: Column, score: Column, tag_time: Column, tag_list: Column, tag_points: Column) -> Column:
    """Compact JSON text: ``ip``, ``sorce``, ``tag_time``, ``tagList``, then one
    numeric field per tag in ascending order.  A tag named like a fixed key
    is left out, so the fixed keys win."""
    fixed = F.create_map(
        F.lit("ip"), ip.cast("variant"),
        F.lit("sorce"), score.cast("variant"),
        F.lit("tag_time"), tag_time.cast("variant"),
        F.lit("tagList"), tag_list.cast("variant"),
    )
    tags = F.map_filter(tag_points, lambda k, v: ~k.isin(*DOCUMENT_FIXED_KEYS))
    tags = F.transform_values(tags, lambda k, v: v.cast("variant"))
    return F.to_json(F.map_concat(fixed, tags))


def document_fields(doc: Column | str) -> Column:
    """The fields of a JSON object as a sorted array of ``key, value``, the
    value as canonical JSON text, so that two documents with equal content
    have equal fields: key order, white space and escapes don't matter, and
    ``1``, ``1.0`` and ``1e0`` are one number.  NULL when the text is no
    JSON object.  Inside nested values, exponents are kept apart."""
    fields = F.map_entries(F.try_variant_get(F.try_parse_json(_col(doc)), "$", "map<string,variant>"))

    def canonical(v: Column) -> Column:
        # Only numbers written with an exponent are doubles; as decimals they
        # print like all others.
        number = F.try_variant_get(v, "$", "decimal(38,18)")
        exact = number.cast("double") == F.try_variant_get(v, "$", "double")
        text = F.when(exact, F.to_json(number.cast("variant")))
        return F.when(F.schema_of_variant(v) == "DOUBLE", F.coalesce(text, F.to_json(v))).otherwise(F.to_json(v))

    return F.array_sort(F.transform(fields, lambda e: F.struct(e["key"].alias("key"), canonical(e["value"]).alias("value"))))
