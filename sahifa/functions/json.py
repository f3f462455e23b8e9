"""Parsing JSON text that has to be valid as a whole."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession, functions as F

_END = "end of text 7c1f"  # follows the text in one array; whatever else ends up there means trailing characters


def whole_json(text: Column) -> Column:
    """The text's value as a variant; null if it isn't valid JSON from start to end.

    Spark's parser stops after the first value and ignores the rest.  Inside an array with a
    known last element, characters after the value break the array.  A repeated key is valid and
    its last value counts, for which this turns on the session's setting for variants.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))

    def first(pair: Column) -> Column:
        whole = F.try_variant_get(pair, "$[1]", "string").eqNullSafe(F.lit(_END)) & F.try_variant_get(pair, "$[2]", "variant").isNull()
        return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))

    return F.get(F.transform(F.array(pair), first), 0)  # the array binds the parsed text, so it is parsed once
