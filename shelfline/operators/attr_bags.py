"""Older attribute bags, written without quotes, turned into JSON."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from shelfline.operators.staging import REFRESH_BAG_KEYS
from shelfline.operators.variant import json_value
from shelfline.sources.tables import CATALOG_COLUMNS

_FIELD = re.compile(rf"(?:\A|, )({'|'.join(['bundle', *REFRESH_BAG_KEYS])}): ")
_ANY_FIELD = re.compile(r"(?:\A|, )((?:(?!, |: ).)+): ", re.S)
_WORDS = {"None": None, "True": True, "False": False}


def _fields(text: str, field: re.Pattern) -> dict[str, str] | None:
    """Keys and value texts of ``{key: value, ...}``; None if the text isn't one.  A key counts as such only once."""
    if len(text) < 2 or text[0] != "{" or text[-1] != "}":
        return None
    inner, starts = text[1:-1], {}
    for m in field.finditer(inner):
        starts.setdefault(m[1], m)
    found = list(starts.values())
    if not found or found[0].start():
        return None
    ends = [m.start() for m in found[1:]] + [len(inner)]
    return {m[1]: inner[m.end():end] for m, end in zip(found, ends)}


def _value(key: str, text: str):
    if text in _WORDS:
        return _WORDS[text]
    if key == "parentItemId" and re.fullmatch(r"[0-9]+", text):
        return int(text)
    return text[1:-1] if len(text) > 1 and text[0] == text[-1] == '"' else text


def restored(text: str) -> str:
    """The bag as JSON; the text itself if it doesn't begin with a known field."""
    found = _fields(text, _FIELD)
    if found is None:
        return text
    bag = {}
    for key, value in found.items():
        inner = {} if value == "{}" else _fields(value, _ANY_FIELD)
        bag[key] = {k: _value(k, v) for k, v in inner.items()} if key == "attributes" and inner is not None else _value(key, value)
    return json.dumps(bag, ensure_ascii=False)


@pandas_udf(StringType())
def _restore(texts: pd.Series) -> pd.Series:
    return texts.map(restored, na_action="ignore")


def restore_attr_bags(catalog: DataFrame) -> DataFrame:
    """The next catalog, with every readable attribute bag as JSON.  Only texts that aren't JSON yet leave the JVM."""
    old = F.col("unique_attrs").startswith("{") & json_value("unique_attrs").isNull()
    rows = catalog.withColumn("old", F.coalesce(old, F.lit(False)))
    return rows.where("old").withColumn("unique_attrs", _restore("unique_attrs")).unionByName(rows.where("not old")).select(*CATALOG_COLUMNS)
