"""Secrets in source code, configuration and prose.

Fixed shapes (access keys, long hex strings, words such as password before a
value) are found by patterns.  Beyond them, assignments of many syntaxes are read
as pairs of a name and a literal: ``NAME=value``, ``name: value``,
``"name": "value"``, ``name => 'value'``, ``x.name := "a" + "b"``.  A name that is
assigned another name takes that one's literal, so a secret is found behind a
harmless constant too.  Each literal is scored by the name it ends up in.

Every part is linear in the text's length.  Texts without any trace of a secret
are passed over by a few scans of whole Arrow columns.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.hashing import pieces

#: Pattern, group whose length counts, and its least length.
SHAPES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
KINDS = [*SHAPES, "named"]

#: How much a word in a name speaks for a secret, or against one.
WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "apikey": 1.0, "token": 0.8, "credential": 0.8,
    "credentials": 0.8, "pass": 0.7, "auth": 0.5, "bearer": 0.5, "private": 0.5, "signing": 0.5, "encryption": 0.5, "api": 0.4, "access": 0.4,
    "key": 0.4, "pin": 0.4, "salt": 0.4,
    "public": -1.0, "length": -1.0, "count": -1.0, "policy": -1.0, "url": -1.0, "uri": -1.0, "path": -1.0, "file": -1.0, "name": -1.0,
    "type": -1.0, "field": -1.0, "label": -1.0, "hint": -1.0, "prefix": -1.0, "expiry": -1.0, "timeout": -1.0,
}
LEAST = 0.7
SENSITIVE = "|".join(w for w, weight in WEIGHTS.items() if weight > 0)
TRACE = "AKIA[A-Z0-9]|[0-9a-f]{32}"

LITERAL = r'"(?:[^"\\\n]|\\.)*+"|' r"'(?:[^'\\\n]|\\.)*+'|" r"`(?:[^`\\\n]|\\.)*+`"
#: One name, an assignment sign, and what follows: joined literals, or a bare word.
PAIR = re.compile(rf"""(?<![\w$.\-])["'`]?(?P<name>[A-Za-z_$][\w$.\-]*+)["'`]?\]?[ \t]*+(?:=>|:=|=(?![=>~])|:(?![:/=]))[ \t]*+
                       (?:(?P<literal>(?:{LITERAL})(?:[ \t]*+[+.][ \t]*+(?:{LITERAL}))*+)|(?P<word>[^\s"'`,;(){{}}\[\]<>]++)(?![(\[]))""", re.X | re.A)
ONE = re.compile(LITERAL)
WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
PLACEHOLDER = re.compile(r"(?i)example|changeme|change[_-]me|placeholder|redacted|your[_-]|dummy|^(.)\1*$|^\$|^%|^<|\$\{|\{\{")


def name_score(name: str) -> float:
    """How likely a name holds a secret: the sum of its words' weights, 0 to 1."""
    words = [w.lower() for w in WORDS.findall(name)]
    return min(1.0, max(0.0, sum(WEIGHTS.get(w, 0.0) for w in set(words))))


def pairs(text: str):
    """(name, spans of its literal's parts, name it stands for): one of the last two for each assignment."""
    for m in PAIR.finditer(text):
        if m["literal"]:
            yield m["name"], [(p.start() + 1, p.end() - 1) for p in ONE.finditer(text, *m.span("literal"))], None
        else:
            yield m["name"], [m.span("word")], m["word"]


def named_secrets(text: str) -> list[tuple[int, int, str, float]]:
    """(start, end, name, score) of the literals that reach a sensitive name, by start; end is exclusive.

    Constants count from their assignment on, the latest before a use.  A bare word is a literal itself, unless a
    constant has this name; it must hold letters and digits then.
    """
    constants: dict[str, list[tuple[int, int]]] = {}
    found: dict[tuple[int, int], tuple[str, float]] = {}
    for name, spans, word in pairs(text):
        known = constants.get(word) if word else None
        value = known or spans
        constants[name] = value
        score = name_score(name)
        joined = "".join(text[a:b] for a, b in value)
        if score < LEAST or len(joined) < 8 or PLACEHOLDER.search(joined) or len(set(joined)) < 5 or any(c.isspace() for c in joined):
            continue
        bare = text[value[0][0] - 1:value[0][0]] not in ("'", '"', "`")
        if bare and not (any(c.isdigit() for c in joined) and any(c.isalpha() for c in joined)):
            continue
        for span in value:
            if span[0] < span[1] and found.get(span, ("", 0.0))[1] < score:
                found[span] = (name, score)
    return [(*span, *why) for span, why in sorted(found.items())]


def text_secrets(text: str) -> list[dict]:
    """All secrets of a text in order of their start, then kind; those that only a name gives away follow no other's place."""
    found = []
    for kind, (pattern, group, least) in SHAPES.items():
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), m.end(), kind, m[1] if kind == "assign" else None, 1.0))
    ends = sorted((a, b) for a, b, *_ in found)
    at, reach = 0, -1
    for a, b, name, score in named_secrets(text):
        while at < len(ends) and ends[at][0] <= a:
            reach = max(reach, ends[at][1])
            at += 1
        if reach < b:
            found.append((a, b, "named", name, score))
    found.sort(key=lambda x: (x[0], KINDS.index(x[2])))
    return [dict(zip(("start", "end", "kind", "name", "score"), x)) for x in found]


SECRETS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("name", pa.string()), ("score", pa.float64())]))


def _scan(batches):
    for batch in pieces(batches):
        text = batch.column(1).cast(pa.large_string())
        named = pc.and_(pc.match_substring_regex(text, SENSITIVE, ignore_case=True), pc.match_substring_regex(text, "[:=]"))
        traces = pc.or_(named, pc.match_substring_regex(text, TRACE)).to_pylist()
        found = [text_secrets(text[k].as_py()) if trace else [] for k, trace in enumerate(traces)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, SECRETS)], ["row", "secrets"])


def find_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with a column secrets: start, end (exclusive, in characters), kind, name and score of each.

    Kinds: 'assign' (a sensitive word and its value), 'access' (access key ids), 'hex' (32 digits or more) and 'named'
    (literals that reach a sensitive name, where no other kind covers them).  Null and empty texts have none.  All rows
    and columns are kept; a column secrets that exists already is replaced.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c != "secrets"]
    rows = documents.select(F.struct(*others).alias("row"), "text")
    return rows.mapInArrow(_scan, f"row {rows.schema['row'].dataType.simpleString()}, secrets array<struct<start:bigint,end:bigint,kind:string,name:string,score:double>>") \
        .select("row.*", "secrets")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document; base_sha256 covers those of a fixed shape."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    places = lambda rows: F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", *[count(kind) for kind in SHAPES],
                        F.sha2(places(F.filter("secrets", lambda s: s.kind != "named")), 256).alias("base_sha256"), places("secrets").alias("spans"))
