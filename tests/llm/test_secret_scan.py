"""Secrets on texts made up for the test; none of the keys and passwords below was ever in use."""

import re
import time

import pytest

from shelfline.llm.secret_scan import KINDS, find_secrets, name_score, text_secrets

HEX = "0123456789abcdef" * 2 + "77"


def shaped(text):
    """The fixed shapes, character by character where a pattern isn't the plainest way to say it."""
    found = []
    for m in re.finditer(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 8:
            found.append((m.start(), m.end(), "assign"))
    for kind, letters, start, least in (("hex", "0123456789abcdef", "", 32), ("access", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "AKIA", 16)):
        at = 0
        while at < len(text):
            end = at
            while text.startswith(start, at) and end < len(text) and text[end] in letters:
                end += 1
            if end - at >= least:
                found.append((at, end, kind))
            at = max(end, at + 1)
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


TEXTS = [f'a token = "{HEX}" b', "Password: hunter2hunter2", "passwd=short", "token: token: abcdefgh1", "AKIAABCDEFGHIJKL0 AKIA1", "xAKIAAKIAABCDEFGH12", f"é🎉{HEX}g{HEX}",
         "ſecret=abcdefgh1 toKen=abcdefgh1", "api_key  =  'a.b-c_d=e/f+'", "apikey\n=abcdefghi", "", None, " ", "API_KEY==abcdefgh", "secret" * 50 + ":" * 50 + "a" * 5000, "AKI" + "A" * 40]


@pytest.mark.parametrize("text", [t or "" for t in TEXTS])
def test_fixed_shapes(text):
    assert [(s["start"], s["end"], s["kind"]) for s in text_secrets(text) if s["kind"] != "named"] == shaped(text)


@pytest.mark.parametrize("text,secrets", [
    ('db_pwd = "corr3ct-horse"', ["corr3ct-horse"]),
    ("export SIGNING_KEY=zk29xq71mm", ["zk29xq71mm"]),
    ('{"privateKey": "zk29xq71mm!"}', ["zk29xq71mm!"]),
    ("config['accessKey'] = 'zk29xq71mm'", ["zk29xq71mm"]),
    (":passphrase => 'with \\' quote1'", []),
    ("passphrase => 'with\\'quote1'", ["with\\'quote1"]),
    ('blue = "zk29xq71mm"\nred = blue\nlogin.pwd = red', ["zk29xq71mm"]),
    ('blue = "zk29xq71mm"\npwd = blue\nblue = "other29value"', ["zk29xq71mm"]),
    ('pwd = "zk29" + "xq71mm"', ["zk29", "xq71mm"]),
    ('pwd_length = "twelve1234"\npublic_key = "zk29xq71mm"\ncolour = "zk29xq71mm"', []),
    ('pwd = "changeme123"\npwd = "${DB_PWD_12}"\npwd = os.environ["DB1"]\npwd == "zk29xq71mm"', []),
    ("the pwd: everything", []),
    ('a = b\nb = a\npwd = a', [])])
def test_names_give_literals_away(text, secrets):
    assert [text[s["start"]:s["end"]] for s in text_secrets(text) if s["kind"] == "named"] == secrets


def test_names_are_scored_by_their_words():
    assert name_score("DB_PASSWORD") == name_score("dbPassword") == 1.0
    assert name_score("monkey") == name_score("passwordHint") == 0.0


@pytest.mark.parametrize("unit", ["a", "a=", "pwd ", 'pwd="', "'", "pwd='a'+", "token ", "\\", "a.b-", "AKIA", "[", "x = y\n"])
def test_time_is_linear_in_the_text(unit):
    text = "pwd=" + unit * (400_000 // len(unit))
    start = time.process_time()
    text_secrets(text)
    assert time.process_time() - start < 5


def test_rows_and_columns_stay(spark):
    rows = [(k, t, "mine", 1) for k, t in enumerate(TEXTS)] + [(None, TEXTS[0], None, None), (0, TEXTS[0], "mine", 1)]
    found = find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, secrets string, start int").repartition(2))
    assert found.columns == ["doc_id", "text", "start", "secrets"]
    as_rows = lambda i, text, start, secrets: (i, text, start, [(s["start"], s["end"], s["kind"]) for s in secrets])
    assert sorted((as_rows(*r) for r in found.collect()), key=str) == sorted((as_rows(i, t, n, text_secrets(t or "")) for i, t, _, n in rows), key=str)
    assert find_secrets(spark.createDataFrame([], "text string")).count() == 0
