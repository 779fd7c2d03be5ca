"""Each operator against a plain Python version, on small rows made up for the tests: nulls, empty and long texts, repeats."""

import os
import random
import re
import time
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfline.llm import (byte_pairs, decontaminate, main_text, ngram_join, quality, repeats, token_files, toxicity,
                           vector_forest, web_archive)
from shelfline.llm.labelled import labelled as labelled_documents

DRAW = random.Random(5)
VOCABULARY = ["".join(DRAW.choices("abcdeéßñ", k=DRAW.randint(1, 7))) for _ in range(400)]
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def prose(words):
    return " ".join(DRAW.choices(VOCABULARY, k=words))


def edited(text, edits):
    words = text.split(" ")
    for k in DRAW.sample(range(len(words)), edits):
        words[k] = DRAW.choice(VOCABULARY)
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    base, passage = prose(150), prose(70)
    texts = [base, base, *(edited(base, k % 5) for k in range(12)), None, "", " \n ", "one", "one", "a b c", "x" * 700, "x" * 700 + "y",
             prose(9000), *(f"{prose(40)} {passage} {prose(30)}" for _ in range(4)), "NUL \x00 in\ttext 🎉", passage]
    return [(k, t) for k, t in enumerate(texts)] + [(3, texts[3]), (None, base), (None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    return table.select("*", F.lit("x").alias("row"), F.lit(1).alias("digest"), F.lit(2).alias("n_bytes"), F.lit("y").alias("items"), F.lit(None).cast("string").alias("lang")).repartition(3)


def words_of(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("size,percent", [(4, 85), (1, 70)])
def test_ngram_components_equal_all_pairs(documents, rows, size, percent):
    sets = []
    for _, text in rows:
        w = words_of(text, r"[^\x20\x09-\x0D]+")
        sets.append({tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[a] if g == group[b] else g for g in group]
    first = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    expected = sorted(((i, len(s), first[g]) for (i, _), s, g in zip(rows, sets, group)), key=str)
    assert sorted(map(tuple, ngram_join.ngram_components(documents, size, percent).collect()), key=str) == expected


def test_too_low_a_similarity_is_refused(documents):
    with pytest.raises(ValueError):
        ngram_join.ngram_components(documents, 4, 50)


def test_agreement_keys_are_shared_by_all_similar_sets():
    agreement, draw = ngram_join.Agreement(85), np.random.default_rng(3)
    for size in [7, 8, 12, 40, 200, 1500] * 20:
        own = np.sort(draw.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
        most = 15 * 2 * size // 200
        other = np.sort(np.concatenate([own[draw.permutation(size)[most:]], draw.integers(0, 1 << 63, most, dtype=np.uint64)]))
        if 100 * len(np.intersect1d(own, other)) >= 85 * len(np.union1d(own, other)) and len(np.setdiff1d(own, other)):
            assert len(np.intersect1d(agreement.keys(own), agreement.keys(other)))


def test_similar_sets_two_size_ranks_apart_share_a_key():
    agreement, draw = ngram_join.Agreement(65), np.random.default_rng(4)
    for _ in range(50):
        large = np.sort(draw.integers(0, 1 << 63, 93, dtype=np.uint64) * np.uint64(2))
        small = np.sort(draw.permutation(large)[:61])
        assert len(np.intersect1d(agreement.keys(large), agreement.keys(small)))


def test_leaves_and_blocks_find_the_same_components(documents, monkeypatch):
    whole = sorted(map(tuple, ngram_join.ngram_components(documents).collect()), key=str)
    monkeypatch.setattr(ngram_join, "LEAF_ROWS", 2)
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", 300)
    assert sorted(map(tuple, ngram_join.ngram_components(documents).collect()), key=str) == whole


def test_texts_that_only_share_a_passage_are_not_compared(spark):
    passage = prose(60)
    texts = [f"{prose(70)} {passage} {prose(70)}" for _ in range(150)]
    texts.append(edited(texts[0], 1))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("row_key", F.xxhash64("doc_id", "text"))
    sketches = ngram_join.stored(ngram_join._sketches(rows.select("doc_id", "text", "row_key"), 5, 80), "sketches")
    assert {r.row_key for r in ngram_join._regions(sketches, 80).collect()} == {r.row_key for r in rows.where("doc_id in (0, 150)").collect()}


def test_long_texts_that_only_share_a_passage_are_not_compared(spark):
    passage = prose(2500)
    texts = [f"{prose(1200 + 20 * k)} {passage} {prose(1200)}" for k in range(20)]
    texts += [edited(texts[0], 9), edited(texts[12], 50) + prose(200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("row_key", F.xxhash64("doc_id", "text"))
    sketches = ngram_join.stored(ngram_join._sketches(rows.select("doc_id", "text", "row_key"), 5, 80), "sketches")
    regions = ngram_join._regions(sketches, 80).join(rows, "row_key").groupBy("region").agg(F.sort_array(F.collect_list("doc_id")).alias("ids"))
    assert sorted(r.ids for r in regions.collect()) == [[0, 20], [12, 21]]


def test_points_of_any_size_are_no_farther_apart_than_their_sets():
    draw = np.random.default_rng(5)
    for size in (200, 250, 1000, 4000, 20_000):
        one = np.sort(draw.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
        other = np.sort(np.concatenate([one[size // 20:], draw.integers(0, 1 << 63, size // 8, dtype=np.uint64)]))
        batch = pa.RecordBatch.from_arrays([pa.array([0, 0])] * 4 + [pa.array([len(one), len(other)]), pa.array([1, 2]),
                                           pa.array([ngram_join._point(one), ngram_join._point(other)])], names=list("abcdefg"))
        assert [b.to_pylist() for b in ngram_join._near_points(80)([batch])] == [[{"a": 1, "b": 2}]]


@pytest.mark.parametrize("runs", [4096, 1])
def test_repeated_bytes_equal_counting_every_window(documents, rows, monkeypatch, runs):
    monkeypatch.setattr(repeats, "ARRAY_RUNS", runs)
    texts, seen, length = [(t or "").encode() for _, t in rows], {}, 200
    for t in texts:
        for k in range(len(t) - length + 1):
            seen[t[k:k + length]] = seen.get(t[k:k + length], 0) + 1
    expected = []
    for (i, _), t in zip(rows, texts):
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        expected.append((i, len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), sha256(kept).hexdigest()))
    found = repeats.remove_repeats(documents, length).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_suffixes_are_sorted():
    data = np.array(DRAW.choices(b"ab", k=300), np.uint8)
    starts = np.arange(300)
    suffixes = repeats.Suffixes(data, starts, 300 - starts)
    order = suffixes.order()
    assert order.tolist() == sorted(range(300), key=lambda k: data[k:].tobytes())
    common = suffixes.common(order)
    for k in range(1, 300):
        a, b = (data[order[k - s]:].tobytes() for s in (0, 1))
        assert common[k] == len(os.path.commonprefix([a, b]))


def test_benchmark_passages(spark, documents, rows, monkeypatch):
    long = rows[22][1].split(" ")
    items = [(1, " ".join(long[100:130])), (2, "ONE"), (3, None), (4, "no such words here"), (5, " ".join(long[125:140])), (5, "a b"), (None, "b c"), (6, "")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    pattern, windows = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", {}
    for i, text in items:
        w = words_of(text, pattern)
        for k in range(max(1, len(w) - 9)) if w and i is not None else ():
            windows.setdefault(tuple(w[k:k + 10]), set()).add(i)
    expected = []
    for i, text in rows:
        w, hits, found = words_of(text, pattern), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hits.update(range(k, k + len(window)))
                    found |= ids
        expected.append((i, len(w), sorted(hits), sorted(found)))
    for size in (decontaminate.BLOCK_BYTES, 60):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        found = decontaminate.contamination(documents, benchmark).select("doc_id", "n_words", "hits", "items").collect()
        assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_words_near_their_place_match_with_slack(spark):
    documents = spark.createDataFrame([(1, "alpha beta extra gamma delta")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id bigint, text string")
    hits = lambda slack: decontaminate.contamination(documents, benchmark, slack=slack).first().hits
    assert hits(0) == [] and hits(1)


def test_token_ids_equal_the_tokenizer_library(documents, rows):
    import tiktoken

    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(RANKS), special_tokens={})
    found = byte_pairs.decode(byte_pairs.encode(documents, RANKS), RANKS).collect()
    expected = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows]
    assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in found), key=str) == sorted(expected, key=str)


def test_token_files_round_trip(documents, rows, tmp_path, monkeypatch):
    from zlib import crc32

    from tokenizers import Tokenizer

    definition = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(definition)
    index = token_files.write_tokens(documents, definition, str(tmp_path))
    expected, at = [], 0
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        expected.append((i, at, len(ids), crc32(ids.tobytes())))
        at += len(ids)
    found = token_files.read_digests(index, str(tmp_path)).select("doc_id", "start", "n_tokens", "ids_crc32").orderBy("start").collect()
    assert list(map(tuple, found)) == expected
    ids, mask = token_files.TokenFile(str(tmp_path), index.first().file).sequence(0)
    assert len(ids) == len(mask) == token_files.LENGTH and mask[0] == 1


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "text " * 60
    rows = [(5, "http://a.example/ b", page), (2, None, page), (9, "u", page), (3, "v", "short"), (4, "v", "short"), (7, "w", None), (None, "w", page), (8, "z", "é" * 70_000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2)
    found = web_archive.read_archives(web_archive.write_archives(pages, str(tmp_path)), str(tmp_path)).collect()
    expected = []
    for i, _, html in rows:
        data = (html or "").encode()
        again = html == page and i != 2
        expected.append((i, len(data), sha256(data).hexdigest(), "revisit" if again else "response", 2 if again else None))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_broken_records_are_refused():
    whole = web_archive.record(1, "u", b"payload", sha256(b"payload").hexdigest(), None, "2024-01-01T00:00:00Z")
    assert web_archive.parse(whole)[2] == b"payload"
    for broken in (whole[:-1], whole.replace(b"payload", b"Payload"), whole.replace(b"WARC/1.1", b"WARC/9.9")):
        with pytest.raises(ValueError):
            web_archive.parse(broken)


@pytest.mark.parametrize("html,text", [
    ("<body><nav>menu</nav><article><h1>Title</h1><p>One <b>bo</b>ld &amp; two<br>three<p>four</article><footer>end</footer>", "Title One bold & two three four"),
    ("<div class='ad'>buy</div><main><p>text</p><aside>side</aside><div class=\"comments\"><p>me too</p></div></main>", "text"),
    ("<p>plain</p><script>var t='</p>'</script><form>name</form> tail", "plain tail"),
    ("<!-- <article>no</article> --><p>1 < 2 &eacute;&nbsp; x", "1 < 2 é x"), ("", ""), ("<nav>only</nav>", ""), ("just text", "just text")])
def test_main_text(html, text):
    assert main_text.main_text(html) == text


@pytest.mark.parametrize("html,text", [
    ('<div class="page has-sidebar"><article><p>text</p></article></div>', "text"),
    ('<article class="post no-comments"><p>text</p></article>', "text"),
    ('<div class="sidebar"><form id="page"><article class="widget"><p>text</p></article></form></div>', "text"),
    ('<article class="story promo">first</article><article class="story promo">second one</article>', "first second one"),
    ('<article>long text</article><div class="related"><article>short</article></div>', "long text"),
    ('<article><p>one <span class="share">send <span>it</span> on</span> two</p><p>three</p></article>', "one two three"),
    ('<article><p class="ad">buy<p>one<ul><li class="ad">buy<li>two</ul></article>', "one two"),
    ('<article>text<div class="cookie-notice">we use them</div></article>', "text")])
def test_marks_never_remove_the_article(html, text):
    assert main_text.main_text(html) == text


@pytest.mark.parametrize("html,text", [
    ("<main><p>the long text of the page</p><article>teaser</article><p>its end</p></main>", "the long text of the page teaser its end"),
    ("<div><p>the long text of the page</p></div><article>teaser</article>", "the long text of the page teaser"),
    ("<main>the long text of the page</main><article><a href='/t'>a teaser with a title longer than the text</a> more</article>", "the long text of the page"),
    ("<div>top line</div><article>the long text of the page</article>", "the long text of the page"),
    ("<main>wait</main><div>the long text of the page</div>", "wait the long text of the page"),
    ("<article><a href='/t'>only links</a></article>", "only links")])
def test_teasers_never_stand_for_the_page(html, text):
    assert main_text.main_text(html) == text


@pytest.mark.parametrize("html,text", [
    ("<article><p data-x=it's>one</p><p>don't two</p><p>three</p></article>", "one don't two three"),
    ("<article><header><h1>Title</h1></header><p>text</p><footer>written by me</footer></article><footer>site</footer>", "Title text written by me"),
    ("<header>site</header><p>so <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds</p>", "so x=1 holds"),
    ('<p title="a > b">one</p><p title="open>two</p>', "one two"), ("<p>one <b", "one <b"), ("<p>one <b <!-- two", "one <b"),
    ('<a href = "x">one</a><p class = plain>two</p>', "one two")])
def test_quotes_titles_and_formulas(html, text):
    assert main_text.main_text(html) == text


@pytest.mark.parametrize("unit", ["i <n ", '<n a="', "<n a='>\"", "<", "<!", "<p a=b ", "</p", "<p>x", "&amp", '="', "<script>"])
def test_pages_are_read_in_linear_time(unit):
    start = time.process_time()
    for end in ("", ">", '">'):
        main_text.main_text(unit * (400_000 // len(unit)) + end)
    assert time.process_time() - start < 15


def test_words_equal_the_tokenizer_library():
    from tokenizers import Tokenizer

    definition = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own = Tokenizer.from_file(definition), token_files.WordEncoder(open(definition).read())
    letters = ["TEKNOLOJİ", "İ", "i̇", "ß", "é", "K", "ﬁ", "ab", "Z", "9", ",", "...", "'", "-", " ", "  ", "\n", "世", "🎉", "\u0301", "ǅ", "Σ", "x"]
    texts = ["TEKNOLOJİ, tamam", "İ."] + ["".join(DRAW.choices(letters, k=DRAW.randint(1, 9))) for _ in range(4000)]
    for text, ids in zip(texts, own.encode(texts, 1)):
        assert ids.tolist() == [*library.encode(text, add_special_tokens=False).ids, 1], text


def test_vector_links_equal_all_pairs(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(300, 16))
    vectors = [c + draw.normal(size=16) * 0.08 for c in np.concatenate([centres, centres[:60], np.repeat(centres[:1], 150, 0)])]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None]), (904, [1.0, 2.0]), (905, []), (0, vectors[0].tolist())]
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    near = unit @ unit.T >= 0.9
    found = {r.vec_id: r for r in vector_forest.vector_links(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    links = near.sum(1) - 1
    assert all(found[k].n_links <= links[k] for k in range(len(vectors)))
    assert sum(found[k].n_links for k in range(len(vectors))) >= 0.95 * links.sum()
    assert all(found[k].n_links == 0 and found[k].kept for k in range(900, 906))


def labelled(spark, bad):
    texts = [f"{prose(30)} {bad if k % 4 == 0 else ''} {prose(20)}" for k in range(400)]
    table = spark.createDataFrame([(k, t, "en", int(k % 4 == 0)) for k, t in enumerate(texts)], "doc_id bigint, text string, lang string, y int")
    return table.where("doc_id < 300"), table.where("doc_id >= 300")


def test_toxicity_on_held_out_texts(spark, documents):
    sample, rest = labelled(spark, "dreadful")
    rows = toxicity.toxicity(rest, sample).collect()
    assert sum(r.toxic == bool(r.y) for r in rows) >= 0.95 * len(rows)
    scored = toxicity.toxicity(documents, sample.limit(0)).collect()
    assert len(scored) == documents.count() and all(0 <= r.score <= 1 for r in scored)


def test_toxicity_is_learnt_from_every_labelled_text(spark, tmp_path):
    """Long texts count as well, and no class is cut to a number of rows."""
    rows = [(k, " ".join(["plain", "dreadful" if k % 2 else "calm"] * 10_001), "en", k % 2) for k in range(60)]
    known = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, y int")
    new = spark.createDataFrame([(0, "so calm", None), (1, "so dreadful", None)], "doc_id bigint, text string, lang string")
    assert [r.toxic for r in toxicity.toxicity(new, known).orderBy("doc_id").collect()] == [False, True]
    many = spark.range(12_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"), (F.col("id") % 2).cast("int").alias("toxic"))
    assert labelled_documents(many, many.select("doc_id", "toxic"), "toxic", F.lit(True)).count() == 12_000


def test_encoder_forgets_pieces_but_not_their_ids(monkeypatch):
    ranks = byte_pairs.read_ranks(RANKS)
    texts = [prose(200) for _ in range(30)]
    whole = byte_pairs.Encoder(ranks).encode(texts)[0]
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 50)
    small, found = byte_pairs.Encoder(ranks), []
    for text in texts:
        found.append(small.encode([text])[0])
        assert len(small.known) <= 50 + 400
    assert np.array_equal(np.concatenate(found), whole)
    assert byte_pairs.Decoder(ranks).decode(whole)[0].tobytes().decode() == "".join(texts)
    assert not hasattr(byte_pairs.Decoder(ranks), "pairs")


def test_quality_on_held_out_texts(spark, documents):
    sample, rest = labelled(spark, "$$$ ||| " * 5)
    rows = quality.quality(rest, sample).collect()
    assert sum((r.score >= 0.5) == bool(r.y) for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in quality.quality(documents, sample).collect())


def test_empty_tables(spark, tmp_path):
    documents = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert ngram_join.ngram_components(documents).count() == 0
    assert repeats.remove_repeats(documents).count() == 0
    assert decontaminate.contamination(documents, spark.createDataFrame([], "item_id bigint, text string")).count() == 0
    assert byte_pairs.encode(documents, RANKS).count() == 0
    assert token_files.write_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), str(tmp_path)).count() == 0
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert web_archive.read_archives(web_archive.write_archives(pages, str(tmp_path)), str(tmp_path)).count() == 0
    assert main_text.extract(pages).count() == 0
    assert vector_forest.vector_links(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
