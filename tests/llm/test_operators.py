"""The training-data operators against plain versions, on small rows with odd ones among them."""

import base64
import hashlib
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwire.llm import (mixing, near_text, packing, plane_files, privacy, queries, token_ids,
                          toxicity, vectors, warc, web_text)
from tripwire.llm.components import components
from tripwire.llm.storage import folder, stored

# Made-up texts: empty, null, repeated, very long, with white space of all kinds.
TEXTS = ["One two three.", None, "", "One two three.", "ÉTÉ naïve\x1cc\x85d 12,5 it's <|endoftext|>x",
         "word " * 30_000, "a\n\tb", " ".join(f"w{i}" for i in range(3_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", [None, "b", "a"][i % 3], len(t or ""), "clash") for i, t in enumerate(TEXTS)]
    return stored(spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, size string"), "test")


@pytest.fixture(scope="module")
def ids():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(queries.word_tokenizer())
    return [np.array(e.ids, "<u4") for e in
            tokenizer.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def test_token_files_round_trip(spark, docs, ids):
    to = folder(spark, "test_tokens")
    files = plane_files.write_token_files(spark, docs, to, queries.word_tokenizer(), block_ids=1000,
                                          documents_per_file=3)
    got = plane_files.read_token_files(files, to).orderBy("doc_id").collect()
    want = [np.append(i, 2).astype("<u4") for i in ids]
    assert [(r.n_tokens, r.ids_crc32) for r in got] == [(len(w), zlib.crc32(w.tobytes())) for w in want]
    assert [r.start for r in got] == [0, *np.cumsum([len(w) for w in want])[:-1].tolist()]
    empty = plane_files.write_token_files(spark, docs.limit(0), f"{to}/empty", queries.word_tokenizer())
    assert plane_files.read_token_files(empty, f"{to}/empty").collect() == []


def test_bit_and_byte_planes_hold_the_ids():
    ids = np.random.default_rng(0).integers(0, 1 << 32, 1003, dtype=np.uint64).astype("<u4")
    for kind in ("byte", "bit"):
        assert (plane_files.from_planes(plane_files.to_planes(ids, kind), len(ids)) == ids).all()


def test_packing_fills_sequences_without_gaps(spark, docs, ids):
    pieces = stored(packing.token_pieces(spark, docs, queries.word_tokenizer(), 64), "test_pieces")
    got = packing.pack(spark, pieces, 64).orderBy("sequence_id", "offset").collect()
    assert sorted((r.doc_id, r.start, r.length) for r in got) == sorted(
        (d, at, min(64, len(i) + 1 - at)) for d, i in enumerate(ids) for at in range(0, len(i) + 1, 64))
    place = {}
    for r in got:
        assert r.offset == place.get(r.sequence_id, 0)
        place[r.sequence_id] = r.offset + r.length
    assert max(place.values()) <= 64
    assert packing.pack(spark, pieces.limit(0), 64).collect() == []


def test_packing_by_counts_is_as_good_as_known_optima():
    assert sum(n for _, n in packing.pack_counts({6: 3, 5: 2, 4: 5, 2: 1}, 10)) == 5
    rng = np.random.default_rng(1)
    for _ in range(50):
        counts = {int(s): int(n) for s, n in zip(rng.integers(1, 101, 20), rng.integers(1, 9, 20), strict=True)}
        patterns = packing.pack_counts(counts, 100)
        packed = {}
        for held, n in patterns:
            assert sum(held) <= 100
            for s in held:
                packed[s] = packed.get(s, 0) + n
        assert packed == counts
        total = sum(s * n for s, n in counts.items())
        assert sum(n for _, n in patterns) <= -(-total // 100) * 1.25 + 2


def test_mix_meets_targets_and_reruns_agree(spark, docs):
    got = mixing.mix(docs, block_words=16).orderBy("doc_id").collect()
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in TEXTS]
    assert [r.size for r in got] == sizes
    assert all(r.taken <= 2 * r.size for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(1.5 * sum(sizes))
    assert got == mixing.mix(docs, block_words=16).orderBy("doc_id").collect()
    mixed = mixing.mixed_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.where("doc_id = 7").collect()) == got[7].taken


def test_near_copies_of_texts(spark):
    words = [f"w{i}" for i in range(400)]
    edited = words[:100] + ["new"] + words[101:]
    texts = [" ".join(words), " ".join(edited), " ".join(words), " ".join(words[200:] + words[:200][::-1]),
             None, "", "two words", "two words", " ".join(words[:300] + ["x"] * 300)]
    rows = spark.createDataFrame([*enumerate(texts), (None, "two words")], "doc_id long, text string")
    got = {r.doc_id: (r.group_id, r.kept) for r in near_text.near_copies(rows).collect()}
    assert got == {0: (0, True), 1: (0, False), 2: (0, False), 3: (3, True), 4: (4, True), 5: (4, False),
                   6: (6, True), 7: (6, False), 8: (8, True), None: (None, True)}
    assert near_text.near_copies(rows.limit(0)).collect() == []


def test_near_copies_hand_few_texts_at_once_to_python(spark, monkeypatch):
    batch_rows, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", set()

    def noted(df, job):
        seen.add(int(spark.conf.get(batch_rows)))
        return stored(df, job)

    monkeypatch.setattr(near_text, "stored", noted)
    before = spark.conf.get(batch_rows)
    rows = spark.createDataFrame([(1, "one two three"), (2, "one two three")], "doc_id long, text string")
    assert near_text.near_copies(rows).count() == 2
    assert max(seen) <= 512 and spark.conf.get(batch_rows) == before


@pytest.mark.parametrize("hashes", [near_text.Shingles, toxicity.Features])
def test_workers_free_the_words_of_an_earlier_encoding(monkeypatch, hashes):
    monkeypatch.setattr(token_ids.SparkFiles, "get", lambda name: queries.word_tokenizer())
    encoder = token_ids.encoder("words.json")
    encoder.encode(["one two three"])
    hashes()("one two three")
    assert token_ids.encoder.cache_info().currsize == 0
    assert token_ids.encoder("words.json").encode(["one two three"]) == encoder.encode(["one two three"])


def test_near_copies_in_a_large_family_of_texts(spark):
    # Made-up letters of one form: 0.75 alike, and each second one 0.81 like the one before it.
    rng = np.random.default_rng(4)
    form = [[f"f{part}_{i}" for i in range(43)] for part in range(10)]
    texts = []
    for n in range(600):
        own = [f"own{n}_{part}" for part in range(10)]
        texts.append(" ".join(w for part, o in zip(form, own, strict=True) for w in [*part, o, f"{o}x", f"{o}y"]))
        for part in rng.permutation(10)[:7]:
            own[part] = f"new{n}_{part}"
        texts.append(" ".join(w for part, o in zip(form, own, strict=True) for w in [*part, o, f"{o}x", f"{o}y"]))
    h = [near_text.Shingles()(t) for t in texts[:4]]
    assert near_text.similarity(h[0], h[1], 0.8) > 0.8 > near_text.similarity(h[0], h[2], 0.7) > 0.7
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.group_id for r in near_text.near_copies(rows).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_near_copies_around_a_common_passage_against_all_pairs(spark):
    # Made-up texts: all hold one passage, with own words of different number before and after it.
    rng = np.random.default_rng(8)
    passage = [f"p{i}" for i in range(60)]
    texts = []
    for n in range(70):
        before, after = rng.integers(0, 14, 2)
        texts.append([f"b{n}_{i}" for i in range(before)] + passage + [f"a{n}_{i}" for i in range(after)])

    def alike(a, b):
        a, b = ([tuple(t[i:i + 5]) for i in range(len(t) - 4)] for t in (a, b))
        best = [0] * (len(b) + 1)
        for x in a:
            last = best[:]
            for j, y in enumerate(b, 1):
                best[j] = last[j - 1] + 1 if x == y else max(last[j], best[j - 1])
        return best[-1] / (len(a) + len(b) - best[-1]) >= 0.8

    group = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if group[i] != group[j] and alike(a, texts[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < len(texts) - 10
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.group_id for r in near_text.near_copies(rows).collect()} == dict(enumerate(group))


def test_components(spark):
    links = [(5, 4), (4, 3), (3, 2), (2, 1), (9, 8), (8, 9), (7, 7)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (8, 8), (9, 8)]


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 8))
    rows = [*base.tolist(), *(base[:20] + rng.normal(size=(20, 8)) * 0.15).tolist(), base[0].tolist()]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, []]
    df = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>")
    x = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    near = x @ x.T >= 0.9
    for block_rows in (1000, 16):
        got = {r.vec_id: r for r in vectors.near_duplicates(df, 0.9, block_rows).collect()}
        assert [got[i].n_links for i in range(len(rows) + 5)] == [*(near.sum(1) - 1).tolist(), 0, 0, 0, 0, 0]
        assert all(got[i].component_id == got[j].component_id for i, j in zip(*near.nonzero(), strict=True))
        assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
        whole = df.where(vectors.is_sound("embedding")).select(
            "vec_id", F.transform("embedding", lambda v: F.floor(v * 256)).alias("vector"))
        top = vectors.top_products(whole, F.col("vec_id") % 5 == 0, 3, block_rows).collect()
        q = np.floor(np.array([*rows, [0.0] * 8]) * 256)
        ids = np.array([*range(len(rows)), len(rows) + 1])
        want = {(int(ids[a]), k + 1, int(ids[b]), int(q[a] @ q[b])) for a in range(len(ids)) if ids[a] % 5 == 0
                for k, b in enumerate([b for b in np.lexsort((ids, -(q @ q[a]))) if b != a][:3])}
        assert set(map(tuple, top)) == want


def test_toxicity_learns_a_word_and_skips_held_out_labels(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 300, 30)) + (" nastyword" if n % 4 == 0 else "")
             for n in range(800)]
    rows = spark.createDataFrame([(n, t, int(n % 4 == 0)) for n, t in enumerate(texts)],
                                 "doc_id long, text string, toxic int")
    model = toxicity.train(rows, rows.where("doc_id < 600").select("doc_id", "toxic"))
    scored = rows.where("doc_id >= 600").select("toxic", toxicity.score(model).alias("p")).collect()
    assert np.mean([(r.p >= 0.5) == bool(r.toxic) for r in scored]) > 0.97
    nothing = toxicity.train(rows, rows.limit(0))
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    assert all(r[0] < 0.01 for r in odd.select(toxicity.score(nothing)).collect())


def test_main_text_of_pages(spark):
    # Made-up pages of one site; the box without a telling name is on all of them.
    page = ("<html><head><title>T</title><script>x='<p>no</p>'</script></head><body><div id=x1>Our shop"
            "</div><nav>menu</nav>{}<footer>foot</footer></body></html>")
    bodies = ["<article><h1>A &amp; b</h1><p>one\n two<br>three<p>four<div class='comments'>c</div></article>",
              *(f"<div><p>text {i}</p></div>" for i in range(8))]
    rows = [(i, f"https://a.example/{i}", page.format(b)) for i, b in enumerate(bodies)]
    rows += [(50, None, None), (51, "https://b.example/", ""), (52, "x", "<p>open <b")]
    got = {r.page_id: r.text for r in web_text.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "A & b\none two three\nfour", **{i: f"text {i - 1}" for i in range(1, 9)},
                   50: "", 51: "", 52: "open"}


def _texts_of_pages(spark, bodies):
    rows = [(i, f"https://a.example/{i}", f"<html><body>{b}</body></html>") for i, b in enumerate(bodies)]
    got = web_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


def test_boxes_repeated_inside_articles_are_cut(spark):
    # Made-up pages; the last six are copies of one article.
    page = "<article><h2>Method</h2><p>text {}</p>{}<table><tr><td>yes<td>{}</table></article>"
    bodies = [page.format(i, "<div class=x1><h3>Offer</h3>Buy now</div>", i) for i in range(8)]
    bodies += [page.format("copied", "", "no")] * 6
    assert _texts_of_pages(spark, bodies) == [
        *(f"Method\ntext {i}\nyes\n{i}" for i in range(8)), *["Method\ntext copied\nyes\nno"] * 6]


def test_a_sentence_that_many_articles_have_is_their_own(spark):
    body = "<article><p>text {}</p><p>Released under the MIT License.</p><ul><li>free</ul></article>"
    assert _texts_of_pages(spark, [body.format(i) for i in range(10)]) == [
        f"text {i}\nReleased under the MIT License.\nfree" for i in range(10)]


def test_empty_tables_and_long_texts(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_text.extract(pages).collect() == []
    assert warc.write_archives(spark, pages, folder(spark, "test_none")).collect() == []
    nothing = spark.createDataFrame([], "doc_id long, text string, source string")
    assert near_text.near_copies(nothing).collect() == near_text.without_near_copies(nothing).collect() == []
    assert privacy.find(nothing).collect() == mixing.mix(nothing).collect() == mixing.mixed_documents(nothing).collect() == []
    rows = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.near_duplicates(rows, least=0.9).collect() == []
    long = " ".join(f"w{i}" for i in range(200_000))
    docs = spark.createDataFrame([(1, long, "a"), (2, long + " end", "b"), (3, "short", None)], nothing.schema)
    assert [r.group_id for r in near_text.near_copies(docs).orderBy("doc_id").collect()] == [1, 1, 3]
    mixed = {r.doc_id: r for r in mixing.mix(docs).collect()}
    assert all(abs(r.taken - r.target) < 1 for r in mixed.values()) and mixed[3].taken == 2
    assert sum(len(r.text.split()) for r in mixing.mixed_documents(docs).collect()) == sum(r.taken for r in mixed.values())
    page = [(1, "https://c.example/", f"<article><p>{long}</p></article>")]
    assert web_text.extract(spark.createDataFrame(page, pages.schema)).first().text == long


def test_templates_of_a_section_are_cut_on_hosts_of_any_size(spark):
    bodies = [f"<div>{'<div>Our week of offers</div>' if i < 6 else ''}<p>text {i}</p></div>" for i in range(100)]
    assert _texts_of_pages(spark, bodies) == [f"text {i}" for i in range(100)]


def test_parts_of_articles_with_telling_words_in_their_names_are_kept(spark):
    body = ("<article><h2 id=market-share><a href=#>Share</a></h2><section id=related-work>Others</section>"
            "<p id='notice-period'>A month</p><div class='share'>Send</div><div class='cookie-banner'>Agree</div>"
            "<div id=comments class=comments-area>Nice</div><ul class=related-posts><li><a>More</a></ul></article>")
    kept = "Share\nOthers\nA month"
    assert _texts_of_pages(spark, [body, re.sub("</?article>", "", body)]) == [kept, kept]


def test_personal_data_and_words_that_give_it_away(spark):
    # Made-up addresses and numbers.
    texts = ["😀 a@b.co, 10.0.0.256 10.0.0.1, 4111 1111 1111 1111 +1 (202) 555-0100", None, "", "a@b.c_d@e.f"]
    filler = ["river stone", "cloud seven", "green field", "quiet lamp"]
    texts += [f"{a} zorblatt writes from z@corp.example about {b}" for a, b in zip(filler, filler[1:], strict=False)]
    texts += [f"{w} writes from or about nothing {i}" for i in range(60) for w in filler]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in privacy.find(rows).collect()}
    assert [(s.kind, s.start, s.end) for s in got[0].entities] == [
        ("email", 2, 8), ("ip", 21, 29), ("card", 31, 50), ("phone", 51, 68)]
    assert [s.value for s in got[3].entities] == ["a@b.c", "_d@e.f"]
    assert [s.value for s in got[4].terms] == ["zorblatt"]
    assert sum(len(r.terms) for r in got.values()) == 3
    clean = {r.doc_id: r.text for r in privacy.sanitise(rows).collect()}
    assert clean[4] == "river stone [TERM] writes from [EMAIL] about cloud seven"
    assert clean[1] is None and clean[60] == texts[60]


def test_many_and_overlapping_spans_are_replaced_whole(spark):
    # Made-up addresses and numbers; "+4222..." is both a card and a phone number.
    many = " ".join(f"é{i} n{i}@x{i}.org" for i in range(300))
    rows = spark.createDataFrame(
        [(1, many), (2, "call +4222 2222 22222, then 10.0.0.1"), (3, "a@b.co"), (4, "none"), (5, None)],
        "doc_id long, text string")
    found = {r.doc_id: r for r in privacy.find(rows).collect()}
    assert [s.value for s in found[1].entities] == [f"n{i}@x{i}.org" for i in range(300)]
    assert all(many[s.start:s.end] == s.value for s in found[1].entities)
    clean = {r.doc_id: r.text for r in privacy.sanitise(rows).collect()}
    assert clean == {1: " ".join(f"é{i} [EMAIL]" for i in range(300)), 2: "call [PHONE], then [IP]",
                     3: "[EMAIL]", 4: "none", 5: None}


def test_rare_names_far_from_an_address_give_it_away(spark):
    # Made-up letters: two with one sender each, two copies of another, and many without an address.
    rng = np.random.default_rng(5)
    prose = [" ".join("".join(rng.choice(list("abcdefgh"), 3)) for _ in range(200)) for _ in range(300)]
    texts = [f"Quillfeather {prose[0]} q@post.example", f"Quillfeather {prose[1]} q@post.example",
             f"Copied {prose[2]} unusualword c@post.example", f"Copied {prose[2]} unusualword c@post.example again",
             f"Onceonly {prose[3]} o@post.example", *prose[4:]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [s.value for s in r.terms] for r in privacy.find(rows).collect() if r.terms}
    assert got == {0: ["Quillfeather"], 1: ["Quillfeather"]}


def test_archives_round_trip(spark):
    pages = [(3, "u3", "same"), (1, "u1", "same"), (2, None, None), (7, "a\nb", ""), (5, "u5", "é" * 70_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    to = folder(spark, "test_pages")
    files = warc.write_archives(spark, df, to, pages_per_shard=2, file_bytes=200)
    got = {r.page_id: r for r in warc.read_archives(files, to, payloads=True).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 7: ("revisit", 2), 5: ("response", None)}
    for i, _, html in pages:
        data = (html or "").encode()
        assert got[i].payload_bytes == len(data)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[i].record_type == "revisit" or bytes(got[i].payload) == data
    again = warc.write_archives(spark, df, f"{to}-again", pages_per_shard=2, file_bytes=200)
    contents = [{r.file: Path(d, r.file).read_bytes() for r in f.collect()}
                for f, d in ((files, to), (again, f"{to}-again"))]
    assert contents[0] == contents[1]
