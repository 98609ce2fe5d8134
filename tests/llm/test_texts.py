"""Text extraction, tokenisers, archives, URL rules and classifiers on small rows made up for the tests."""

from __future__ import annotations

import io
import os
import random
import re

import numpy as np

from ledgerflow.llm import html_text, packing, quality_rules, secrets, sentencepieces, toxicity, url_rules, warc

ODD = ["", " ", "  a  b \n c", "tab\t x ", "it's we'll 123\r\n\r\n x", "<|endoftext|> <s>", "日本 語 😀\x00", "▁ x▁▁", "a" + " " * 40]


def test_article_text():
    page = """<html><head><title>no</title></head><body><header>Site</header><nav>menu</nav><main><article>
      <h1>T &amp; x&eacute;</h1><p>One <i>two</i>
      three<p>Four<ul><li>a<li>b</ul><aside>no</aside><div class="share-buttons">no</div></article>
      <section class="comments">no</section></main><footer>no</footer>"""
    assert html_text.main_text(page) == "T & xé\nOne two three\nFour\na\nb"
    assert html_text.main_text(None) == html_text.main_text("<nav>x</nav>") == ""


def test_article_text_is_kept_whatever_its_ids_and_wrapping():
    article = '<h2 id="search">Search</h2><section id="related-work"><p>Earlier studies of the lake</p></section>'
    text = "Search\nEarlier studies of the lake"
    assert html_text.main_text(f"<body><p>no<article>{article}</article></body>") == text
    assert html_text.main_text(f"<body><form id=f><article>{article}</article></form><form>Find</form></body>") == text
    assert html_text.main_text("<form><div>All of it</div></form>") == "All of it"
    assert html_text.main_text("<!-- <main> --><script>'<article>'</script><div>All of it</div>") == "All of it"
    assert html_text.main_text("<div>A long text about the lake</div><article>Teaser</article>").startswith("A long text")


def test_repeated_subtrees_of_a_site_are_deleted(spark):
    pages = [(i, "http://h.example/x", f"<body><div>Our club</div><p>Page {i}</p></body>") for i in range(8)]
    pages += [(9, None, None), (10, "http://other.example", "<div>Our club</div>")]
    got = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Page {i}" for i in range(8)} | {9: "", 10: "Our club"}


def test_notices_on_a_part_of_a_large_site_are_deleted(spark):
    notice = "<div>Closed on Monday</div>"
    pages = [(i, "http://h.example/x", f"<body>{notice if i % 5 < 2 else ''}<p>Page {i}</p></body>") for i in range(30)]
    pages += [(40 + i, "http://few.example/", f"<body>{notice}<p>Page {40 + i}</p></body>") for i in range(3)]
    got = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Page {i}" for i in range(30)} | {
        40 + i: f"Closed on Monday\nPage {40 + i}" for i in range(3)}


def test_ids_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = packing.encoder(packing.default_ranks())
    assert all(library.encode(t, add_special_tokens=False).ids == encode(t) for t in [*ODD, "a <|endoftext|>  b<|endoftext|>"])
    assert encode("a<|endoftext|>b") == [64, 50256, 65]


def test_packing_is_gapless_and_complete(spark):
    rng = random.Random(2)
    docs = [(i, "word " * rng.choice([0, 3, 500, 900, 2047, 2048, 5000])) for i in range(60)] + [(7, None)]
    pieces = packing.pack_texts(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    encode = packing.encoder(packing.default_ranks())
    total = sum(len(encode(t or "")) + 1 for _, t in docs)
    assert sum(p.length for p in pieces) == total
    sequences: dict = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)]).tolist()]
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048
    assert len(sequences) <= 1.15 * total / 2048 + 1
    assert packing.pack_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sequences_of_different_problems_stay_apart(spark):
    pieces = spark.createDataFrame([(i, 1500) for i in range(80)], "doc_id long, length long")
    got = packing.pack(pieces, problem=4, epochs=1).collect()
    assert len({r.sequence_id for r in got}) == 80 and {r.offset for r in got} == {0}


def test_pieces_equal_the_sentencepiece_library():
    table = sentencepieces.prefix_table(os.path.join(os.environ["TOKENIZER_DIR"], sentencepieces.MODEL))
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("ab  \n.,'é日ßAB12▁\t=-") for _ in range(rng.randrange(40))) for _ in range(500)]
    assert all(table.encode(t) == table.library.encode(t) for t in texts)


def test_archive_members_are_read_once_wherever_ranges_end():
    data = b"".join(warc.record("response", f"urn:page:{i}", "http://x", b"p" * i * 7, "d", None, "2024-01-01T00:00:00Z")
                    for i in range(40))
    for size in (1, 50, 333, len(data)):
        found = [warc.parse(m)[0] for a in range(0, len(data), size)
                 for m in warc.members(io.BytesIO(data), a, min(a + size, len(data)))]
        assert found == [f"urn:page:{i}" for i in range(40)]


def test_archives_round_trip_with_revisits(spark, tmp_out):
    long = "é" * 80
    pages = [(3, "http://a", long), (1, "http://b", long), (2, None, None), (5, "u", ""), (6, "v", "short"), (7, "w", "short")]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), tmp_out)
    got = {r.record_id: (r.record_type, r.payload_bytes, r.refers_to) for r in warc.read_archives(files, 100).collect()}
    assert got["urn:page:1"] == ("response", 160, None) and got["urn:page:3"] == ("revisit", 160, "urn:page:1")
    assert len(got) == 6 and got["urn:page:2"][:2] == ("response", 0) and got["urn:page:7"][0] == "response"


def test_url_rules_match_brute_force(spark):
    urls = ["http://A.example.NET/en/x?q", "https://net/a", "http://net", "x://example.net/fr/#", None, "no scheme",
            "http://b.example.com/de/1", "http://my.org/fr/", "http://casino.org/fr/x", "http://casino-x.org/", "http://xnet/"]
    got = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), url_rules.rule_table(spark))
    for r in got.collect():
        match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r.url or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        fits = [(len(rule), rule, verdict) for verdict, rule in url_rules.SITE_RULES for h, _, p in [rule.partition("/")]
                if ("." + host).endswith("." + h) and path.startswith("/" + p)]
        want = max(fits, default=(0, None, "block" if "casino" in host else "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, want[1], want[2])


def test_text_counts_match_brute_force(spark):
    rng = random.Random(4)
    texts = ["", None, "a", "x y z x y z", "#* <b>\n\n a b\na b\n"] + [
        "".join(rng.choice("ab \n\t|é") for _ in range(rng.randrange(200))) for _ in range(40)]
    rows = quality_rules.text_counts(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    for r in rows:
        t = r.text or ""
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", t), [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [*zip(words, words[1:], words[2:])]
        marked = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert tuple(r)[1:] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in t),
                                len(lines) - len(set(lines)), len(marked))


def test_quality_rejects_outliers_and_keeps_the_rest(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))
    rows = [(i, " ".join(word() for _ in range(rng.randint(60, 400))), "en" if i % 3 else None, "s") for i in range(300)]
    rows += [(900, " ".join("|#" + word() for _ in range(100)), "en", "s"), (901, "short", "en", None), (902, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert sorted(r.doc_id for r in quality_rules.keep_good(docs).collect()) == list(range(300))


def test_toxicity_learns_words():
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["sun", "rain", "tree", "road", "lamp"]) for _ in range(30)) for _ in range(400)]
    marked = [t + " vilest" if i % 4 == 0 else t for i, t in enumerate(texts)]
    found = [np.unique(np.append(f, np.int32(0))) for f in toxicity.Hasher().features(marked)]
    at, values = toxicity.fit_weights([(f, int(i % 4 == 0)) for i, f in enumerate(found[:300])])
    table = np.zeros(1 << toxicity.BITS)
    table[at] = values
    assert all((toxicity.sigmoid(table[f].sum()) >= 0.3) == (i % 4 == 0) for i, f in enumerate(found[300:], 300))


def test_secrets_are_masked_and_harmless_strings_stay(spark):
    rng = random.Random(9)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(32))  # made-up values, no real credentials
    keys = [key() for _ in range(40)]
    rows = [(i, f'x token = "{k}" y', "s", 0, "z") for i, k in enumerate(keys)]
    rows += [(100 + i, f"mail a.b{i}@mail.example.com or 12345678901234{i:02d}", "s", 0, None) for i in range(40)]
    rows += [(200, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, value string")
    got = {r.doc_id: r for r in secrets.remove_secrets(docs).collect()}
    assert len(got) == 81 and all(got[i].text == f'x token = "{secrets.MASK}" y' for i in range(40))
    assert all(got[r[0]].text == r[1] for r in rows[40:]) and got[0].n_chars == len(got[0].text) and got[0].value == "z"


def test_values_after_a_credential_name_are_masked_whatever_they_look_like(spark):
    # Made-up values, no real credentials.
    letters = "qzxvkwjhgtrplmnbvcxzqwkjhgfdspwq"
    assigned = ['password = "hunter2"', 'secret: "Tr0ub4dor&3"', f"token={letters}", '{"passwd": "a b;c"}']
    rows = [(i, f"a hunter {text} and more", "s", 0) for i, text in enumerate(assigned * 10)]
    rows += [(100 + i, f"mail a.b{i}@mail.example.com or 12345678901234{i:02d}", "s", 0) for i in range(40)]
    got = secrets.remove_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long"))
    texts = {r.doc_id: r.text for r in got.collect()}
    m = secrets.MASK
    assert [texts[i] for i in range(4)] == [f"a hunter {t} and more" for t in (
        f'password = "{m}"', f'secret: "{m}"', f"token={m}", f'{{"passwd": "{m}"}}')]
    assert all(texts[r[0]] == r[1] for r in rows[40:])
    found = lambda text: [text[a:b] for a, b in secrets.candidates(text)]
    assert found("?token=ab&key=c&x=1 monkeys: x, pwd: é!.") == ["ab", "c", "é!"]


def test_copies_do_not_crowd_out_other_labelled_findings(spark):
    labelled = [([float(label), float(i)], float(label)) for label in (0, 1) for i in range(10) for _ in range(50)]
    # Made-up values; the last has a provider's format but is no real key.
    findings = [("a", "", [1.0, 3.0]), ("b", "", [0.0, 3.0]), ("AKIA" + "Q7" * 8, "", [0.0, 3.0])]
    got = secrets.judge_findings(spark.createDataFrame(findings, "value string, before string, features array<double>"),
                                 spark.createDataFrame(labelled, "features array<double>, label double"), most=20)
    assert {r.value[:4]: r.is_secret for r in got.collect()} == {"a": True, "b": False, "AKIA": True}


def test_only_texts_that_may_hold_secrets_are_shuffled_to_be_masked(spark):
    # Credentials made up for the test.
    texts = ["password = hunter2", "toKen :\n 'abc'", "ſecret\"]\x1c=>x1", "APİ : zz9", "see a1b2c3d4e5f6g7 there",
             "Pwd =  `long words here`", "bearer" + " " * 24 + "= abc"]
    plain = ["A note: nothing here = nothing", "", "key points follow", "call 555 1234", None]
    docs = spark.createDataFrame([(i, t, "notes.txt", 0) for i, t in enumerate(texts + plain)],
                                 "doc_id long, text string, source string, n_chars long")
    assert all(secrets.candidates(t) for t in texts) and not any(secrets.candidates(t or "") for t in plain)
    held = {r.doc_id: r.held for r in docs.select("doc_id", secrets.may_hold_candidates().alias("held")).collect()}
    assert held == {i: i < len(texts) for i in held}
    masked = secrets.remove_secrets(docs)
    joined = masked._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter")[1].split("Aggregate")[0]
    assert "RLIKE" in joined
    assert {r.doc_id: r.text for r in masked.collect() if r.doc_id >= len(texts)} == dict(enumerate(plain, len(texts)))
