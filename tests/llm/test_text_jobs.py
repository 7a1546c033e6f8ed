"""Text preparation jobs against plain-Python versions, on small rows with odd cases."""

import base64
import gzip
import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm import (
    crf,
    decontamination,
    line_rules,
    main_text,
    packing,
    personal_data,
    quality,
    sharding,
    similar_sets,
    tokenizing,
    url_filter,
    warc,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, repeats, markup signs, one long text, empty and NULL."""
    r = random.Random(3)
    words = ["".join(r.choices("abcdeé", k=r.randint(1, 8))) for _ in range(400)]
    base = [" ".join(r.choices(words, k=r.randint(30, 200))) for _ in range(30)]
    out = [None, "", "  \n\t", "one", "a b c", "ONE", *base, *base[:5]]
    for text in base[:8] * 4:
        changed = text.split(" ")
        for _ in range(r.randint(1, 4)):
            changed[r.randrange(len(changed))] = r.choice(words) + "x"
        out.append(" ".join(changed))
    out += ["line one here\n" * 9, "#a $b% c|d " * 40, " ".join(r.choices(words, k=30000))]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "clash") for k, t in enumerate(texts)] + [(None, texts[6], None), (7, texts[7], "clash")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string").repartition(3)


def words_of(text):
    return WORD.findall(text or "")


def test_line_counts(docs):
    model = crf.LineModel(quality._line_features(pa.array(["a"]))[0][0] * 0, crf.np.zeros((2, 2)))
    for row in line_rules.apply_line_rules(docs, model).collect():
        words = words_of(row.text)
        seen = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        inside = {k + j for k in range(len(words) - 7) for j in range(8) if seen[tuple(words[k : k + 8])] > 1}
        lines = [line for line in (row.text or "").split("\n") if words_of(line)]
        expected = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", row.text or "")), len(lines) - len(set(lines)), len(inside)
        assert tuple(row[name] for name in line_rules.COUNTS) == expected
        assert row.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))


def test_viterbi_and_marginals_match_enumeration():
    r = crf.np.random.default_rng(1)
    unary, pairs, bounds = r.normal(size=(7, 2)), r.normal(size=(2, 2)), crf.np.array([0, 4, 4, 5, 7])
    best, (good, _, _) = crf.best_labels(unary, bounds, pairs), crf.marginals(unary, bounds, pairs)
    for a, b in zip(bounds[:-1], bounds[1:]):
        paths = [[k >> j & 1 for j in range(b - a)] for k in range(1 << (b - a))]
        total = [sum(unary[a + j, y] for j, y in enumerate(p)) + sum(pairs[x, y] for x, y in zip(p, p[1:])) for p in paths]
        weight = crf.np.exp(total)
        assert b == a or list(best[a:b]) == paths[int(crf.np.argmax(total))]
        for j in range(b - a):
            assert good[a + j, 1] == pytest.approx(sum(w for w, p in zip(weight, paths) if p[j]) / weight.sum())


def test_quality_of_held_out_documents(spark, medium):
    scored = quality.document_quality(spark, medium).toPandas()
    labels = spark.read.parquet(f"{medium}/labels.parquet").toPandas()
    both = scored.merge(labels, on="doc_id")
    both = both[both.held_out]
    assert len(both) > 50 and (both.predicted == both.quality).mean() > 0.97
    assert scored.score.between(0, 1).all()


def test_adverts_inside_prose_get_their_own_label(spark, medium):
    # Made-up prose with a run of adverts in its middle.
    r = random.Random(2)
    prose = lambda: " ".join("".join(r.choices("aeinorst", k=r.randint(2, 8))) for _ in range(25)).capitalize() + ", and so on."
    adverts = ["BUY!! " + " ".join("".join(r.choices("AEINORST", k=6)) + "!!" for _ in range(8)) for _ in range(3)]
    lines = [*(prose() for _ in range(9)), *adverts, *(prose() for _ in range(8))]
    model = line_rules.fit_content_model(spark, medium)
    judged = line_rules.apply_line_rules(spark.createDataFrame([("\n".join(lines),), ("\n".join(adverts * 2),)], "text string"), model).collect()
    share = 1 - sum(len(line) + 1 for line in adverts) / (len("\n".join(lines)))
    assert judged[0].content_share == pytest.approx(share, abs=0.01) and judged[0].kept
    assert judged[1].content_share == 0 and not judged[1].kept


def test_long_texts_take_part_in_training(spark):
    # Made-up texts, all with more lines than are used of one.
    rows = [(k, k % 2, "\n".join(["a quiet line of prose, as usual", "LOUD!! LINE!!"][k % 2] + f" {j}" for j in range(150 + k))) for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, label int, text string")
    model = quality.fit_line_model(docs.select("doc_id", "text"), docs.select("doc_id", "label"))
    assert all((r.score > 0.9) == (r.label == 1) for r in quality.score_quality(docs, model).collect())


def test_quality_without_labels_or_rows(spark, docs):
    labels = spark.createDataFrame([], "doc_id bigint, label int")
    model = quality.fit_line_model(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert scores[1] == 0 and scores[6] == pytest.approx(0.5)
    assert quality.score_quality(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (2, 50)])
def test_similar_sets_match_brute_force(docs, texts, words, percent):
    rows = [(r.doc_id, [w.lower() for w in words_of(r.text)]) for r in docs.collect()]
    sets = [{tuple(w[k : k + words]) for k in range(max(len(w) - words + 1, min(len(w), 1)))} for _, w in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    expected = Counter((rows[k][0], len(sets[k]), least[group[k]]) for k in range(len(rows)))
    assert Counter(map(tuple, similar_sets.link_similar(docs, words, percent).collect())) == expected


@pytest.mark.parametrize("pass_bytes", [1 << 25, 300])
def test_benchmark_passages(spark, docs, texts, pass_bytes):
    long = words_of(texts[8])
    items = [("a", re.sub("[a-z]", lambda m: m[0].upper(), " ".join(long[3:20]))), ("b", " ".join(long[15:27])), ("c", "one"), ("d", None), ("e", "?!"), ("f", texts[9]), ("g", "a b c")]
    frame = spark.createDataFrame(items, "item_id string, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        found = word.findall((text or "").lower())
        for k in range(max(len(found) - 9, min(len(found), 1))):
            windows.setdefault(tuple(found[k : k + 10]), set()).add(item)
    for row in decontamination.find_contamination(docs, frame, pass_bytes=pass_bytes).collect():
        found, hit, names = word.findall((row.text or "").lower()), set(), set()
        for window, owners in windows.items():
            for k in range(len(found) - len(window) + 1):
                if tuple(found[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    names |= owners
        assert (row.n_words, sum(m.length for m in row.matches), row["items"]) == (len(found), len(hit), sorted(names))


def test_shared_benchmark_opening_is_searched_once(spark):
    # Made-up items and texts that all begin with the same instruction.
    opening = " ".join(f"word{k}" for k in range(40))
    items = [(f"i{k:03}", f"{opening} item{k}") for k in range(300)]
    windows = decontamination.item_windows(pa.array([text for _, text in items]), 10)
    assert len(windows.keys) == 31 + 300
    texts = pa.array([f"text{k} {opening}" for k in range(500)])
    blocks = decontamination.text_blocks(texts)
    hits = sum(len(decontamination.find_items(b, windows, decontamination._Vocabulary(windows.vocabulary))[1]) for b in blocks)
    assert hits == 500 * 31
    docs = spark.createDataFrame([(k, text) for k, text in enumerate(texts.to_pylist())], "doc_id int, text string")
    found = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert all(r["items"] == [k for k, _ in items] and r.matches == [(1, 40)] for r in found)


def test_packing_round_trip(docs, texts):
    model = packing.read_tokenizer()
    plain = Tokenizer.from_str(model)
    sequences, pieces = {}, {}
    for row in packing.pack(docs.where("doc_id != 7"), model, window=64).collect():
        ids = list(memoryview(row.ids).cast("I"))
        sequences.setdefault(row.sequence_id, []).append((row.offset, len(ids)))
        pieces.setdefault(row.doc_id, []).append((row.start, ids))
    for k, text in enumerate(texts):
        if k != 7:
            assert [i for _, ids in sorted(pieces[k]) for i in ids] == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert (total := sum(n for _, n in parts)) <= 64 and total & (total - 1) == 0


def test_packing_holds_a_bounded_number_of_windows():
    # No two of these documents fit into one window.
    packer, cut = packing.LevelPacker(100, most_open=50), []
    for k in range(1000):
        cut += packer.add(k, packing.np.arange(60, dtype="u4"))
        assert sum(map(len, packer.open)) == packer.counts.sum() <= 50
    assert len(cut) > 500 and all(sum(len(ids) for _, _, ids in window) == 100 for window in cut)
    pieces = sorted((row, start, ids.tolist()) for window in cut + packer.close() for row, start, ids in window)
    for k in range(1000):
        assert [i for row, _, ids in pieces if row == k for i in ids] == list(range(60))


def test_ids_equal_those_of_unsplit_texts():
    model = packing.read_tokenizer()
    plain = Tokenizer.from_str(model)
    odd = ["It's <|endoftext|> ok", "Áb É×÷ ñ 12 3a\x1cb", "<|ENDOFTEXT|>", "don't!!'s 日本語 ΑΣ a'S", "İ ß ẞ é", "a\tb\nc\u0085d ½", " ́a", ""]
    got = tokenizing.token_ids(pa.array(odd), tokenizing.WordPieceIds(model))
    assert [list(ids) for ids in got] == [plain.encode(t, add_special_tokens=False).ids for t in odd]


def test_archives_round_trip(spark, tmp_path):
    payloads = [(1, "<p>é</p>"), (2, None), (3, "<p>é</p>"), (4, ""), (None, "x\r\n\r\ny"), (5, "z" * 300_000)]
    rows = spark.createDataFrame([(k, f"http://a/{k}", p) for k, p in payloads], "record_id bigint, uri string, payload string")
    index = {r.record_id: r for r in warc.archive(rows, str(tmp_path / "out")).collect()}
    assert {k for k, r in index.items() if r.record_type == "revisit"} == {"3", "4"}
    assert (index["3"].refers_to, index["4"].refers_to) == ("1", "2")
    for key, payload in payloads:
        row, data = index[None if key is None else str(key)], (payload or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        with open(row.archive.removeprefix("file:"), "rb") as file:
            file.seek(row.offset)
            record = gzip.decompress(file.read(row.length))
        assert record.endswith((data if row.record_type == "response" else b"\r\n\r\n") + b"\r\n\r\n")


def test_main_text_of_a_page():
    page = """<html><head><title>T</title></head><body><header><a href=/>Site</a></header><ul class="main-menu"><li>Home<li>News</ul>
    <div id=wrap><div class="story"><h1>A  title</h1><p>First &amp; long paragraph, with <b>bo</b>ld words, and more of it.<p>Second one;
    it also has text, enough to count.</div><div class="sidebar">Other news, read it now, today, please.</div>
    <section id="comments"><p>I disagree, strongly, with all of this, as a reader.</p></section></div><footer>&copy; us</footer>"""
    assert main_text.main_text(page) == "A title First & long paragraph, with bold words, and more of it. Second one; it also has text, enough to count."
    assert main_text.main_text("") == "" and main_text.main_text("<nav>Home</nav>") == ""


LONG = "This made-up paragraph is long, has commas, and ends here. It goes on, with more words, for a while."


@pytest.mark.parametrize("article", [
    f"<div id=post><div class=title><h1>Title</h1></div><div class=text>{LONG}</div></div>",
    f"<div><h1>Title</h1></div><div><b>A short lead.</b></div><div class=text><p>{LONG}<p>{LONG}</div>",
    f"<section><h1>Title</h1><p>{LONG}</p></section><section><h2>Part</h2><p>{LONG}</p></section><section><h2>End</h2><ul><li>Short, last.</ul></section>",
    f"<h1>Title</h1><article><p>{LONG}</p><div>By A Writer</div></article>",
    f"<div><header><h1>Title</h1></header><div><p>{LONG}</p></div></div>",
])
def test_article_in_several_holders(article):
    page = "<body><nav>Home</nav><div><a href=/a>News</a></div><div><a href=/b>Sports</a></div>{}<footer>The site, 2020.</footer></body>"
    assert main_text.main_text(page.format(article)) == " ".join(re.sub("<[^>]*>", " ", article).split())


@pytest.mark.parametrize("names", ['class="site no-sidebar"', "class=with-comments", "class='overflow-hidden'", "id=legal-news", "style='visibility:hidden'"])
def test_wrapper_named_like_something_else(names):
    page = f"<body><div {names}><div class=menu>Home, sweet home.</div><h1>Title</h1><p>{LONG}</p><div class=comments>I disagree.</div></div>"
    assert main_text.main_text(page) == f"Title {LONG}"


def test_links_and_names_inside_sentences():
    page = "<h1 id=legal-notice>Legal notice</h1><p><b class=social>Go</b> to <a href='/hidden-lake'>the lake</a>, now<i hidden>!</i>, or <a class=share>later</a>.</p>"
    assert main_text.main_text(page) == "Legal notice Go to the lake, now, or later."


def test_article_without_holder():
    assert main_text.main_text(f"<h1>Title</h1><p>{LONG}</p><ul><li>one<li>two</ul>") == f"Title {LONG} one two"


def test_shards_and_slots(docs, spark):
    tree = sharding.even_tree(16)
    keys = spark.range(4000).select(
        sharding.tree_shard(sharding.F.col("id"), tree).alias("old"),
        sharding.tree_shard(sharding.F.col("id"), [*tree, ("new", "rack", 16, 1.0)]).alias("new"),
    ).toPandas()
    assert ((keys.old == keys.new) | (keys.new == 16)).all() and keys.old.value_counts().between(180, 330).all()
    numbered = sharding.number_rows(docs.selectExpr("doc_id", "doc_id % 2 as side"), "side", "slot").where("side is not null").toPandas()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in numbered.groupby("side"))


@pytest.mark.parametrize("built", [4, 16])
def test_each_added_shard_only_takes_documents(spark, small, built):
    shard_of = lambda frame, column: {r.doc_id: r[column] for r in frame.select("doc_id", column).collect()}
    for shards in range(built, built + 3):
        now = sharding.shard_documents(spark, small, shards, built)
        old, grown = shard_of(now, "shard"), shard_of(now, "grown_shard")
        assert grown == shard_of(sharding.shard_documents(spark, small, shards + 1, built), "shard")
        assert {grown[k] for k in old if grown[k] != old[k]} == {shards}


def test_urls(spark):
    rows = [
        (1, "HTTP://Shop.Example.NET/en/1?x", "allow", "example.net/en/"), (2, "http://b.net/", "block", "net/"), (3, "http://b.net", "allow", None),
        (4, "http://freecasino.example.com/x", "block", None), (5, None, "allow", None), (6, "no address", "allow", None),
        (7, "http://goodnews.example.com/de/", "block", "example.com/de/"), (8, "http://goodnews.example.com/", "allow", None),
    ]
    pages = spark.createDataFrame([r[:2] for r in rows], "page_id bigint, url string")
    words = spark.createDataFrame([("good", 50), ("news", 50), ("shop", 20), ("example", 20)], "word string, n bigint")
    got = {r.page_id: (r.verdict, r.rule) for r in url_filter.judge_urls(pages, words).collect()}
    assert got == {r[0]: r[2:] for r in rows}
    assert url_filter.best_split("goodnews", {"good": 5, "news": 5, "goo": 1}, 100.0) == ["good", "news"]


@pytest.mark.parametrize("size", [400, 4000, 40000])
def test_clean_addresses_with_rare_words_are_allowed(spark, size):
    # Made-up addresses: one in a hundred is to block, one in twenty has a path of rare words.
    r = random.Random(size)
    rare = lambda: "-".join("".join(r.choices("abcdefghij", k=9)) for _ in range(12))
    common = "-".join(["all", "the", "news", "of", "this", "day"] * 4)
    rows = [(k, f"http://{'casino' if k % 100 == 7 else 'paper'}.example.com/{rare() if k % 20 == 0 else common}") for k in range(size)]
    words = spark.createDataFrame([("paper", 50), ("example", 20)], "word string, n bigint")
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string"), words, rules=())
    assert {r.page_id for r in judged.where("verdict = 'block'").collect()} == set(range(7, size, 100))


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (rule, good) in enumerate(rules) for m in re.finditer(rule, text) if good(m))


def test_personal_data_patterns_match_plain_rules():
    # Invented strings that only look like contact data.
    r = random.Random(5)
    parts = ["a", "1", "25", "300", ".", ".", "@", "@", "+", " ", "-", "(", "b.c", "4111111111111111"]
    for _ in range(5000):
        text = "".join(r.choices(parts, k=r.randint(1, 30)))
        assert [(a, k, b) for a, b, k in personal_data.clear_cases(text)] == plain_spans(text)


def test_repeated_number_takes_the_label_of_its_clear_case(spark, medium):
    # Invented phone numbers.
    model = personal_data.train_contact_model(spark.read.parquet(f"{medium}/documents.parquet"))
    text = "call +1 (788) 555-2942 now, or (788) 555-2942 later, not 1234567890123456"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id bigint, text string")
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs, model).collect()}
    assert [(s.kind, s.clear) for s in spans[1]] == [("phone", True), ("phone", False)] and spans[2] == spans[3] == []
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs, model).collect()}
    assert masked == {1: "call [PHONE] now, or [PHONE] later, not 1234567890123456", 2: None, 3: ""}


@pytest.mark.parametrize("percent_with_plus", [0, 10, 95])
def test_repeats_are_found_where_most_numbers_lack_the_plus(percent_with_plus):
    # Invented phone and order numbers.
    r = random.Random(7)
    number = lambda: f"({r.randint(200, 999)}) {r.randint(200, 999)}-{r.randint(1000, 9999)}"
    training = []
    for _ in range(500):
        phone = number()
        first = f"+1 {phone}" if r.randrange(100) < percent_with_plus else phone
        training.append(f"call {first} or {phone}, order {r.randrange(10**15, 10**16)} or {r.randrange(10**9, 10**10)}, by mail a@b.example")
    model = personal_data.fit_contact_model([personal_data.contact_strings(t, personal_data.clear_cases(t)) for t in training])
    text = "(788) 555-2942, that is +1 (788) 555-2942, or (788) 555-2942, not 1234567890123456 or 2234567890"
    found = [(text[a:b], personal_data.KINDS[k], clear) for a, b, k, clear in personal_data.all_spans(text, model)]
    assert found == [("(788) 555-2942", "phone", False), ("+1 (788) 555-2942", "phone", True), ("(788) 555-2942", "phone", False)]


def test_long_compounds_stay_whole_in_host_names():
    long = "rechtsschutzversicherungsgesellschaften"
    assert url_filter.best_split(f"beste{long}", {"beste": 5, long: 5}, 100.0) == ["beste", long]
