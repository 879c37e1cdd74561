"""Per-document operators against plain re-statements of what they compute.

All texts here, personal data and credentials included, are made up for the tests.
"""

import os
import random
import re
import time
import zlib
from array import array

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.llm import decontamination, main_text, packing, personal_data, quality, queries, rules, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed=1):
    rng = random.Random(seed)
    words = ["a", "B", "the", "née", "x|y", "#tag", "日本", "end.", "$5", "AND", " ", "\x1c"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "\n", "\t\n", "  ", "\r\n"])
                     for _ in range(rng.randint(0, 90))) for _ in range(80)]
    return [*texts, None, "", " ", "\n\n", "one", "a b c a b c", "x " * 5000, "line\nline\n \nline", "a b c\n" * 40]


def test_text_statistics_match_plain_python(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, N_WORDS int")
    found = {r["doc_id"]: tuple(r)[1:] for r in rules.text_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(3)} \
            if len(words) < 1000 else set(range(len(words)))
        assert found[i] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                            len(lines) - len(set(lines)), len(repeated)), repr(text)


def test_rules_give_one_verdict_in_any_order(spark):
    docs = rules.text_statistics(spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id long, text string"))
    checks = rules.default_rules()
    order = rules.order_by_yield(docs, checks, fraction=1.0)
    assert sorted(order) == sorted(checks)
    kept = [{r["doc_id"] for r in rules.filter_by_rules(docs, checks, o).filter("rejected_by is null").collect()}
            for o in (order, order[::-1])]
    assert kept[0] == kept[1]
    assert rules.filter_by_rules(docs.limit(0), checks, order).count() == 0


def test_benchmark_passages_match_brute_force(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(30)]
    items = [(f"i{k}", " ".join(rng.choices(vocabulary, k=n))) for k, n in enumerate([5, 12, 13, 20, 40, 1, 0])]
    items += [("copy", items[3][1]), ("null", None), (None, items[0][1]), ("Upper", items[2][1].upper() + "!")]
    texts = []
    for _ in range(80):
        item = (rng.choice(items)[1] or "").split()
        a, b = sorted(rng.choices(range(len(item) + 1), k=2))
        texts.append(", ".join(rng.choices(vocabulary, k=rng.randint(0, 30)) + rng.choice([item, item[a:b]])))
    texts += [None, "", "?!"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")

    def words_of(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                          (text or "").translate({c: c + 32 for c in range(65, 91)}))

    expected = {}
    for i, text in enumerate(texts):
        words, hit, names = words_of(text), set(), set()
        for name, body in items:
            item = words_of(body)
            width = min(13, len(item))
            for k in range(len(item) - width + 1) if width and name else ():
                for p in range(len(words) - width + 1):
                    if words[p:p + width] == item[k:k + width]:
                        hit.update(range(p, p + width))
                        names.add(name)
        expected[i] = (len(words), len(hit), sorted(names))
    for block in (10_000, 15):
        rows = decontamination.find_benchmark(docs, benchmark, block_windows=block).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows} == expected


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer
    rng = random.Random(2)
    texts = made_up_texts() + ["Don't STOP, it's 12 o'clock é́ ΑΣ İ a_b.. " * rng.randint(1, 400) for _ in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    path = packing.default_tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, capacity=512).collect()
    for i, text in enumerate(texts):
        own = sorted((p["start"], bytes(p["tokens"]), p["length"], p["doc_tokens"]) for p in pieces if p["doc_id"] == i)
        ids = array("I", b"".join(p[1] for p in own)).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p[0] for p in own] == [sum(q[2] for q in own[:k]) for k in range(len(own))]
        assert {p[3] for p in own} == {len(ids)}
    windows = {}
    for p in pieces:
        windows.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for window in windows.values():
        window.sort()
        assert [o for o, _ in window] == [sum(n for _, n in window[:k]) for k in range(len(window))]
        assert sum(n for _, n in window) <= 512
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_windows_are_full_and_nearly_equal():
    sizes = [random.Random(k).randint(1, 900) for k in range(200)]
    packed = packing.pack_windows(sizes, 2048)
    sums = [sum(sizes[i] for i in w) for w in packed]
    assert sorted(i for w in packed for i in w) == list(range(200))
    assert max(sums) <= 2048 and max(sums) - min(sums) < 100 and len(sums) <= -(-sum(sizes) // 2048) + 1


def test_strict_personal_data_matches_plain_patterns():
    def digits(s):
        return [int(c) for c in s if c in "0123456789"]

    def luhn(d):
        return (sum(d[::-2]) + sum(sum(divmod(2 * x, 10)) for x in d[-2::-2])) % 10 == 0

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}
    rng = random.Random(8)
    for _ in range(30_000):
        text = "".join(rng.choice("a1.@-+5 (9é0") for _ in range(rng.randint(0, 45)))
        assert personal_data.strict_spans(text) == {
            k: [m.span() for m in re.finditer(p, text) if ok(m[0])] for k, (p, ok) in patterns.items()}


def test_proposed_spans_stay_clear_of_all_others():
    rnd = random.Random(4)
    pieces = ["4111 1111 1111 1111", "a@b.example", "+49 30 1234567", "030 1234 5678", "k3y" * 9, "12345678901234", " ", ", "]
    for _ in range(300):
        text = "".join(rnd.choice(pieces) for _ in range(30))
        strict = personal_data.strict_spans(text)
        found = personal_data._proposed(text, strict)
        spans = [f[1:3] for f in found]
        others = [s for each in strict.values() for s in each]
        assert not any(a < d and c < b for i, (a, b) in enumerate(spans) for c, d in others + spans[:i])
        # Whatever a pattern matches is proposed, unless another span is in its way.
        for kind, pattern in personal_data._PROPOSALS.items():
            for m in pattern.finditer(text):
                assert (kind, *m.span()) in [f[:3] for f in found] or any(
                    a < m.end() and m.start() < b for a, b in others + spans) or not re.search("[0-9]", m[0])


def test_very_many_spans_in_one_text_take_little_time():
    text = "030 1234 5678, a@b.example; " * 50_000
    began = time.process_time()
    assert len(personal_data._proposed(text, personal_data.strict_spans(text))) == 50_000
    assert time.process_time() - began < 20  # comparing all pairs would take hours


def test_personal_data_is_found_and_redacted(spark):
    key = "0123456789abcdef" * 2
    texts = [f'call token = "{key}" now'] * 30 + ["see 6914592418178720 there"] * 30 + [
        "mail é.a@b.example or 10.0.0.1", "nothing here", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r["text"] for r in personal_data.redact(personal_data.find_personal_data(docs)).orderBy("doc_id").collect()]
    assert clean[0] == 'call token = "[secret]" now' and clean[30] == "see [account] there"
    assert clean[60:] == ["mail é[email] or [ip]", "nothing here", None, ""]


def test_long_secrets_are_redacted_whole(spark):
    key = "0123456789abcdef" * 20  # made up
    docs = spark.createDataFrame([(i, f'token = "{key}" now') for i in range(30)], "doc_id long, text string")
    clean = personal_data.redact(personal_data.find_personal_data(docs)).collect()
    assert {r["text"] for r in clean} == {'token = "[secret]" now'}


def test_main_text_of_a_page():
    page = """<html><head><title>T</title><script>var a="</p><p>no";</script></head><body>
      <header>Site</header><nav><ul><li><a href=x>Menu one</a><li><a>Menu two</a></ul></nav>
      <div class="cookie-notice">We use cookies, accept them.</div>
      <div id=content><h1>Heading &amp; more</h1><p>First <b>bold</b> text,
        with a break.<br>And on.<p>Short.</p><form>Name <input></form>
        <table><tr><td>Cell<td>Other</table></div>
      <aside>Read also this long text, which is not the article.</aside>
      <div class=comments><p>I disagree, says a reader.</p></div><footer>&copy; All rights.</footer>"""
    assert main_text.main_text(page) == (
        "Heading & more\n\nFirst bold text, with a break. And on.\n\nShort.\n\nCell\n\nOther")
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>a</nav>") == ""


def test_main_text_keeps_all_sections_and_articles():
    long, short = "A long sentence, with a comma. " * 7, "A further sentence, with a comma. " * 3
    for page in (f"<body><section><p>{long}</section><section><p>{short}</section>",
                 f"<body><main><article><p>{long}</article><article><p>{short}</article></main>",
                 f"<body><div><p>{long}</div><article><p>{short}</article>"):
        assert main_text.main_text(page) == f"{long.strip()}\n\n{short.strip()}"


def test_names_of_wrappers_and_article_headers_drop_nothing():
    text, notice = "A long sentence, with a comma. " * 7, "<div class=sidebar><p>Read this, too.</div>"
    for start in ('<div class="content has-sidebar"><article>', '<div class="widget"><article>', '<div id="social">',
                  '<article><header class="entry-header">'):
        assert main_text.main_text(f"<body>{start}<h1>Title</h1><p>{text}</p>{notice}") == f"Title\n\n{text.strip()}"
    comments = f'<div class="comments"><article class="comment-body"><p>{text[:60]}</article></div>'
    assert main_text.main_text(f"<body><article><p>{text}</article>{comments}") == text.strip()
    assert main_text.main_text(f"<body><div class=ad><p>{text}</div><article><p>Short.</article>") == "Short."


@pytest.mark.parametrize("part", [
    '<section id="market-share"><p>Shares rose, they say.</section>', '<section id="notice-period"><p>It is short, they say.</section>',
    '<div class="menu"><p>Soup, bread and wine.</div>', '<p>A <span class="share">third</span> of it, no more.'])
def test_scores_decide_within_articles_and_nothing_beside_them_stays(part):
    text = "A long sentence, with a comma. " * 7
    beside = '<div class="box"><p>Buy now, it is cheap.</div><div class=tags><a>one</a> <a>two</a></div>'
    found = main_text.main_text(f"<body><article><h1>T</h1><p>{text}</p>{part}<p>{text}</article>{beside}")
    assert found.split("\n\n") == ["T", text.strip(), re.sub("<[^>]*>", "", part), text.strip()]


def test_main_text_of_a_table_of_pages(spark):
    nested = "<div>" * 50_000 + "Deep, but found."
    pages = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "<p>One, two.", 0), (3, "<p>One, two.", 0), (4, nested, 0)],
                                  "page_id long, html string, TEXT int")
    found = sorted((r["page_id"], r["text"]) for r in main_text.extract_main_text(pages).collect())
    assert found == [(1, ""), (2, ""), (3, "One, two."), (3, "One, two."), (4, "Deep, but found.")]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_quality_model_holds_on_held_out_labels(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    rows = queries.document_quality(spark, tables).join(labels, "doc_id").filter("held_out").collect()
    assert len(rows) > 50 and np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.9


def test_quality_without_labels_is_undecided(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    model = quality.train(docs, labels, F.lit(True))
    assert [r["score"] for r in quality.score_quality(docs, model).collect()] == [0.5, 0.5]


def test_shards_are_even_and_move_only_into_a_new_one(spark):
    docs = spark.range(20_000).withColumn("slot", F.lit("x")).repartition(5)
    for shards in (8, 100):
        rows = docs.select(sharding.jump_hash(F.col("id"), shards).alias("a"),
                           sharding.jump_hash(F.col("id"), shards + 1).alias("b")).collect()
        moved = [r for r in rows if r["a"] != r["b"]]
        assert all(r["b"] == shards for r in moved)
        assert len(moved) == pytest.approx(20_000 / (shards + 1), rel=0.3)
        assert {r["a"] for r in rows} == set(range(shards))


def test_slots_are_gapless(spark):
    docs = spark.createDataFrame([(i % 50 if i % 7 else None, "x") for i in range(500)], "doc_id long, slot string")
    rows = sharding.shard_rows(docs.repartition(6), "doc_id", 4).collect()
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len(rows) == 500 and sharding.shard_rows(docs.limit(0), "doc_id", 4).count() == 0


def test_checksums_of_tokens_are_unsigned(spark):
    row = spark.createDataFrame([(bytearray(array("I", [7, 49405]).tobytes()),)], "t binary").select(F.crc32("t")).first()
    assert row[0] == zlib.crc32(array("I", [7, 49405]).tobytes())
