"""Corpus operators against brute force on small made-up documents, odd rows included."""

import hashlib
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from litspark.llm import (exact_dedup, fingerprints, html_text, line_dedup, mixing, near_dedup, pieces, queries,
                          substring_dedup, suffix_dedup, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, score string, keep_id string, bucket string"
WHITE = " \t\n\x0b\x0c\r"


def _texts():
    """Invented texts: copies, near copies, shared passages, repeated lines, and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéßñ", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, line = prose(60), "A line that Many documents share."
    texts = [None, "", "one", "Tiny text", " \n\n ", "ab" * 300, "x " * 500, line, line.upper() + "\n" + line]
    texts += [prose(rng.randint(1, 300)) for _ in range(20)]
    base = prose(150).split()
    for k in range(12):
        copy = list(base)
        copy[k * 10] = f"edit{k}"
        texts += [" ".join(copy), prose(30) + " " + passage + "\n" + line + "\n" + prose(20)]
    return texts + texts[9:15] + [texts[30]] * 5


@pytest.fixture(scope="module")
def rows():
    return [(7 * k + 3, text) for k, text in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else "en", f"s{i % 3}", "x", None, "b") for i, t in rows],
                                 SCHEMA).repartition(4)


def test_exact_duplicates_keep_one_id_per_text(docs, rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    for keep, pick in (("largest", max), ("smallest", min)):
        got = {r[0]: tuple(r)[1:4] for r in exact_dedup.exact_duplicates(docs, keep=keep, leaf_runs=5, fan_in=2).collect()}
        assert got == {i: (pick(g), len(g), i == pick(g)) for g in groups.values() for i in g}
    assert exact_dedup.drop_exact_duplicates(docs).count() == len(groups)


def test_copies_fall_by_row_and_not_by_id(spark):
    rows = [(None, "copied"), (1, "copied"), (None, "unique"), (None, "own"), (5, "a"), (5, "b"), (2, "b"), (7, "r"), (7, "r"),
            (8, None), (8, "")]
    kept = exact_dedup.drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.text or "") for r in kept) == Counter(
        [(1, "copied"), (None, "unique"), (None, "own"), (5, "a"), (2, "b"), (7, "r"), (8, "")])


def test_digest_runs_are_merged_in_order(docs):
    plan = exact_dedup.exact_duplicates(docs)._jdf.queryExecution().sparkPlan().toString()
    merges = [line for line in plan.splitlines() if "Aggregate(" in line and "sum(" in line]
    assert merges and all("SortAggregate(" in line for line in merges)


def test_lines_stay_in_the_first_document(docs, rows):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    key = lambda line: line.strip(WHITE).translate(lower)
    owner = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            owner.setdefault(key(line), i)
    expected = {i: "\n".join(x for x in (t or "").split("\n") if len(key(x)) < 10 or owner[key(x)] == i) for i, t in rows}
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == expected


@pytest.mark.parametrize("first", [3, 7, 13])
def test_passages_stay_in_the_first_document(docs, rows, first):
    owner, expected = {}, {}
    split = {i: (t or "").encode().split() for i, t in rows}
    for i, words in split.items():
        for k in range(len(words) - 12):
            owner.setdefault(tuple(words[k:k + 13]), i)
    for i, words in split.items():
        gone = {j for k in range(len(words) - 12) if owner[tuple(words[k:k + 13])] != i for j in range(k, k + 13)}
        expected[i] = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
    got = substring_dedup.drop_repeated_passages(docs, first=first)
    assert {r.doc_id: r.text for r in got.collect()} == expected


@pytest.mark.parametrize("block", [3, 20_000])
def test_repeated_bytes_are_removed_everywhere(docs, rows, block, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK", block)
    seen, expected = {}, {}
    data = {i: (t or "").encode() for i, t in rows}
    for text in data.values():
        for k in range(len(text) - 199):
            seen[text[k:k + 200]] = seen.get(text[k:k + 200], 0) + 1
    for i, text in data.items():
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 199):
            if seen[text[k:k + 200]] > 1:
                gone[k:k + 200] = True
        expected[i] = np.frombuffer(text, np.uint8)[~gone].tobytes()
    assert {r.doc_id: bytes(r.kept) for r in suffix_dedup.drop_repeated_strings(docs).collect()} == expected


@pytest.mark.parametrize("block", [4, 512])
def test_near_duplicates_match_all_pairs(docs, rows, block):
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    got = near_dedup.near_duplicates(docs, percent=85, block=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_chains_of_near_copies_stay_together_across_blocks(spark):
    """Made-up texts: each differs from the last by one word, so only neighbours of a chain are similar."""
    rows = []
    for chain in range(2):
        words = [f"w{chain}-{k}" for k in range(100)]
        for step in range(16):
            words[(step * 7 + 6) % 94 + 3] = f"new{chain}-{step}"
            rows.append((step * 2 + chain, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_dedup.near_duplicates(docs, percent=85, block=4).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 2 for i, _ in rows}


def test_edited_copies_are_nearer_than_neighbours(docs, rows):
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    for k, (i, text) in enumerate(rows):
        text, after = text or "", rows[(k + 1) % len(rows)][1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i].near_next <= 1
    long = [r for r in got.values() if r.n_chars > 400]
    assert sum(r.near_edited > 0.2 for r in long) > 0.8 * len(long)


def test_far_off_ids_leave_the_ranges_even(spark):
    ids = [None, *range(0, 4000, 2), 2**62]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").repartition(4)
    rows = fingerprints.with_next(docs, rows_per_range=50)[0].filter(~F.col("guest")).collect()
    sizes = Counter(r.range for r in rows)
    assert len(sizes) > 30 and max(sizes.values()) <= 100
    assert {r.text: r.next_text for r in rows} == {f"text {a}": f"text {b}" for a, b in zip(ids, ids[1:] + ids[:1])}


def test_mix_moves_shortages_to_siblings_first(spark):
    rows = [(k, "w " * 10, group, source) for k, (group, source) in enumerate(
        [("a", "small")] * 10 + [("a", "big")] * 400 + [("b", "only")] * 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    plan = mixing.plan_mix(docs, [("lang", {"a": 0.5, "b": 0.5}), ("source", {})], total_tokens=4000, max_epochs=2)
    used = {(r.level_0, r.level_1): r.t for r in plan.groupBy("level_0", "level_1").agg(
        F.sum(F.col("n_tokens") * F.col("copies")).alias("t")).collect()}
    assert used == {("a", "small"): 200, ("a", "big"): 1800, ("b", "only"): 2000}
    assert mixing.draw_mix(docs, plan).count() == 400


def test_other_languages_take_a_small_part_of_the_mix(spark):
    langs = {"en": 330, "de": 90, "es": 90, "fr": 90, None: 100, "it": 50, "pl": 50}
    docs = spark.createDataFrame([(k, "w " * 10, lang, "src1") for k, lang in enumerate(
        lang for lang, n in langs.items() for _ in range(n))], "doc_id long, text string, lang string, source string")
    plan = mixing.plan_mix(docs, queries.MIX).collect()
    named = [r for r in plan if r.level_1 in ("en", "de", "es", "fr")]
    assert len(named) == 600 and all(r.copies >= 1 for r in named)
    assert 0 < sum(r.copies for r in plan) - sum(r.copies for r in named) <= 0.02 * sum(r.copies for r in plan)


def test_pieces_equal_the_library_and_round_trip(docs, rows):
    import os

    import sentencepiece
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    for r in pieces.decode(pieces.encode(docs, model_file), model_file).collect():
        text = dict(rows)[r.doc_id] or ""
        assert r.tokens == library.encode(text) and r.decoded == text


def test_templates_go_and_articles_stay(spark):
    # Made-up pages: a nameless banner that all pages of a host share, and one article in two copies.
    banner = "<div><p>Welcome to our site</p></div>"
    pages = [(k, "http://h.example/x", f"<body>{banner}<div><p>Own &amp; text {k}<br>goes on</div></body>") for k in range(12)]
    pages += [(20 + k, "http://h.example/y", f"<nav>Menu</nav>{banner}<article><h1>Title</h1><p>Same  text<p>End"
               "<div class='comments'>me too</div></article><script>var x='</p>'</script>") for k in range(12)]
    pages += [(40, None, None), (41, "", ""), (42, "u", "plain <b>te</b>xt")]
    got = {r.page_id: r.text for r in html_text.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == ({k: f"Own & text {k} goes on" for k in range(12)} | {20 + k: "Title\n\nSame text\n\nEnd" for k in range(12)}
                   | {40: "", 41: "", 42: "plain text"})


def test_copies_and_common_headings_are_no_template(spark):
    # Made-up pages without a marked article: one text in 15 copies, and a heading on 12 of 60 different pages.
    banner = "<div><p>Welcome to our site</p></div>"
    pages = [(k, "http://h.example/a", f"{banner}<div><h1>Copied</h1><p>Same text</div>") for k in range(15)]
    pages += [(100 + k, "http://h.example/b", f"{banner}<div>{'<h2>Method</h2>' * (k < 12)}<p>Text {k}</div>") for k in range(60)]
    pages += [(200 + k, "http://copies.example/", "<div><p>Only text</div>") for k in range(12)]
    got = {r.page_id: r.text for r in html_text.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == ({k: "Copied\n\nSame text" for k in range(15)} | {200 + k: "Only text" for k in range(12)}
                   | {100 + k: "Method\n\n" * (k < 12) + f"Text {k}" for k in range(60)})


@pytest.mark.parametrize("page, text", [
    ("<form id='aspnetForm'><p>Top</p><article>Main text</article><div class='comments'><article>me too</article></div></form>",
     "Main text"),
    ("<div class='layout has-sidebar'><article>Main text</article><aside><article>Other</article></aside></div>", "Main text"),
    ("<p>Skip</p><div class='content-sidebar-wrap'><article>Main text</article><div class='promo'><article>A longer "
     "promoted text</article></div></div>", "Main text"),
    ("<div id='search-page'><main><p>Main text</main></div>", "Main text"),
    ("<p>Text</p><div class='comments'><article>A comment longer than it</article></div>", "Text"),
    ("<p>A text of some length</p><div class='sidebar'><article>Teaser</article></div>", "A text of some length"),
    ("<aside><article>Other</article></aside>", "")])
def test_wrappers_do_not_hide_the_main_article(page, text):
    # Made-up pages.
    assert html_text.main_text(page, set()) == text


@pytest.mark.parametrize("part, text", [
    ("<section id='related-work'><p>Prior work</section>", "Prior work"),
    ("<section id='search-strategy'><p>How we searched</section>", "How we searched"),
    ("<p class='advert'>Buy now<p>Text", "Text"), ("<p class='cookie-notice'>We use cookies</p><p>Text", "Text"),
    ("<p>One <span class='ad'>Buy <span>now</span></span>line", "One line"),
    ("<p title=\"a\"\">Text</p>", "Text"), ("<p data-x=it's>Text</p><p>it's more", "Text\n\nit's more"),
    ("<script src='a'/>code</script><p>Text", "Text"), ("<p>a < b <3 & c</p><!-- x > y --><p>d", "a < b <3 & c\n\nd"),
    ("<p>Text</p><a href='", "Text"), ("</div></b><p>Text", "Text")])
def test_parts_of_an_article(part, text):
    # Made-up pages.
    assert html_text.main_text(f"<nav>Menu</nav><article>{part}", set()) == text


def test_doubtful_parts_go_if_they_recur(spark):
    # Made-up pages: "related stories" is on all pages of the site, "related work" on one.
    teaser = "<div class='related-stories'><p>Read this too</div>"
    pages = [(k, "http://h.example/x", f"<article><p>Text {k}{teaser if k else '<div id=related-work><p>Prior work</div>'}</article>")
             for k in range(14)]
    got = html_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {k: f"Text {k}" + "\n\nPrior work" * (k == 0) for k in range(14)}


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<div>x", "<p title='", "<!--", "</section>", "<script>", "<nav><article>x</article>"])
def test_broken_pages_take_time_by_length(piece):
    def seconds(n):
        start = time.process_time()
        html_text.main_text(piece * n, set())
        return time.process_time() - start

    assert seconds(80_000) < 12 * seconds(20_000) + 0.5


def test_toxicity_on_held_out_texts(spark):
    # Invented words stand for insults.
    rng = random.Random(1)
    rows = [(k, " ".join(rng.choices("lorem ipsum dolor sit amet".split(), k=30) + (["zorg", "blarg"] if k % 4 == 0 else [])),
             int(k % 4 == 0), "x") for k in range(400)]
    docs = spark.createDataFrame(rows + [(900, None, 0, "x"), (901, "", None, "x")],
                                 "doc_id long, text string, toxic int, probability string")
    model = toxicity.fit(docs.filter("doc_id < 300"), steps=30)
    got = toxicity.score(docs, model).filter("doc_id >= 300").collect()
    assert len(got) == 102 and all((r.score >= 0.7) == (r.toxic == 1) for r in got)


@pytest.mark.parametrize("condition, score", [("toxic = 1", 1), ("toxic = 0", 0), ("false", 0)])
def test_toxicity_without_two_classes_is_constant(spark, condition, score):
    docs = spark.createDataFrame([(1, "a b", 1, 0.3), (2, None, 0, 0.1), (3, "", None, 0.2)],
                                 "doc_id long, text string, toxic int, score double")
    model = toxicity.fit(docs.filter(condition))
    got = toxicity.score(docs, model, score_col="toxicity").collect()
    assert [(r.doc_id, r.score, r.toxicity) for r in got] == [(1, 0.3, score), (2, 0.1, score), (3, 0.2, score)]
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for job in (exact_dedup.exact_duplicates, line_dedup.drop_repeated_lines, substring_dedup.drop_repeated_passages,
                suffix_dedup.drop_repeated_strings, near_dedup.near_duplicates, fingerprints.compare_with_edits,
                lambda d: mixing.plan_mix(d, [("lang", {})])):
        assert job(none).count() == 0
