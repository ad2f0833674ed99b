"""Text operators against brute force on small rows made up here, odd rows included."""

import os
import re
import tracemalloc
from collections import Counter, defaultdict
from html import unescape

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowlens.llm import (
    components,
    decontamination,
    html_text,
    line_dedup,
    near_dedup,
    packing,
    quality_classifier,
    quality_rules,
    shared,
    substring_dedup,
    token_counts,
    url_filter,
)

DOCS = "doc_id long, text string, source string, n_words string"      # n_words clashes with a result's name
WORD = re.compile("[^\x20\x09-\x0D]+")


def prose(seed: int, n: int, kinds: int = 400) -> str:
    """Random made-up words."""
    return " ".join(f"w{k}" for k in np.random.default_rng(seed).integers(0, kinds, n))


@pytest.fixture(scope="module")
def rows():
    shared, base = prose(1, 30), prose(2, 200).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in (20, 90, 150)]
    texts = [None, "", " \n\t", "one", "One", "a b c", " ".join(base), *near, " ".join(base), prose(3, 50) + "\n" + shared + " tail",
             shared.upper(), shared + " x", "for " * 100, "é ß 中 " * 20, prose(4, 30_000), prose(5, 60)]
    out = [(k, t, f"s{k % 3}" if k % 4 else None, "clash") for k, t in enumerate(texts)]
    return [*out, out[-1], (None, shared, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect() if r["doc_id"] is not None}


def test_repeated_passages_go(docs, rows, none):
    got = by_id(substring_dedup.drop_repeats(docs))
    words = {k: WORD.findall(t or "") for k, t, *_ in rows if k is not None}
    first = {}
    for k in sorted(words):
        for j in range(len(words[k]) - 12):
            first.setdefault(tuple(words[k][j:j + 13]), k)
    for k, w in words.items():
        gone = {i for j in range(len(w) - 12) if first[tuple(w[j:j + 13])] < k for i in range(j, j + 13)}
        assert (got[k]["n_words"], got[k]["n_removed"]) == (len(w), len(gone))
        assert got[k]["text"] == " ".join(x for j, x in enumerate(w) if j not in gone)
    assert substring_dedup.drop_repeats(docs).count() == len(rows)
    assert substring_dedup.drop_repeats(none).count() == 0


@pytest.mark.parametrize("block", [decontamination.BLOCK_BYTES, 200])
def test_benchmark_passages_are_found(spark, docs, rows, none, block, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)      # small blocks: several passes
    items = [("q1", prose(1, 30)), ("q2", "A, b; C!"), ("q3", None), ("q4", "..."), ("q5", prose(4, 30_000)[500:700]), ("q1", prose(1, 30)), (None, "one")]
    df = decontamination.contamination(decontamination.find_passages(docs, spark.createDataFrame(items, "item_id string, text string")))
    got, cut = by_id(df), re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for k, text, *_ in rows:
        if k is None:
            continue
        w, hit, found = cut.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), set(), set()
        for name, item in items:
            i = cut.findall(re.sub("[A-Z]", lambda m: m[0].lower(), item or ""))
            n = min(13, len(i))
            windows = {tuple(i[j:j + n]) for j in range(len(i) - n + 1)} if i else set()
            at = [j for j in range(len(w) - n + 1) if n and tuple(w[j:j + n]) in windows]
            hit |= {x for j in at for x in range(j, j + n)}
            found |= {name or ""} if at else set()
        assert (got[k]["n_words"], got[k]["n_hit"], got[k]["hit_items"]) == (len(w), len(hit), sorted(found)), k
        assert got[k]["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(w))
    assert df.count() == len(rows) and "source" in df.columns
    assert decontamination.find_passages(none, spark.createDataFrame([], "item_id string, text string")).count() == 0


def test_near_duplicates_match_all_pairs(docs, rows, none):
    got = by_id(near_dedup.near_duplicates(docs, shingle_words=4))
    sets = {}
    for k, text, *_ in rows:
        if k is not None:
            w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
            sets[k] = {tuple(w[j:j + 4]) for j in range(max(1, len(w) - 3))} if w else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {k: (r["n_shingles"], r["component_id"], r["kept"]) for k, r in got.items()} == {
        k: (len(s), group[k], group[k] == k) for k, s in sets.items()}
    assert near_dedup.near_duplicates(docs).count() == len(rows)
    assert near_dedup.near_duplicates(none).count() == 0


def family(random, n: int, words: int = 2000) -> list[list[str]]:
    """Texts that share 0.75 to 0.79 of their runs with each other, and for every third one a partner at 0.80 to 0.82."""
    common = [f"c{k}" for k in range(words)]
    out = []
    for k in range(n):
        own = words * random.integers(135, 160) // 1000
        out.append(common + [f"t{k}x{j}" for j in range(own)])
        if k % 3 == 0:
            out.append(out[-1][:words * 103 // 100] + [f"u{k}x{j}" for j in range(words * 12 // 100)])
    return out


def all_pairs(texts: list[list[str]]) -> dict[int, int]:
    """Least number of each text's group, from every pair of sets of five-word runs."""
    sets = [{tuple(w[j:j + 5]) for j in range(len(w) - 4)} for w in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                x, y = sorted((group[a], group[b]))
                group = [x if g == y else g for g in group]
    return dict(enumerate(group))


@pytest.mark.parametrize("members", [1024, 24])
def test_links_in_a_family_of_similar_texts(spark, members, monkeypatch):
    monkeypatch.setattr(near_dedup, "SLICE", members)
    texts = family(np.random.default_rng(1), 60)
    want = all_pairs(texts)
    assert 10 < len(texts) - len(set(want.values())) < 30
    df = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string")
    assert {k: r["component_id"] for k, r in by_id(near_dedup.near_duplicates(df)).items()} == want


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (101, 100)]
    got = dict(components.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)}


def test_token_counts_equal_the_library(spark, docs, rows, none):
    pieces = ["'s", "'re", "'r", "'", " ", "  ", "\n", "a", "The", "12", "!?", "é", "中", "　", "<|endoftext|>", "<|end", "²", "😀", "́"]
    random = np.random.default_rng(0)
    texts = ["".join(random.choice(pieces, random.integers(0, 12))) for _ in range(3000)] + [r[1] for r in rows]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for k, r in by_id(token_counts.count_tokens(df)).items():
        text = texts[k] or ""
        assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids)), repr(text[:80])
    assert token_counts.count_tokens(none).count() == 0


def test_token_counter_states_are_small():
    """Workers keep over 100,000 states, beside others in one executor's memory."""
    letters = [bytes([b]) for b in range(97, 105)]
    pairs = [(a, b) for a in letters for b in letters]
    pairs += [(a + b, c + d) for a, b in pairs for c, d in pairs]
    counter = token_counts.Counter(pairs)
    words = np.random.default_rng(3).integers(97, 105, (4000, 12)).astype(np.uint8)     # made up for the test
    starts = np.arange(0, words.size, 12)
    tracemalloc.start()
    got = counter.run(words.ravel(), starts, starts + 12)
    counter.apart.clear()
    counter.steps = counter.next = counter.adds = None
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert got.tolist() == [len(counter.merge(w.tobytes())) for w in words]
    assert len(counter.states) > 3000 and held < 300 * len(counter.states)


def test_token_counter_takes_memory_for_met_transitions_only():
    """Random words over 60 letters, any two of which may merge: most states are left by few bytes."""
    rng = np.random.default_rng(3)
    pairs = [(bytes([a]), bytes([b])) for a in range(60, 120) for b in range(60, 120)]
    counter = token_counts.Counter([pairs[k] for k in rng.permutation(len(pairs))])
    data, bounds = rng.integers(60, 120, 40_000).astype(np.uint8), np.arange(0, 40_001, 8)
    found = counter.count(data, bounds[:-1], bounds[1:])
    assert found.tolist() == [len(counter.merge(data[a:a + 8].tobytes())) for a in bounds[:-1]]
    held = sum(v.nbytes for v in vars(counter).values() if isinstance(v, np.ndarray))
    assert len(counter.states) > 3000 and held < 150 * len(counter.numbers) + (1 << 20)


def test_boilerplate_lines_go(spark, none):
    rows = [(k, f"Menu \nown {k}\n\nrare{k // 2}" if k % 2 else f"own {k}", "a") for k in range(40)] + [(90, "Menu", "b"), (91, None, "a"), (92, "Menu", None)]
    got = by_id(line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_share=0.4, min_pages=5))
    for k, text, source in rows:
        want = text and "\n".join(x for x in text.split("\n") if source != "a" or x.strip() != "Menu")
        assert got[k]["text"] == want and got[k]["n_dropped"] == (text or "").count("\n") - (want or "").count("\n")
    assert line_dedup.drop_boilerplate(none).count() == 0


def test_boilerplate_of_small_sites_goes(spark):
    rows = [(k, f"Menu\nown {k}" if k < 6 else f"own {k}", "a") for k in range(50)] + [
        (100 + k, f"Home\nown {k}", "b") for k in range(5)] + [(200 + k, "Page\nText", "c") for k in range(1)]
    got = by_id(line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert {k: r["text"] for k, r in got.items()} == {k: text if s == "c" else text.split("\n")[-1] for k, text, s in rows}


def test_a_text_on_many_pages_keeps_its_lines(spark):
    rows = [(k, "Menu\n" + ("A report\nthat many pages copy" if k % 3 == 0 else f"own {k}"), "a") for k in range(90)]
    got = by_id(line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert {k: r["text"] for k, r in got.items()} == {k: text.removeprefix("Menu\n") for k, text, _ in rows}


def test_rule_statistics_and_learned_verdicts(spark, docs, rows, none):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = by_id(quality_rules.judge(docs, labels))
    for k, text, *_ in rows:
        if k is not None:
            w = WORD.findall(text or "")
            seen = Counter(zip(w, w[1:], w[2:]))
            again = {i for j in range(len(w) - 2) if seen[tuple(w[j:j + 3])] > 1 for i in range(j, j + 3)}
            assert (got[k]["n_words"], got[k]["word_chars"], got[k]["n_repeat_words"]) == (len(w), sum(map(len, w)), len(again)), k
            assert got[k]["kept"] == (not (len(w) < 50 or 100 * len(again) > 50 * len(w)))
    assert quality_rules.judge(none, labels).count() == 0
    made = [(k, prose(k, 80, 4000).replace(" ", " $ ") if k % 5 == 0 else prose(k, 80, 4000)) for k in range(400)]
    taught = spark.createDataFrame([(k, int(k % 5 > 0)) for k in range(300)], "doc_id long, quality int")
    got = by_id(quality_rules.judge(spark.createDataFrame(made, "doc_id long, text string"), taught))
    assert all(r["kept"] == (k % 5 > 0) for k, r in got.items())


def test_quality_scores_on_held_out_rows(spark, none):
    made = [(k, "BUY!! NOW!! " * 30 if k % 5 == 0 else prose(k, 60, 4000)) for k in range(600)] + [(600, None)]
    df = spark.createDataFrame(made, "doc_id long, text string")
    labels = df.select("doc_id", (F.col("doc_id") % 5 > 0).cast("int").alias("quality"))
    got = by_id(quality_classifier.score_quality(df, labels))
    held = [k for k, r in got.items() if r["held_out"] and k < 600]
    assert held and np.mean([got[k]["predicted"] == (k % 5 > 0) for k in held]) > 0.97
    assert 0 <= got[600]["score"] <= 1
    assert quality_classifier.score_quality(none, labels).count() == 0


def test_risk_steps_back_below_zero():
    good, other = np.full(4, 3.0), np.full(4, -3.0)
    by_good, by_other, bad = quality_classifier.risk_slopes(good, other, 0.9)
    assert bad < 0 and (by_good > 0).all() and (by_other < 0).all()


def test_packing_keeps_relatives_apart(spark):
    random = np.random.default_rng(1)
    rows = [(k, int(n), f"s{min(k % 9, 5)}", k // 3 if k < 90 else None) for k, n in enumerate(random.integers(0, 260, 500))]
    rows += [(900, 1000, None, None), (901, None, "s1", 5), (902, 0, "s1", 5)]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, n_tokens long, source string, cluster long"), 100).collect()
    info, total, bins = {r[0]: r for r in rows}, Counter(), defaultdict(list)
    for r in got:
        total[r["doc_id"]] += r["n_tokens"]
        if r["sequence"] is not None:
            bins[r["sequence"]].append(r)
    assert all(total[k] == (n or 0) for k, n, *_ in rows)
    for held in bins.values():
        held.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in held] == list(np.cumsum([0, *[r["n_tokens"] for r in held]])[:-1])
        assert sum(r["n_tokens"] for r in held) <= 100
        for column in (2, 3):
            values = [info[r["doc_id"]][column] for r in held if info[r["doc_id"]][column] is not None]
            assert len(values) == len(set(values))


def test_tightest_compatible_bin():
    bins = packing.Bins(10)
    assert [bins.put(6, 1), bins.put(5, 2), bins.put(4, 1), bins.put(4, 4), bins.put(1, 2)] == [(0, 0), (1, 0), (1, 5), (0, 6), (2, 0)]


def test_main_text(spark):
    page = """<html><head><title>T</title><script>"</p>"</script></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies.</div><article><h1>A &amp;amp; B</h1><p>First <b>line<br>goes   on.<p>x</p><div class='ad'>Buy</div></article>
      <section class=comments><article><p>Nice post!</p></article></section><form>Name</form><footer>&copy; me</footer>"""
    rows = [(1, page), (2, None), (3, ""), (4, "<p"), (5, "<article>" + "<p>long text</p>" * 20_000)]
    got = dict(html_text.extract_text(spark.createDataFrame(rows, "page_id long, html string"), ["page_id"]).select("page_id", "text").collect())
    assert got[1] == unescape("A &amp;amp; B").replace("&amp;", "&amp;") + "\nFirst line goes on.\nx"
    assert got[2] == got[3] == "" and got[5] == "\n".join(["long text"] * 20_000)


@pytest.mark.parametrize("page", [
    "<form>{nav}{text}</form>", "<form>{nav}<article>{text}</article></form>",
    "<div class='page has-sidebar'>{nav}{text}<div class=sidebar><a href=/x>More</a></div></div>",
    "<article>{text}<ul><li><a href=/1>One more</a><li><a href=/2>Another</a><li><a href=/3>A third</a></ul></article>"])
def test_prose_outweighs_its_wrapper_and_links_dont(page):
    lines = ["The title", prose(1, 45) + ".", "A short one.", prose(2, 45) + "."]
    nav = "<nav><a href=/>Home</a> <a href=/news>News</a></nav>"
    assert html_text.main_text(page.format(nav=nav, text="".join(f"<p>{x}</p>" for x in lines))).split("\n") == lines


def test_cut_is_the_cheapest_labelling():
    random = np.random.default_rng(2)
    for _ in range(60):
        n = int(random.integers(1, 9))
        lean = random.normal(0, 1, n).tolist()
        edges = {(a, b): float(random.random()) for a in range(n) for b in range(a + 1, n) if random.random() < 0.6}
        cost = lambda labels: sum(max(0, -x) if on else max(0, x) for x, on in zip(lean, labels)) + sum(w for (a, b), w in edges.items() if labels[a] != labels[b])
        best = min(cost([bool(k >> j & 1) for j in range(n)]) for k in range(1 << n))
        assert cost(html_text.cut(lean, edges)) == pytest.approx(best)


@pytest.mark.parametrize("most", [100, 10_000])
def test_url_verdicts(spark, monkeypatch, most):
    monkeypatch.setattr(url_filter, "MOST_LISTED", most)        # 100: several cascades
    rules = {"net/": "block", "example.net/en/": "allow"}
    rows = [(1, "http://A.Example.NET/en/x?q#f", "allow", "example.net/en/"), (2, "https://example.net/de", "block", "net/"), (3, "http://x.net?y", "allow", None),
            (4, None, "allow", None), (5, "no scheme", "allow", None), (6, "http://bad.org/a", "block", None), (7, "http://good.org/a", "allow", None)]
    rows += [(k, f"http://h{k}.org/", "block" if k % 3 == 0 else "allow", None) for k in range(10, 2000)]
    pages = spark.createDataFrame([(k, u, *["clash"] * 3) for k, u, *_ in rows], "page_id long, url string, host string, key string, listed string")
    listed = spark.createDataFrame([("bad.org",), (None,), ("elsewhere.org",), *[(f"h{k}.org",) for k in range(12, 2000, 3)]], "host string")
    found = url_filter.judge_urls(pages, rules, listed).collect()
    assert {r["page_id"]: (r["verdict"], r["rule"]) for r in found} == {k: (verdict, rule) for k, _, verdict, rule in rows}
    assert {(r["key"], r["listed"]) for r in found} == {("clash", "clash")}
    assert url_filter.judge_urls(pages.limit(0), rules, listed).count() == 0


def test_batches_are_small_only_inside(spark):
    """Texts of 1,000 letters in batches of about 50,000 bytes; the session's own setting returns."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    texts = spark.range(500, numPartitions=1).selectExpr("repeat('x', 1000) as text")
    sizes = lambda: [r["n"] for r in texts.mapInArrow(
        lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long").collect()]
    before = spark.conf.get(name, None)
    with shared.arrow_batches(spark, 50_000):
        assert max(sizes()) < 100
    assert spark.conf.get(name, None) == before and sizes() == [500]
