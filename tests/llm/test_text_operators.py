"""Text operators against brute force, round trips and held-out labels, on rows built here.

All personal data, secrets, chats and pages below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import (
    chat, decontamination, language, mixing, near_duplicates, nearest, pages, personal, repeats, secrets,
)
from starloom.llm.groups import components
from starloom.llm.shingles import shingle_sets, similar

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int, key string"
WORDS = ["alder", "birch", "cedar", "dogwood", "elm", "fir", "ginkgo", "hazel", "ilex", "juniper", "larch", "maple"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 99) or "") for _ in range(n))


def documents(spark, rows):
    """Rows of (doc_id, text, source), with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), 7, "x") for i, t, s in rows], DOCS)


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(5)
    long = prose(rng, 3000)
    return [(1, None, "a"), (2, "", "a"), (3, "one two", "a"), (4, long, "b"), (5, long, "b"), (5, long, "b"),
            (6, long.replace("alder", "aspen", 3), None), (7, " \n\t ", None), (8, "x" * 5000, "b"), (9, "12 34", "c")]


def test_mix_reaches_targets(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, rng.randint(1, 60)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(400)]
    out = mixing.mix_sources(documents(spark, rows)).collect()
    taken, sizes, targets = Counter(), Counter(), {}
    for r in out:
        taken[r["source"]] += r["taken"]
        sizes[r["source"]] += r["size"]
        targets[r["source"]] = r["target"]
        assert r["taken"] <= 3 * r["size"] and r["taken"] % max(1, r["size"]) == 0
    assert len(out) == len(rows)
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for source in sizes:
        assert targets[source] <= 3 * sizes[source] + 1e-6
        assert taken[source] == pytest.approx(targets[source], rel=0.02, abs=10)
    again = mixing.mix_sources(documents(spark, rows).repartition(7)).collect()
    assert sorted(map(str, out)) == sorted(map(str, again))


def test_mix_prefers_good_documents(spark):
    rng = random.Random(2)
    docs = documents(spark, [(i, prose(rng, 20), "a" if i % 2 else "b") for i in range(600)])
    ratings = spark.createDataFrame([(i, i // 2 % 2) for i in range(600)], "doc_id long, quality int")
    taken = mixing.mix_sources(docs, ratings).where((F.col("source") == "a") & (F.col("taken") > 0))
    good = taken.where(F.floor(F.col("doc_id") / 2) % 2 == 1).count()
    assert good > 0.6 * taken.count()


def test_secrets_match_patterns_and_ledger_scans_once(spark, tmp_path):
    rng = random.Random(3)
    parts = ['token = "', "abcdef", "0123456789abcdef01234567", "AKIA", "ABCDEFGH12345678", " ", "\n", "Password:", "é", "_", "secret=x "]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 14))), "a") for i in range(300)]
    docs = documents(spark, [*rows, (300, None, "a")])
    ledger = secrets.SecretLedger(spark, str(tmp_path / "ledger"))
    found = {r["doc_id"]: [(f["kind"], f["start"], f["end"]) for f in r["found"] or []] for r in secrets.find_secrets(docs, ledger).collect()}
    label = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for i, text, _ in rows:
        want = [(m.start(), 0, "assign", m.end()) for m in label.finditer(text) if len(m[2]) >= 6]
        want += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert found[i] == [(k, s, e) for s, _, k, e in sorted(want)], text
    assert found[300] == []
    versions = docs.select(F.col("doc_id").alias("path"), "text")
    assert ledger.scan(versions) == 0
    one_new = versions.unionByName(spark.createDataFrame([(999, "token: zyxwvut")], "path long, text string"))
    assert ledger.scan(one_new) == len(secrets.RULES)


def test_redaction_keeps_rows_and_columns(spark, odd_rows):
    docs = documents(spark, [*odd_rows, (50, 'my token = "abcdefgh123"!', "a")])
    out = secrets.redact_secrets(docs, secrets.new_ledger(spark))
    assert out.columns == docs.columns and out.count() == len(odd_rows) + 1
    assert out.where("doc_id = 50").first()["text"] == 'my token = "<secret>"!'


def test_chat_round_trip(spark):
    rng = random.Random(4)
    parts = ["</turn>", "\\", "<", ">", "<turn user>", "\\<", "ok", "\n", "é", "### Assistant: "]
    for _ in range(3000):
        role, text = ("".join(rng.choice(parts) for _ in range(rng.randint(0, n))) for n in (3, 8))
        rendered, start, end = chat.render_turn(role, text)
        assert chat.parse_turn(rendered + "</turn><turn x>")[:2] == (role, text)
        assert chat.parse_turn(rendered)[2:4] == (start, end)
    assert chat.render_turn("user", "a plain < b \\ c")[0] == "<turn user>a plain < b \\ c</turn>"
    rows = [(1, 1, "assistant", "</turn>"), (1, 0, "user", None), (1, None, None, "late"), (2, 0, "assistant", "x\\"), (2, 0, "assistant", "x\\")]
    out = {r["conv_id"]: r for r in chat.formatted_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert out[1]["turns_sha256"] == hashlib.sha256(b"user\n\nassistant\n</turn>\n\nlate\n").hexdigest()
    assert (out[1]["n_turns"], out[1]["loss_chars"], out[2]["loss_chars"]) == (3, 7, 4)
    assert out[2]["loss_sha256"] == hashlib.sha256(b"x\\x\\").hexdigest()


def test_personal_patterns_match_plain_expressions():
    rng = random.Random(5)
    parts = ["1", "23", "4", ".", "@", "a", "b-", "+", "(", " ", "-", "%", ".c", "4539578763621486", "\n", "é", "1.2.3.4", "x@y.z"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 16)))
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                 if all(int(x) < 256 for x in m[0].split("."))]
        for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
            digits = re.sub("[^0-9]", "", m[0])
            if 13 <= len(digits) <= 19 and personal.passes_luhn(digits):
                want.append(("card", *m.span()))
        want += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
                 if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert personal.pattern_spans(text) == want, text


def test_contexts_reveal_unusual_identifiers(spark):
    rng = random.Random(6)
    rows = [(i, f"{prose(rng, 8)} please call: +1 (555) 010-{1000 + i} {prose(rng, 8)}", "a") for i in range(20)]
    rows += [(100, "please call: 555.0199.77 today", "a"), (101, "it weighs about 555.0199.78 units", "a"), (102, None, "a")]
    found = {r["doc_id"]: [(f["kind"], f["start"], f["end"]) for f in r["found"]] for r in personal.find_personal_data(documents(spark, rows)).collect()}
    assert found[100] == [("phone", 13, 24)]
    assert found[101] == [] and found[102] == []
    assert all(len(found[i]) == 1 for i in range(20))


def test_contexts_common_in_plain_text_reveal_nothing(spark):
    rng = random.Random(8)
    rows = [(i, f"please call: +1 (555) 010-{1000 + i} {prose(rng, 8)}", "a") for i in range(20)]
    rows += [(i, f"{prose(rng, 5)} please call: the office {prose(rng, 5)}", "a") for i in range(100, 140)]
    rows.append((200, "please call: 555.0199.77 today", "a"))
    found = {r["doc_id"]: r["found"] for r in personal.find_personal_data(documents(spark, rows)).collect()}
    assert found[200] == [] and all(len(found[i]) == 1 for i in range(20))


def test_near_duplicates_equal_brute_force(spark, odd_rows):
    rng = random.Random(7)
    rows = list(odd_rows)
    for base in range(12):
        words = prose(rng, rng.randint(6, 200)).split()
        for copy in range(12):
            changed = [w if rng.random() > copy / 150 else "changed" + str(rng.random()) for w in words]
            rows.append((1000 + 100 * base + copy, " ".join(changed), "a"))
    sets = {i: s for (i, _, _), s in zip(rows, shingle_sets(t for _, t, _ in rows), strict=True)}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and similar(sets[a], sets[b], 85) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    out = near_duplicates.duplicate_components(documents(spark, rows)).collect()
    assert len(out) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in out} == root
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in out)


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    short = spark.range(50_000).select(F.lit(1).alias("component"), F.lit(21).alias("n_shingles"))
    assert near_duplicates.family_blocks(short).first()["blocks"] == 25
    monkeypatch.setattr(near_duplicates, "FAMILY_TEXTS", 10)
    text = prose(random.Random(4), 80)
    rows = [(i, f"{text} number{i}", "a") for i in range(60)]
    assert {r["component_id"] for r in near_duplicates.duplicate_components(documents(spark, rows)).collect()} == {0}


def test_one_of_each_group_stays(spark):
    text = prose(random.Random(3), 80)
    rows = [(1, text, "a"), (1, text, "a"), (2, text, "a"), (3, "", "a"), (3, "", "a"), (4, None, "a"), (None, "alone", "b")]
    out = near_duplicates.first_of_each_component(documents(spark, rows))
    assert sorted((r["doc_id"] or 0, r["text"]) for r in out.where("text is not null").collect()) == [(0, "alone"), (1, text), (3, "")]
    assert out.where("doc_id = 4").count() == 1


def test_components_of_chains_and_stars(spark):
    rng = random.Random(8)
    chain = [(i, i + 1) for i in range(60)]
    star = [(500, 500 + i) for i in range(1, 40)]
    pairs = [p if rng.random() < 0.5 else p[::-1] for p in chain + star]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{500 + i: 500 for i in range(40)}}


def test_repeats_equal_brute_force(spark):
    rng = random.Random(9)
    passages = ["".join(rng.choice("ab c") for _ in range(900)) for _ in range(3)]
    rows = [(k, rng.choice(passages)[rng.randint(0, 300):][:rng.randint(380, 700)] + "xé"[:rng.randint(0, 2)]
             + rng.choice(passages)[:rng.randint(300, 600)], "a") for k in range(30)]
    rows += [(100, "a" * 1500, "a"), (101, None, "a"), (102, "", "a"), (103, "ab" * 199 + "a", "a"), (104, prose(rng, 300), "a")]
    data, counts = {i: (t or "").encode() for i, t, _ in rows}, Counter()
    for b in data.values():
        counts.update(b[s:s + 400] for s in range(len(b) - 399))
    for r in repeats.remove_repeats(documents(spark, rows)).collect():
        b = data[r["doc_id"]]
        gone = np.zeros(len(b) + 1, bool)
        for s in range(len(b) - 399):
            if counts[b[s:s + 400]] > 1:
                gone[s:s + 400] = True
        kept = bytes(x for x, g in zip(b, gone, strict=False) if not g)
        assert (r["n_bytes"], r["n_removed"], r["kept_sha256"]) == (len(b), int(gone.sum()), hashlib.sha256(kept).hexdigest())


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(10)
    vectors = rng.normal(size=(700, 12))
    vectors[100:160] = vectors[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(5000, None), (5050, [1.0, None]), (5100, [float("nan")] * 12)]
    out = nearest.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    whole, want = np.floor(vectors * 256), set()
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        want |= {(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(order)}
    assert {tuple(r) for r in out} == want


def test_leaks_survive_new_names_and_numbers(spark):
    item = "Anna buys 3 kg of red apples and 12 green pears while Anna pays the old farmer 7 dollars for all of it today"
    renamed = item.replace("Anna", "Boris").replace("12", "40").replace("3 kg", "9 lb")
    mixed_up = item.replace("Anna buys", "Boris buys").replace("Anna pays", "Clara pays").replace("3", "5")
    rng = random.Random(11)
    rows = [(1, f"{prose(rng, 30)} {item} {prose(rng, 30)}", "a"), (2, renamed, "a"), (3, item.upper(), "a"),
            (4, prose(rng, 200), "a"), (5, None, "a"), (6, " ".join(item.split()[:12]), "a"), (7, mixed_up, "a")]
    benchmark = spark.createDataFrame([(9, item), (10, None), (11, "too short")], "item_id long, text string")
    out = {r["doc_id"]: r for r in decontamination.leaked_items(documents(spark, rows), benchmark).collect()}
    assert {1, 2, 3} <= set(out) and not {4, 5, 6} & set(out)
    assert out[2]["consistency"] == 1.0 and 7 not in out or out[7]["consistency"] < 1.0


def test_leaks_survive_names_of_other_lengths(spark):
    item = "How far does Anna walk if she goes 3 km north and 4 km east"
    names = ["Anna", "Mary Jane", "Ronald McDonald", "O'Brien", "NASA", "John F. Kennedy", "Ana Maria Lopez Garcia"]
    rows = [(i, f"so it was. {item.replace('Anna', name)}? nobody knew.", "a") for i, name in enumerate(names)]
    title = "Who Wrote The Great Gatsby"
    rows += [(20, item.upper(), "a"), (21, item.lower(), "a"), (22, f"they ask: {title}?", "a")]
    benchmark = spark.createDataFrame([(1, item), (2, title)], "item_id long, text string")
    out = {(r["doc_id"], r["item_id"]): r for r in decontamination.leaked_items(documents(spark, rows), benchmark).collect()}
    assert set(out) == {*((i, 1) for i in range(len(names))), (20, 1), (21, 1), (22, 2)}
    assert all(r["share"] == r["consistency"] == 1.0 for r in out.values())


def test_page_text_is_the_article():
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body><header>Site</header>
    <nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy now</div>
    <article><h1>A &amp; B</h1><p><b>First   line<br>second</b></p><aside>Aside</aside><p>Last.</p></article>
    <section class="comments"><p>A long comment by a reader of the page</p></section><footer>&copy; x</footer>"""
    assert pages.main_text(page, pages.Weights()) == "A & B\n\nFirst line second\n\nLast."
    unmarked = page.replace("<article>", '<div class="body">').replace("</article>", "</div>")
    assert pages.main_text(unmarked, pages.Weights()) == "A & B\n\nFirst line second\n\nLast."
    assert pages.main_text(None, pages.Weights()) == pages.main_text("", pages.Weights()) == pages.main_text("<p", pages.Weights()).strip("<p")


def test_names_of_layout_and_headings_keep_the_article():
    page = """<div class="layout has-sidebar"><ul class="menu"><li>Home</li></ul><article><h1>Tall trees</h1><p>They grow slowly.</p>
    <h2 id="related-work">Related work</h2><p>Others grow fast.</p></article></div>"""
    assert pages.main_text(page, pages.Weights()) == "Tall trees\n\nThey grow slowly.\n\nRelated work\n\nOthers grow fast."


def test_boilerplate_in_an_article_moves_no_border():
    page = f"""<article><h1>Tall trees</h1><form>{"field " * 60}</form><p>They grow slowly in the shade of others.</p>
    <aside>{"beside " * 100}</aside><p>This is the last one.</p></article>"""
    assert pages.main_text(page, pages.Weights()) == "Tall trees\n\nThey grow slowly in the shade of others.\n\nThis is the last one."


def test_page_text_without_marks_by_learned_weights(spark):
    def page(n, article, menu, advert):
        text = "".join(f"<p>Paragraph {i} of story {n} tells what happened on that day.</p>" for i in range(1 + n % 5))
        links = "".join(f"<li><a href='/{i}'>Topic {i}</a></li>" for i in range(8))
        return (f"<body><{menu}><ul>{links}</ul></{menu}><div{advert}>Buy {n} of these now and save a lot of money</div>"
                f"<{article}><h1>Story {n}</h1>{text}</{article}><div><ul>{links}</ul></div></body>")

    marked = [page(n, "article", "nav", ' class="ad"') for n in range(40)]
    weights = pages.learn_weights(spark.createDataFrame(
        [(n, None, html) for n, html in enumerate(marked)], "page_id long, url string, html string"))
    for n in range(40, 60):
        expected = "\n\n".join([f"Story {n}"] + [
            f"Paragraph {i} of story {n} tells what happened on that day." for i in range(1 + n % 5)])
        assert pages.main_text(page(n, "article", "nav", ' class="ad"'), weights) == expected
        assert pages.main_text(page(n, "div", "div", ""), weights) == expected


def test_page_text_ignores_names_of_the_layout_and_menus_without_names():
    page = """<div class="page has-sidebar"><table><tr><td><a>Home</a></td><td><a>News</a></td></tr></table><div><h1>Tall trees</h1>
    <p>They grow slowly in the shade of others.</p></div><div class="comments"><p>I like them</p></div></div>"""
    assert pages.main_text(page, pages.Weights()) == "Tall trees\n\nThey grow slowly in the shade of others."


def test_language_on_held_out_text(spark):
    rng = random.Random(12)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "ung", "eit", "öch"], "cc": ["ción", "ñar", "que", "os"]}
    make = lambda lang: " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(rng.randint(5, 200)))
    rows = [(i, make(lang), lang) for i, lang in enumerate(rng.choice(list(syllables)) for _ in range(300))]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", None)], "doc_id long, text string, lang string")
    network = language.train_on(docs.where(~language.held_out()))
    out = {r["doc_id"]: r for r in language.identify_languages(docs, network).collect()}
    test = [i for i, _, _ in rows if r_is_held_out(i)]
    assert sum(out[i]["lang_pred"] == rows[i][2] for i in test) >= 0.95 * len(test)
    assert out[900]["lang_pred"] == out[901]["lang_pred"] == language.UNDETERMINED
    kept = language.known_language(docs, network)
    assert kept.columns == docs.columns and kept.count() == len(rows)


def r_is_held_out(i: int) -> bool:
    import zlib
    return zlib.crc32(str(i).encode()) % 4 == 2


def test_noise_has_no_language(spark):
    rng = random.Random(10)
    tongues = {"en": ["the", "with", "thing", "which", "over"], "fr": ["eau", "leur", "que", "était", "vieux"]}
    texts = [(" ".join(rng.choice(tongues[lang]) for _ in range(n)), lang) for lang in tongues for n in [3, *[120] * 60]]
    rows = [(i, t, lang) for i, (t, lang) in enumerate(texts)]
    rows += [(1000 + i, "".join(rng.choice("abcdefghijklmnopqrstuvwxyz  ") for _ in range(600)), "en") for i in range(20)]
    docs = spark.createDataFrame([(i, t, lang, "a", len(t), 7, "x") for i, t, lang in rows], DOCS)
    network = language.train_on(docs.where("doc_id < 1000"), with_noise=True)
    assert {r["doc_id"] for r in language.known_language(docs, network).collect()} == set(range(len(texts)))


def test_empty_tables(spark):
    docs = documents(spark, []).limit(0)
    chats = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    html = spark.createDataFrame([], "page_id long, url string, html string")
    for out in (mixing.mix_sources(docs), mixing.mixed_documents(docs), secrets.find_secrets(docs, secrets.new_ledger(spark)),
                chat.formatted_chats(chats), personal.find_personal_data(docs), near_duplicates.duplicate_components(docs),
                repeats.remove_repeats(docs), nearest.top_k(vectors, F.lit(True)), decontamination.leaked_items(docs, benchmark),
                pages.extract_pages(html, pages.learn_weights(html)), language.identify_languages(docs, language.train_on(docs))):
        assert out.count() == 0


def test_pipeline_stages_take_odd_rows(spark, odd_rows, fresh_dir):
    import corpus_pipeline

    docs = documents(spark, odd_rows)
    docs.write.parquet(f"{fresh_dir}/documents.parquet")
    spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string").write.parquet(f"{fresh_dir}/benchmark.parquet")
    spark.createDataFrame([(4, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{fresh_dir}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, fresh_dir).columns == docs.columns
    out = corpus_pipeline.run(spark, fresh_dir).collect()
    assert {r["doc_id"] for r in out} <= {3, 4, 8}
