"""Training-data operators against brute force, exact round trips and held-out accuracy, with odd rows.

All texts, credentials and chat turns here are made up for the tests.
"""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from candela.llm import decontamination, main_text, nearest, packing, personal_data, preferences, secrets, simhash, toxicity, warc
from candela.llm.components import connected_components
from candela.session import new_work_dir

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ne", "su") for b in ("ra", "ti", "vo", "du") for c in ("n", "s", "l", "")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def empty(df):
    return df.where("1 = 0")


def test_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(1000, 1060)] + [(7, 7)]
    root = {n: n for e in edges for n in e}
    for _ in range(len(root)):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert found == {n: root[n] for n in linked}


@pytest.mark.parametrize("max_bits", [2, 3])
def test_simhash_links_match_all_pairs(spark, max_bits):
    rng = random.Random(max_bits)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = {b ^ sum(1 << p for p in rng.sample(range(64), rng.randint(0, 4))) for b in base for _ in range(5)} | {0}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), max_bits)
    found = {r.node: r.component for r in connected_components(links).collect()}
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits]
    root = {n: n for n in signed}
    for _ in range(12):
        for a, b in close:
            root[a] = root[b] = min(root[a], root[b])
    assert close and found == {n: root[n] for e in close for n in e}


def test_near_duplicate_groups_on_odd_rows(spark):
    long = prose(random.Random(1), 3000)
    texts = [long, long.upper(), None, "", " \n", "one two", "one  two", long + " end", "other words entirely here"]
    docs = documents(spark, texts).withColumn("fingerprint", F.lit("clash")).withColumn("id", F.lit(0))
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert [rows[i].component_id for i in range(9)] == [0, 0, 2, 2, 2, 5, 5, 0, 8]
    assert rows[2].fingerprint == 0
    assert simhash.near_duplicate_groups(empty(docs)).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rng = random.Random(21)
    copied, other = prose(rng, 300), prose(rng, 300)
    rows = [(4, copied), (2, copied), (2, copied), (4, other), (None, copied)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect())) == [(2, copied), (4, other)]


def test_toxicity_learns_from_tables_with_empty_partitions(spark):
    """Texts are made up for the test."""
    rows = [(i, "good day" if i % 4 else "grubble you", int(i % 4 == 0)) for i in range(120)]
    labelled = spark.createDataFrame(rows, "id long, text string, label int").repartition(4, F.col("label"))
    assert "grubble" in toxicity.train_toxicity(labelled).terms


def test_toxicity_learns_and_folds(spark):
    rng = random.Random(2)
    bad = ["blarg", "zwick", "trumpf"]
    texts, labels = [], []
    for i in range(600):
        toxic = i % 4 == 0
        words = prose(rng, rng.randint(20, 200)).split()
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(bad))
        texts.append(" ".join(words))
        labels.append((i, int(toxic)))
    texts += ["you are a BL4RG", "zwіck with a foreign letter", None, ""]
    docs = documents(spark, texts).withColumn("score", F.lit("clash"))
    table = spark.createDataFrame(labels, "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.score_documents(docs, table).collect()}
    held_out = [i for i in range(600) if rows[i].held_out]
    assert held_out == [i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([rows[i].predicted == (i % 4 == 0) for i in held_out]) > 0.97
    assert [rows[i].predicted for i in range(600, 604)] == [1, 1, 0, 0]
    assert {r.predicted for r in toxicity.score_documents(docs, empty(table)).collect()} == {0}


def test_exception_phrases_cancel_terms():
    matcher = toxicity.Matcher(toxicity.ToxicityModel({"trash": 3.0, "lowei*": 2.0}, frozenset({"trash can"})))
    assert matcher.score("the trash can is full")[1] == 0 and matcher.score("utter trash")[1] == 1
    assert matcher.score("loweichen und bloweich")[1] == 1


def test_archives_round_trip(spark):
    bodies = ["<p>one</p>", "two\r\n\r\nWARC/1.1\r\nlines", None, "", "<p>one</p>", "é" * 3000, "<p>one</p>"]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", b) for i, b in enumerate(bodies)], "capture_id long, url string, payload string")
    for least, answers in ((0, 4), (5, 5)):
        path = new_work_dir(spark, "test_archives")
        warc.write_archives(pages, path, min_revisit_bytes=least, records_per_file=5)
        captures = {int(r.metadata.fields["capture-id"]): r for r in warc.assemble_captures(warc.read_archives(spark, path)).collect()}
        assert len(captures) == len(bodies)
        assert sum(r.response_type == "response" for r in captures.values()) == answers
        for i, r in captures.items():
            body = (bodies[i] or "").encode()
            assert r.response.payload_bytes == len(body) and r.request is not None
            assert r.response_type == "revisit" or bytes(r.response.payload) == body
        assert captures[6].response.refers_to == captures[0].response_id


def test_main_text_of_one_page():
    page = """<html><head><title>T</title></head><body><header><a href="/">Home</a></header><nav><ul><li>Menu</ul></nav>
    <div class="notice">Cookies, cookies, cookies</div><div id="post"><h1>Head &amp; line</h1><p>First, with <a href="x">a link</a>,
    and more text.<p>Second<br>line</div><div class="comments"><p>Well, well, well, what a long and winded reader remark</p></div>
    <script>var a = "<p>no</p>";</script><footer>&copy; Site</footer></body></html>"""
    assert main_text.extract_main_text(page) == "Head & line\n\nFirst, with a link, and more text.\n\nSecond line"
    assert main_text.extract_main_text(None) == main_text.extract_main_text("<p></p>") == ""
    assert main_text.extract_main_text("plain words") == "plain words"


def test_main_text_keeps_all_parts_of_an_article():
    """Pages are made up for the test."""
    long = [f"Paragraph {i}, with words, and more words, to the end." for i in range(30)]
    body = "".join(f"<p>{p}</p>" for p in long)
    parts = ["Headline", "Intro.", *long, "All of it is a link", "The end, nearly.", "The end."]
    closing = "<p><a href='x'>All of it is a link</a></p><p>The end, nearly.</p><p>The end.</p>"
    menu = "<ul><li><a href='/'>Home</a></li><li><a href='/b'>Blog</a></li></ul>"
    pages = [
        f"<body>{menu}<article><h1>Headline</h1><p>Intro.</p><section>{body}</section><section>{closing}</section></article><p>Ad</p></body>",
        f"<body>{menu}<article><header><h1>Headline</h1></header><p>Intro.</p><div>{body}</div><div>{closing}</div></article></body>",
        f"<body>{menu}<main><h1>Headline</h1><article><p>Intro.</p><section>{body}</section>{closing}</article></main><p>Ad</p></body>",
        f"<body>{menu}<div><h1><a href='/1'>Headline</a></h1><p>Intro.</p><div>{body}</div><div>{closing}</div></div><div>© Site</div></body>",
        f"<body><header><p>Site</p></header><h1>Headline</h1><p>Intro.</p><div>{body}</div><div>{closing}</div></body>",
    ]
    for page in pages:
        assert main_text.extract_main_text(page).split("\n\n") == parts


def test_personal_data_patterns_match_plain_regexes():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }

    def keeps(kind, text):
        digits = re.sub(r"\D", "", text)
        return {"email": True, "ip": all(int(p) < 256 for p in text.split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and personal_data.passes_luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choice("0123459a@.. -+(b") for _ in range(rng.randint(0, 40)))
        expected = [(m.start(), m.end(), k) for k, p in plain.items() for m in re.finditer(p, text) if keeps(k, m[0])]
        assert personal_data.pattern_spans(text) == sorted(expected, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


def test_segment_model_on_held_out_notations(spark):
    model = personal_data.train_segment_model()
    examples = personal_data.notation_examples(300, seed=77)
    assert np.mean([set(model.decode(text)) == gold for text, gold in examples]) > 0.93
    assert np.mean([set(personal_data.personal_spans(text, model)[1]) == gold for text, gold in examples]) > 0.93
    docs = documents(spark, ["mail bob@site.example or (787) 555-0110 now", None, ""])
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert rows[0].n_email == 1 and rows[0].spans == "email:5:21,phone:25:39" and rows[1].spans == rows[2].spans == ""
    assert docs.select(personal_data.redact_column(F.col("text"), model)).first()[0] == "mail <email> or <phone> now"


def test_every_notation_the_model_knows_is_looked_at():
    """Addresses and numbers are made up for the test."""
    model = personal_data.train_segment_model()
    texts = {
        "at 10[.]0[.]0[.]1 and 8[.]8[.]8[.]8 now": ["10[.]0[.]0[.]1", "8[.]8[.]8[.]8"],
        "host 192.168.10.20 (787) 555-0110": ["192.168.10.20", "(787) 555-0110"],
        "(787) 555-0110 192.168.10.20 end": ["(787) 555-0110", "192.168.10.20"],
        "write to bob[AT]site[DOT]example or not": ["bob[AT]site[DOT]example"],
        f"ask bob [at] {'long' * 20}.example today": [f"bob [at] {'long' * 20}.example"],
    }
    for text, expected in texts.items():
        assert [text[a:b] for a, b, _ in personal_data.personal_spans(text, model)[1]] == expected
    rng = random.Random(9)
    examples = [text for text, _ in personal_data.notation_examples(400, seed=5)]
    for _ in range(200):
        text = " ".join(prose(rng, rng.randint(0, 30)) + rng.choice(["", " 7 ", "\n"]) + rng.choice(examples) for _ in range(4))
        if not personal_data.pattern_spans(text):
            assert personal_data.personal_spans(text, model)[1] == model.decode(text)


def test_secrets_and_their_links(spark):
    key = "Ab3" + "dEf9" * 9 + "X"
    texts = [
        "secret:token: abcdefgh \x01 é token='a1b2c3d4'", f"client_id = acme01 key {key} at https://api.example/v1", f"only {key} here",
        "x AKIA" + "B2" * 8 + " " + "0a" * 12, None, "", f"client_id = acme01 {'word ' * 200} {key}",
    ]
    rows = {r.doc_id: r for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert rows[0].spans == "assign:33:49" or rows[0].n_assign == 1
    assert [k.split(":")[0] for k in rows[1].spans.split(",")] == ["account", "key", "endpoint"]
    assert rows[2].spans == rows[4].spans == rows[5].spans == rows[6].spans == ""
    assert (rows[3].n_access, rows[3].n_hex, rows[3].spans) == (1, 1, "access:2:22,hex:23:47")


def test_packing_places_every_piece(spark):
    rng = random.Random(4)
    texts = [prose(rng, rng.choice([1, 5, 30, 60, 90, 400])) for _ in range(300)] + [None, "", "İt's ΣΑΣ, 12.5 <|endoftext|> École."]
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    ids = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], dtype="<u4") for t in texts]
    rows = packing.pack_documents(documents(spark, texts), path, capacity=128).collect()
    filled, seen = {}, Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
        seen[r.doc_id] += r.length
    assert max(filled.values()) <= 128 and seen == Counter({i: len(x) for i, x in enumerate(ids)})
    assert len(filled) <= 1.03 * sum(map(len, ids)) / 128 + 1


def test_preferences_split_at_the_first_difference(spark):
    turns = [(1, side, t, r, x) for side, end in (("chosen", "good"), ("rejected", "bad")) for t, r, x in
             ((0, "system", "be kind"), (1, "user", "hi <|end|>"), (2, "assistant", end))]
    turns += [turns[0], (2, "chosen", 0, "user", "alone"), (3, "chosen", 0, None, None), (3, "rejected", 0, "user", "")]
    rows = {r.pair_id: r for r in preferences.format_preferences(spark.createDataFrame(turns, "pair_id long, side string, turn int, role string, text string")).collect()}
    assert rows[1].shared_turns == 2 and rows[1].prompt == "<|system|>\nbe kind<|end|>\n<|user|>\nhi < |end|><|end|>\n"
    assert [(s.text, s.trained) for s in rows[1].rejected] == [("<|assistant|>\n", False), ("bad<|end|>\n", True)]
    assert rows[1].usable and not rows[2].usable and not rows[3].usable and rows[3].shared_turns == 1


def test_leaks_also_with_other_numbers_and_names(spark):
    rng = random.Random(6)
    item = "a train leaves the old town at 9 and travels with Maria for 120 km before Maria counts how many hours have passed since 9"
    changed = item.replace("Maria", "Oskar").replace("120", "75").replace("9", "7")
    mixed = item.replace("Maria counts", "Oskar counts")
    texts = [f"{prose(rng, 80)} {t} {prose(rng, 80)}" for t in (item, changed, mixed, "nothing")] + [None, ""]
    benchmark = spark.createDataFrame([(5, item), (6, prose(rng, 30)), (7, None), (8, "too short")], "item_id long, text string")
    found = decontamination.benchmark_leaks(documents(spark, texts), benchmark).collect()
    assert {0, 1} <= {r.doc_id for r in found} <= {0, 1, 2} and {r.item_id for r in found} == {5}
    assert decontamination.benchmark_leaks(documents(spark, texts), empty(benchmark)).count() == 0


def test_exact_copies_of_any_item_are_leaks(spark):
    """Items and documents are made up for the test."""
    rng = random.Random(12)
    items = [
        "Who wrote Hamlet?", "12 + 7 = 19, 19 + 8 = 27, 27 + 14 = 41, 41 + 3 = 44", "The Old Man And The Sea Was Written By Ernest Hemingway",
        "then Anna met Boris and Clara saw Dora while Emil and Frida left", "Photosynthesis",
    ]
    texts = [f"{prose(rng, 60)} {item} {prose(rng, 60)}" for item in items]
    texts += [t.lower() for t in texts] + [prose(rng, 60) + " who wrote of Hamlet", "", None]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "?!")], "item_id long, text string")
    found = decontamination.benchmark_leaks(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i % 5) for i in range(10)]
    assert {r.coverage for r in found} == {1.0}


def test_leaks_do_not_depend_on_other_items(spark):
    """Items that overlap at both ends; numbers differ in the document."""
    words = random.Random(13).sample(WORDS, 40)
    words[14], words[22] = "3", "5"
    items = [(1, words[10:27]), (2, words[6:21]), (3, words[20:32])]
    text = " ".join(words).replace("3", "8").replace("5", "9")
    for chosen in (items[:1], items):
        benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in chosen], "item_id long, text string")
        found = {r.item_id: r.coverage for r in decontamination.benchmark_leaks(documents(spark, [text]), benchmark).collect()}
        assert found == {i: 1.0 for i, _ in chosen}


def test_neighbours_reach_recall(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(3000, 16)).astype("float32")
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16), (9300, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(table, F.col("vec_id") % 100 == 0, k=10).toPandas()
    exact = vectors.astype(float)
    hits = 0
    for q in range(0, 3000, 100):
        far = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        own = found[found.query_id == q].sort_values("rank")
        assert list(own["rank"]) == list(range(1, 11)) and np.allclose(own.score, far[own.vec_id])
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(3000), far))[:10]))
    assert hits >= 0.9 * 300 and found.query_id.nunique() == 30
    assert nearest.nearest_neighbours(empty(table), F.col("vec_id") % 100 == 0).count() == 0


def test_leaks_with_names_that_open_sentences(spark):
    """Questions are made up for the test; each copy has other names and numbers."""
    items = [
        ("Anna has 12 apples. Ben has 7 pears. Who has more fruit?", "Carla has 15 apples. Emil has 9 pears. Who has more fruit?"),
        ("Anna has 12 apples. Ben has 7 pears. Who has fewer?", "After lunch Carla has 15 apples. Emil has 9 pears. who has fewer?"),
        ("Add 12 and 7 and 19 and 4 and 88, then take 3 from 12", "Add 13 and 6 and 21 and 5 and 90, then take 2 from 13"),
        ("Rooms 12, 14, 16, 18, 20, 22 and 24 cost 90, 80, 70, 60 each", "Rooms 11, 13, 15, 17, 19, 21 and 23 cost 95, 85, 75, 65 each"),
    ]
    rng = random.Random(21)
    texts = [f"{prose(rng, 40)}. {copy} {prose(rng, 40)}" for _, copy in items] + ["Dora has 3 cats. Ivan has 4 dogs. Who has more time?"]
    benchmark = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(documents(spark, texts), benchmark).collect()}
    assert {(i, i) for i in range(len(items))} <= found and not {d for d, _ in found} & {len(items)}


def test_leaks_of_random_questions_equal_a_slot_by_slot_comparison(spark):
    """Questions are made up for the test: words with names and numbers, which copies replace one for one or mix up."""
    rng = random.Random(22)
    names = ["Anna", "Ben", "Clara", "Dora", "Emil", "Frida"]
    items, texts, expected = [], [], set()
    for i in range(40):
        words = [rng.choice(WORDS) for _ in range(24)]
        for at in rng.sample(range(24), 8):
            words[at] = rng.choice([*names, *"23456789"])
        items.append((i, " ".join(words)))
        values = sorted({w for w in words if not w.islower()})
        other = {v: rng.choice(["Gustav", "Hanna", "Ivan"]) if v.isalpha() else str(rng.randint(100, 999)) for v in values}
        if i % 2:
            texts.append(" ".join(other.get(w, w) for w in words))
            expected.add((i, i))
        else:
            texts.append(" ".join(reversed(words)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected


def test_exceptions_hold_for_words_found_by_their_stem():
    """Terms and phrases are made up for the test."""
    matcher = toxicity.Matcher(toxicity.ToxicityModel({"clow*": 3.0}, frozenset({"clown fish", "circus clowns"})))
    assert matcher.score("a clown fish swims")[1] == matcher.score("the circus" + " " * 60 + "clowns, all")[1] == 0
    assert matcher.score("you clown")[1] == matcher.score("clowns fish")[1] == 1


def test_kinds_compete_for_one_span():
    """Numbers are made up for the test."""
    model = personal_data.train_segment_model()
    for text, kind in (("0044 (20) 7946 0958", "phone"), ("4111.1111.1111.1111", "card"), ("0049-30-1234-5678", "phone")):
        whole = f"call {text} today"
        assert personal_data.personal_spans(whole, model)[1] == [(5, 5 + len(text), kind)]
    assert personal_data.personal_spans("on 2023-04-12 14:30 we met", model)[1] == []
