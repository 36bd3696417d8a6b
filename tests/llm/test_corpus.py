"""Corpus operators on small rows built here, with odd ones, against plain versions.

All texts, credentials, pages and insults are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.llm import (
    chat_format, leaks, page_text, piece_sampling, quality_rules, repeated_spans, secret_scan, simhash, token_counts,
    toxicity,
)
from demandcast.llm.components import connect
from demandcast.llm.queries import tokenizer_file

WORDS = "the of and river stone lamp garden window yellow quiet morning table letter engine harbour forest".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "s"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [prose(rng, n) for n in (3, 60, 300, 300, 900)]
    odd = [None, "", " \n\t ", "a", "ÄÖ 日本 ▁ <s> </s> <|endoftext|> \\ <|", "word " * 400, "x" * 3000, "no\x00nul﻿"]
    return base + odd + [base[2], base[2] + " end", "Start " + base[4], base[3][:700] + prose(rng, 50)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The column names clash with what operators add.
    rows = [(i, t, "en", None if i == 1 else f"host{i % 3}", len(t or ""), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, spans string")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def by_id(df):
    return {r[0]: r for r in df.collect()}


def test_token_counts(docs, nothing, texts):
    from tokenizers import Tokenizer
    content = tokenizer_file("byte_bpe_50k.json").decode()
    plain = Tokenizer.from_str(content)
    for chunk in (50, 1 << 16):
        got = by_id(token_counts.count_tokens(docs, content, chunk=chunk, overlap=20))
        assert {i: r.n_tokens for i, r in got.items()} == {
            i: len(plain.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(nothing, content).count() == 0


def test_chunks_meet_at_proven_places():
    from tokenizers import Tokenizer
    plain, rng = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode()), random.Random(1)
    parts = ["'re", " ", "  ", "\n", "a", "word", "Ü", "日本", "12", ".", "<|endoftext|>", "<|endof", "x" * 40, " it", "'"]
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 300)))
        expected = len(plain.encode(text, add_special_tokens=False))
        assert token_counts.count_long(plain, text, chunk=rng.choice([1, 200]), overlap=1) == expected


def test_pieces_come_back_and_are_reproducible(docs, nothing, texts):
    model = tokenizer_file("piece_bpe_32k.model")
    first = by_id(piece_sampling.sample_pieces(docs, model, seed=3))
    again = by_id(piece_sampling.sample_pieces(docs.repartition(5), model, seed=3))
    other = by_id(piece_sampling.sample_pieces(docs, model, seed=4))
    lattice = piece_sampling.PieceLattice(model)
    for i, text in enumerate(texts):
        assert first[i].lossless and lattice.decode(first[i].pieces) == (text or "")
        assert first[i].pieces == again[i].pieces
    assert first[4].pieces != other[4].pieces
    assert piece_sampling.sample_pieces(nothing, model).count() == 0


def test_pieces_follow_their_weights():
    """Draws of one word against the exact shares of all its segmentations."""
    lattice = piece_sampling.PieceLattice(tokenizer_file("piece_bpe_32k.model"))
    word = " there"
    weight = {p: 1 / (i + 2) for i, p in enumerate(lattice.pieces) if p and lattice.byte_ids[p[0]] != i}

    def cuts(rest):
        if not rest:
            yield (), 1.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in weight:
                for tail, w in cuts(rest[n:]):
                    yield (rest[:n], *tail), w * weight[rest[:n]]
    shares = dict(cuts(word.encode()))
    drawn = {}
    for pieces in lattice.encode(["there"] * 4000, [str(i) for i in range(4000)], 0):
        key = tuple(lattice.pieces[p] for p in pieces)
        drawn[key] = drawn.get(key, 0) + 1
    for key, share in shares.items():
        assert abs(drawn.get(key, 0) / 4000 - share / sum(shares.values())) < 0.04


def test_page_text(spark):
    page = ("<html><head><title>T</title></head><body><nav><a href=x>Menu</a></nav><div class='ad'>Buy, buy, buy</div>"
            "<article><h1>Head &amp; line</h1><p>One,  two <b>th</b>ree.<p>Four<br>five.<ul><li>six<li>seven</ul>"
            "<script>var a='</p>';</script><div class=comments><p>First, comment!</p></div></article>"
            "<footer>Foot</footer></body></html>")
    # Text without an article element, after a list of links.
    bare = "<div><a>x</a> <a>y</a></div><div><p>" + "A long, plain paragraph. " * 9 + "</p></div>"
    rows = [(0, None, page), (1, "u", None), (2, "u", ""), (3, "u", "<p"), (4, "u", "<div>" * 3000 + "deep"), (5, "u", bare)]
    got = by_id(page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")))
    assert got[0].text == "Head & line One, two three. Four five. six seven"
    assert got[1].text == got[2].text == "" and got[4].text == "deep"
    assert got[5].text == ("A long, plain paragraph. " * 9).strip()


def test_frames_around_the_article_stay():
    text = " ".join(["A long, plain paragraph about the harbour and its lamps."] * 5)
    article = f"<h1>Title</h1><p>{text}</p>"
    remarks = "<div id=comments>" + "<p>A reader's remark that goes on for quite a while, as they do.</p>" * 30 + "</div>"
    around = "<div class=sidebar><p>Something else that can be read on this site, day by day.</p></div>"
    for page in (f"<div class='content has-sidebar'>{article}</div>", f"<div class=content-sidebar-wrap>{article}{remarks}</div>",
                 f"<article class=category-social>{article}</article>{remarks}",
                 f"<form action=x><input name=state><div>{article}</div></form>"):
        assert page_text.main_text(f"<html><head><title>T</title></head><body>{around}{page}</body></html>") == f"Title {text}"
    assert page_text.main_text(f"<html><head><title>T</title><meta charset=utf-8><body>{article}") == f"Title {text}"
    assert page_text.main_text(f"<head><title>T</title><article>{article}</article>") == f"Title {text}"


def test_text_beside_the_longest_part_stays():
    text = " ".join(["A long, plain paragraph about the harbour and its lamps."] * 5)
    links = "<div><a href=a>One page</a> <a href=b>Another page</a></div>"
    lead, code = "What the lamps are for, and who lights them. " * 3, "light(lamp)"
    page = (f"{links}<div><div><h1>Title</h1></div><div>{lead}</div><div>{f'<p>{text}</p>' * 10}</div><h2><a href=#x>Code</a></h2>"
            f"<pre>{code}</pre>Loose <b>text</b>.<p>Short.</p><div>{lead}</div>{links}<p>Printed in May</p></div>")
    expected = ["Title", lead.strip(), *[text] * 10, "Code", code, "Loose text.", "Short.", lead.strip()]
    assert page_text.main_text(page) == " ".join(expected)
    framed = f"{links}<div><h1>Title</h1><div><div>{f'<p>{text}</p>' * 10}</div></div></div>"
    assert page_text.main_text(framed) == " ".join(["Title", *[text] * 10])


def test_chats_read_back(spark):
    marks = ["\\### Assistant: </turn> ok", "<|end|>\n", "<|next|>", "\\<|", "a\\", "<", "|>\n", "", None]
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "a|>\n<|", None]), rng.choice(marks))
            for c in range(40) for t in range(c % 9)]
    turns = spark.createDataFrame([*rows, rows[5]], "conv_id long, turn int, role string, text string")
    formatted = chat_format.format_conversations(turns)
    got = by_id(chat_format.conversation_digests(formatted))
    chats = {}
    for c, _, role, text in sorted([*rows, rows[5]], key=lambda r: (r[0], r[1], r[2] or "", r[3] or "")):
        chats.setdefault(c, []).append((role or "", text or ""))
    assert set(got) == set(chats)
    for c, own in chats.items():
        learned = "".join(t for r, t in own if r == "assistant")
        assert got[c].n_turns == len(own) and got[c].loss_chars == len(learned)
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert got[c].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat_format.format_conversations(turns.limit(0)).count() == 0


def test_repeats_against_all_windows(docs, nothing, texts):
    got, seen = by_id(repeated_spans.remove_repeats(docs)), set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        windows = [data[k:k + 50] for k in range(len(data) - 49)]
        covered = np.zeros(len(data) + 1, dtype=bool)
        for k, w in enumerate(windows):
            if w in seen:
                covered[k:k + 50] = True
        seen.update(windows)
        kept = bytes(np.frombuffer(data, dtype=np.uint8)[~covered[:-1]])
        assert (got[i].n_bytes, got[i].kept) == (len(data), kept)
        assert got[i].n_removed == len(data) - len(kept)
        assert got[i].n_spans == (np.diff(np.concatenate(([0], covered.astype(int)))) == 1).sum()
    assert repeated_spans.remove_repeats(nothing).count() == 0


def test_quality_figures(docs, nothing, texts):
    got = by_id(quality_rules.judge(docs))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert got[i].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (got[i].base_failed and got[i].kept)
    assert quality_rules.judge(nothing).count() == 0


def test_soft_rules_need_a_bad_host(spark):
    rng = random.Random(4)
    clean, junk = [prose(rng, 80) for _ in range(80)], ["### ".join(prose(rng, 80).split()) for _ in range(50)]
    rows = [(i, t, "bad" if t in junk[:40] else "good") for i, t in enumerate(clean + junk)]
    rows += [(1000, clean[0] + " more", "bad")]
    got = by_id(quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert all(got[i].kept == (host == "good" or i == 1000) for i, _, host in rows if not got[i].base_failed)


def test_secrets(spark):
    live, shared, mixed = "q9" * 5, "example123", "Zx9" * 8
    key = "AKIA" + "Z" * 16
    rows = [(0, f"é token = \"{live}\" and {key}", "a"), (1, f"API_KEY:{shared} {mixed}", "a"), (2, f"secret={shared}", "b"),
            (3, f"passwd: '{shared}'", "c"), (4, "token: abc", None), (5, None, "a"), (6, "0123456789abcdef" * 2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_chars", F.length("text").cast("long"))
    found = secret_scan.scan(docs)
    got = by_id(secret_scan.secret_digests(docs, found))
    assert got[0].spans == "assign:2:21,access:27:47" and got[0].n_live == 2
    assert got[1].spans == "assign:0:18,mixed:19:43" and got[1].n_examples == 1
    assert [got[i].n_assign for i in range(7)] == [1, 1, 1, 1, 0, 0, 0] and got[6].n_hex == 1
    assert got[5].base_sha256 == hashlib.sha256(b"").hexdigest()
    masked = by_id(secret_scan.mask_secrets(docs, found))
    assert masked[0].text == "é [secret]\" and [secret]" and masked[0].n_chars == len(masked[0].text)
    assert masked[1].text == f"API_KEY:{shared} [secret]" and masked[2].text == rows[2][1] and masked[5].text is None
    assert secret_scan.scan(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most_compared", [2, 1024])
def test_near_copies_against_all_pairs(spark, most_compared):
    rng = random.Random(6)
    base = [prose(rng, 200).split() for _ in range(8)]
    texts = [None, "", "one", "ONE"]
    for words in base:
        for _ in range(12):
            changed = list(words)
            changed[rng.randrange(200)] = "changed"
            texts.append(" ".join(changed))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(simhash.group_near_copies(docs, most_compared=most_compared))
    bits = [simhash.fingerprint(t or "") for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j in range(len(texts)) if (bits[i] ^ bits[j]).bit_count() <= 4) for i in range(len(texts))]
    assert [got[i].component_id for i in range(len(texts))] == label
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{b:016x}" for b in bits]
    assert simhash.group_near_copies(docs.limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connect(links).collect()} == {0}


def test_leaks(spark):
    rng = random.Random(7)
    new = [f"{a}{b}" for a in WORDS for b in WORDS]
    own = lambda n: [rng.choice(new) if rng.random() < 0.6 else rng.choice(WORDS) for _ in range(n)]
    items = [own(n) for n in (12, 30, 45, 60)]
    docs, expected = [], set()
    for i in range(60):
        text = own(150)
        if i % 5 == 0:
            item = i // 5 % 4
            leaked = [w if k % 10 else "altered" for k, w in enumerate(items[item])] if i % 2 else items[item]
            text[70:70] = leaked
            expected.add((i, item))
        docs.append((i, ", ".join(text)))
    docs += [(100, None), (101, ""), (102, docs[0][1])]
    expected.add((102, 0))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(w).upper()) for i, w in enumerate(items)] + [(8, None), (9, "")],
                                  "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, bench).collect()} == expected
    assert leaks.find_leaks(docs, bench.limit(0)).count() == leaks.find_leaks(docs.limit(0), bench).count() == 0


def test_leaks_of_a_large_benchmark(spark):
    rng = random.Random(10)
    new = [f"{a}{b}{c}" for a in WORDS for b in WORDS for c in WORDS]
    items = [" ".join(rng.choices(new, k=rng.randint(15, 59))) for _ in range(2000)]
    docs = [(i, " ".join([*rng.choices(new, k=40), item, *rng.choices(new, k=40)])) for i, item in enumerate(items)]
    found = leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                             spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.filter("overlap = 1").collect()} == {(i, i) for i in range(2000)}


def test_leaks_of_short_items(spark):
    rng = random.Random(11)
    new = [f"{a}{b}{c}" for a in WORDS for b in WORDS for c in WORDS]
    items = [" ".join(rng.sample(new, 1 + i % 12)) for i in range(120)]
    docs = [(i, " ".join([*rng.choices(new, k=60), item, *rng.choices(new, k=60)])) for i, item in enumerate(items)]
    found = leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                             spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(i, i) for i in range(120)} <= {(r.doc_id, r.item_id) for r in found.filter("overlap = 1").collect()}


def test_longest_common_subsequence():
    rng = random.Random(8)
    for _ in range(100):
        a, b = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(1, 12))] for _ in range(2)]
        table = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert leaks.common_words(a, b) == table[-1, -1]


def test_clauses():
    grammar = toxicity.ClauseGrammar({"dolt$": 2.0})
    kind = lambda text: [toxicity.CLAUSES[i] for i, x in enumerate(grammar.features(text)[:-1]) if x]
    assert kind("what a dolt") == ["plain"] and kind("you are a dolt") == ["targeted"]
    assert kind("you are not a dolt") == ["negated"] and kind("she said what a dolt") == ["reported"]
    assert kind("i will hurt you") == ["threat"] and kind("not now. what a dolt") == ["plain"] and kind("") == []


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(9)
    rows = []
    for i in range(1200):
        words, toxic = prose(rng, 60).split(), i % 5 == 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(60), rng.choice(["doltish", "nitwit", "twerp"]))
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs = table.drop("toxic").union(spark.createDataFrame([(9001, None), (9002, "")], "doc_id long, text string"))
    # Held-out labels are turned round: whoever read them would do worse.
    labels = table.select("doc_id", F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, 1 - F.col("toxic"))
                          .otherwise(F.col("toxic")).alias("toxic"))
    got = by_id(toxicity.score_toxicity(docs, labels))
    held = [(got[i].predicted, t) for i, _, t in rows if zlib.crc32(str(i).encode()) % 4 == 2]
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i in got)
    assert len(held) > 200 and sum(p == t for p, t in held) / len(held) > 0.97
    assert got[9001].predicted == got[9002].predicted == 0
    assert toxicity.score_toxicity(docs, labels.limit(0)).filter("score <> 0").count() == 0


def test_stages_with_missing_and_repeated_ids(spark, tmp_path):
    import corpus_pipeline
    rng = random.Random(12)
    new = [f"{a}{b}" for a in WORDS for b in WORDS]
    good, other, leaked, open_key = [" ".join(rng.choices(new, k=120)) for _ in range(4)]
    open_key += " AKIA" + "Z" * 16  # a made-up credential
    rows = [(1, good), (1, good), (None, good), (None, other), (None, other), (None, leaked), (None, open_key), (None, "too short")]
    docs = spark.createDataFrame([(i, t, "en", "host", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    item = " ".join(leaked.split()[40:70])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = lambda df: sorted(r.text for r in df.collect())
    kept = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert texts(kept) == sorted(t for _, t in rows[:-1])
    single = corpus_pipeline.keep_one_copy(spark, kept, str(tmp_path))
    assert texts(single) == sorted([good, other, leaked, open_key])
    assert single.filter("doc_id = 1").count() == 1
    clean = corpus_pipeline.drop_leaks(spark, single, str(tmp_path))
    assert texts(clean) == sorted([good, other, open_key])
    assert texts(corpus_pipeline.hide_secrets(spark, clean, str(tmp_path))) == sorted(
        [good, other, open_key.replace("AKIA" + "Z" * 16, "[secret]")])


def test_jobs_cover_every_row(spark, small_dir):
    from demandcast.llm import queries
    n = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).count()
    for job in (queries.count_document_tokens, queries.judge_documents, queries.scan_document_secrets):
        assert job(spark, small_dir).count() == n


def test_large_and_missing_ids_pass_through(spark):
    big = (1 << 53) + 1
    text = "The very same words stand in both of these rows, from end to end."
    docs = spark.createDataFrame([(big, text, "a"), (None, text, "a"), (None, None, "a")], "doc_id long, text string, source string").coalesce(1)
    labels = spark.createDataFrame([(big, 1)], "doc_id long, toxic int")
    for found in (token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json").decode()), simhash.group_near_copies(docs),
                  toxicity.score_toxicity(docs, labels), repeated_spans.remove_repeats(docs), quality_rules.judge(docs)):
        assert sorted(str(r.doc_id) for r in found.collect()) == [str(big), "None", "None"]
    assert {r.n_removed for r in repeated_spans.remove_repeats(docs).collect()} == {0}


def test_few_labels_still_tell_threats(spark):
    rng = random.Random(13)
    rows = [(i, prose(rng, 40) + (" I will hurt you." if i % 6 == 0 else ""), int(i % 6 == 0)) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = by_id(toxicity.score_toxicity(table.drop("text").join(table.select("doc_id", "text"), "doc_id"), table.select("doc_id", "toxic")))
    assert min(got[i].score for i, _, t in rows if t) > max(got[i].score for i, _, t in rows if not t)


def test_quality_counts_of_symbols_and_lines(docs, texts):
    got = by_id(quality_rules.judge(docs))
    for i, text in enumerate(texts):
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (got[i].n_symbols, got[i].n_dup_lines) == (len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
