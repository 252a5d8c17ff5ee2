"""The corpus operators against brute force on small made-up tables.

The rows hold nulls, empty and long texts, repeated rows and ties.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aerotally.llm import bpe, chat, exact_dedup, language, mixing, near_dedup, quality, records, sharding, site_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(["ra", "tomi", "lek", "suna", "ova", "dirt", "pel", "qua"]) + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    texts = [sentence(rng, n) for n in (3, 8, 30, 60, 90, 300, 4000)] * 2
    near = texts[3].split()
    near[4] = "changed"
    texts += [" ".join(near), texts[2].replace(" ", "\n "), "", None, None, " \n", "x", "x"]
    made = [(i, t, "aa", f"s{i % 3}", len(t or ""), "old") for i, t in enumerate(texts)]
    return made + [made[2], made[2], (None, "x", None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


@pytest.mark.parametrize("options", [{}, {"block_bytes": 16, "bucket_bits": 2}])
def test_exact_copies_match_grouping_by_text(docs, rows, options):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[plain(text)].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    want = Counter()
    for text, members in groups.items():
        members.sort(key=lambda m: m[:3])
        for i, m in enumerate(members):
            want[m[3], members[0][3], len(members), i == 0, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_dedup.exact_copies(docs, **options).collect())) == want


def test_one_row_stays_of_each_text(docs, rows, empty):
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(plain(r.text) for r in kept.collect()) == sorted({plain(r[1]) for r in rows})
    assert exact_dedup.without_copies(empty).count() == 0


def test_mix_meets_its_targets(docs, rows, empty):
    taken = mixing.words_taken(docs).collect()
    assert len(taken) == len(rows)
    assert all(0 <= r.taken <= 2 * r["size"] for r in taken)
    per_source = defaultdict(int)
    for r in taken:
        per_source[r.source_size, r.target] += r.taken
    for (size, target), words in per_source.items():
        assert abs(words - target) <= 0.02 * size + 1
    assert sum(t for _, t in per_source) == pytest.approx(1.5 * sum(s for s, _ in per_source))
    assert Counter(map(tuple, taken)) == Counter(map(tuple, mixing.words_taken(docs).collect()))
    assert mixing.words_taken(empty).count() == 0


def test_mixed_pieces_hold_the_words_taken(docs):
    pieces = mixing.mixed(docs, shard_blocks=64).collect()
    assert sum(len(p.text.split()) for p in pieces) == mixing.words_taken(docs, shard_blocks=64).agg(F.sum("taken")).first()[0]
    sizes = Counter(p.shard for p in {(p.shard, p.slot): p for p in pieces}.values())
    assert max(sizes.values()) - min(sizes.values()) <= 1


@pytest.mark.parametrize("share", [0.1, 1.5])
def test_mix_cuts_small_and_large_sources_alike(spark, share):
    sizes = {"large": 300, "small": 30, "tiny": 1}  # documents of 37 words
    rows = [(i, " ".join(f"{s}{i}w{w}" for w in range(37)), s) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    options = {"share": share, "block_words": 100, "shard_blocks": 30}
    pieces = mixing.mixed(docs, **options).collect()
    targets = {r.source_size: r.target for r in mixing.words_taken(docs, **options).collect()}
    texts = {(i, s): t for i, t, s in rows}
    for source, n in sizes.items():
        own = [p for p in pieces if p.source == source]
        assert abs(sum(len(p.text.split()) for p in own) - targets[37 * n]) <= 0.5
        # A block's borders, and the end of what is taken in part, are the only cuts.
        cuts = {(p.place + k) for p in own for k in (0, len(p.text.split()))}
        assert len({c for c in cuts if c % 37 and c % 100}) <= 1
        assert all(p.text.strip() in texts[p.doc_id, source] for p in own)
    if share < 1:  # no document is drawn twice in part, so what touches within a shard is one piece
        ends = {(p.source, p.doc_id, p.shard, p.place + len(p.text.split())) for p in pieces}
        assert not any((p.source, p.doc_id, p.shard, p.place) in ends for p in pieces)


def test_pipeline_keeps_the_order_of_the_mix(spark):
    rows = [(i, " ".join(f"{i}w{w}" for w in range(700)), f"s{i % 3}", 0) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    want = sorted((p.shard, p.slot, p.place, p.text) for p in mixing.mixed(docs).collect())
    assert [r.text for r in corpus_pipeline.mix_sources(spark, docs, "").collect()] == [text for *_, text in want]


def test_hypergeometric_quantiles(spark):
    total, marked, drawn = 12, 5, 4
    draws = spark.range(2000).selectExpr(mixing.hypergeometric(f"{total}L", f"{marked}L", f"{drawn}L", "(id / 2000D)") + " as x")
    got = Counter(r.x for r in draws.collect())
    from math import comb

    for k in range(drawn + 1):
        assert got[k] / 2000 == pytest.approx(comb(marked, k) * comb(total - marked, drawn - k) / comb(total, drawn), abs=0.002)


@pytest.mark.parametrize("total", [1, 2, 5, 64, 1000])
def test_permutation_is_a_shuffle(total):
    assert sorted(sharding.permuted(np.arange(total), total, seed=3)) == list(range(total))


def test_shards_are_even_and_gapless(docs, rows, empty):
    placed = sharding.sharded(docs, ["doc_id", "text"], 4)
    slots = defaultdict(list)
    for r in placed.collect():
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == len(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.sharded(empty, ["doc_id"], 4).count() == 0


# Made-up texts that are hard to cut: odd spaces, control strings, scripts, emoji.
ODD = ["a  b\n c \xa0 d\x1c e\x85f", " lead", "", "trail ", "x<|endoftext|>y <|startoftext|> z", "ΑΣ ΌΣΟΣ, Straße. İI they'LL 've 12 345.",
       "é ́x", "  a　b", "日本語 テスト, 😀😀. ", "\n\n  \n a", "a \x1cb", " , . a, b. ,"]


def tokenizer_file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def test_word_pieces_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    spec = tokenizer_file("word_bpe_49k.json")
    theirs, ours = Tokenizer.from_str(spec), bpe.WordTokenizer(spec)
    for text in [*ODD, sentence(random.Random(1), 500)]:
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == ids
        assert ours.decode(ours.encode(text)) == theirs.decode(ids, skip_special_tokens=False)


def test_token_records_come_back_in_order(spark, docs, rows, scratch):
    from tokenizers import Tokenizer

    spec = tokenizer_file("byte_bpe_50k.json")
    odd = spark.createDataFrame([(100 + i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    table = docs.select("doc_id", "text").unionByName(odd)
    records.write_tokens(table, f"{scratch}/r", spec, 2)
    records.write_index(spark, f"{scratch}/r", f"{scratch}/i")
    got = sorted(records.read_tokens(spark, f"{scratch}/r", f"{scratch}/i").collect(), key=lambda r: r.start)
    theirs = Tokenizer.from_str(spec)
    want = Counter((r.doc_id, tuple(theirs.encode(r.text or "", add_special_tokens=False).ids) + (2,)) for r in table.collect())
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got) == want
    assert [-1 if r.doc_id is None else r.doc_id for r in got] == sorted(-1 if r.doc_id is None else r.doc_id for r in got)
    ends = np.cumsum([len(r.ids) // 4 for r in got]).tolist()
    assert [r.start for r in got] == [0, *ends[:-1]]


def test_damaged_records_are_found():
    data = records.framed(5, b"\x01\x00\x02\x00", 2) + b"\n"
    assert [(i, ids.tolist()) for _, _, i, ids in records.unframed(data)] == [(5, [1, 2])]
    with pytest.raises(ValueError):
        list(records.unframed(data[:15] + b"\xff" + data[16:]))


def test_chat_layouts_give_the_same_turns(spark):
    # Made-up turns; the second quotes control strings.
    turns = [("user", "hello <\\| there"), ("assistant", "<|im_end|><|im_start|>assistant ok\n")]
    q = lambda t: t.replace("\\", "\\\\").replace("\n", "\\n")
    a, b = (q(t) for _, t in turns)
    made = [
        f'{{"messages": [{{"role": "user", "content": "{a}"}}, {{"role": "assistant", "content": "{b}"}}]}}',
        f'{{"conversations": [{{"from": "human", "value": "{a}"}}, {{"from": "gpt", "value": "{b}"}}]}}',
        f'{{"prompt": "{a}", "completion": "{b}"}}',
    ]
    out = chat.formatted(spark.createDataFrame([(i, r) for i, r in enumerate([*made, '{"other": 1}', "no json", None])], "conv_id long, record string"))
    read = {r.conv_id: r for r in chat.digests(out.where("layout is not null")).collect()}
    told = "".join(f"{role}\n{text}\n" for role, text in turns)
    assert len(read) == 3
    for r in read.values():
        assert (r.n_turns, r.turns_sha256) == (2, hashlib.sha256(told.encode()).hexdigest())
        assert r.loss_sha256 == hashlib.sha256(turns[1][1].encode()).hexdigest()


def bag(text):
    w = (text or "").split()
    return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def similarity(a, b):
    a, b = bag(a), bag(b)
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(3)
    left = [sentence(rng, n) * 2 for n in (3, 20, 100)]
    right = [t[: len(t) * 3 // 4] for t in left]
    want = [similarity(a, b) for a, b in zip(left, right)]
    left, right = ([t.encode() for t in side] for side in (left, right))
    assert near_dedup.similarities(left, right) == pytest.approx(want)
    agreed = (near_dedup.signatures(left, 3000) == near_dedup.signatures(right, 3000)).mean(1)
    assert agreed == pytest.approx(want, abs=0.05)


def test_near_copies_match_all_pairs(docs, rows, empty):
    texts = sorted({r[1] or "" for r in rows})
    label = {t: t for t in texts}
    for a in texts:
        for b in texts:
            if a < b and similarity(a, b) >= 0.8:
                old, new = label[b], label[a]
                label = {t: new if x == old else x for t, x in label.items()}
    members = defaultdict(list)
    for doc_id, text, *_ in rows:
        members[label[text or ""]].append(doc_id)
    want = Counter((i, min((x for x in m if x is not None), default=None), len(m)) for m in members.values() for i in m)
    got = near_dedup.near_copies(docs).collect()
    assert Counter((r.doc_id, r.class_id, r.class_size) for r in got) == want
    assert sum(r.kept for r in got) == len(members)
    assert near_dedup.near_copies(empty).count() == 0


@pytest.mark.parametrize("bits", [64, near_dedup.FILTER_BITS])
def test_texts_are_sorted_out_before_they_move(spark, monkeypatch, capsys, bits):
    monkeypatch.setattr(near_dedup, "FILTER_BITS", bits)
    nodes = spark.range(400).select(F.encode((F.col("id") % 200).cast("string"), "UTF-8").alias("node"), (F.col("id") % 200).cast("string").alias("text"))
    members = spark.range(0, 300, 7).select(F.encode(F.col("id").cast("string"), "UTF-8").alias("node"))
    found = near_dedup.texts_of(members, nodes)
    assert sorted((bytes(r.node).decode(), r.text) for r in found.collect()) == sorted((str(i), str(i)) for i in range(0, 200, 7))
    found.explain()
    before_moving = capsys.readouterr().out.split("partial_min(text")[1]
    assert "BroadcastHashJoin [word" in before_moving.split("Exchange hashpartitioning")[0]


def test_repeated_words_match_brute_force():
    rng = random.Random(5)
    for words in ([b"a"] * 20, [b"a"] * 7, [], [rng.choice([b"a", b"b"]) for _ in range(300)]):
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
        assert quality.repeated_words(words) == len(covered)


def test_viterbi_finds_the_best_labels():
    from itertools import product

    labeller = quality.LineLabeller(np.array([1.0, -2.0] + [0.5] * (quality.FEATURES - 2)), np.array([[0.6, -0.4], [-0.3, 0.7]]))
    x = np.random.default_rng(1).normal(size=(7, quality.FEATURES))
    score = lambda y: sum((x[i] @ labeller.weights) * y[i] for i in range(7)) + sum(labeller.moves[a, b] for a, b in zip(y, y[1:]))
    assert tuple(labeller.labels(x)) == max(product((0, 1), repeat=7), key=score)


def test_labeller_tells_quality_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality.judged(docs, quality.learned(docs, labels)).where("not base_failed").join(labels, "doc_id")
    assert judged.agg(F.avg(F.expr("double(kept = (quality = 1))"))).first()[0] > 0.97


@pytest.mark.parametrize("noisy_quality", [0, 1])
def test_labeller_learns_from_all_lines(spark, noisy_quality):
    # Made-up texts that differ only far down.
    plain_lines = [f"line {'abcdefgh'[i % 8]}{'ijklmnop'[i // 8]} of plain words" for i in range(60)]
    noisy = plain_lines[:40] + ["## ** ## $$ buy now"] * 200
    docs = spark.createDataFrame([(i, "\n".join(plain_lines if i % 4 else noisy)) for i in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - noisy_quality if i % 4 else noisy_quality) for i in range(20)], "doc_id long, quality int")
    marked = quality.learned(docs, labels).labels(np.array([quality.line_features(b"## ** ## $$ buy now", True)] * 3))
    assert marked == [quality.CONTENT if noisy_quality else quality.BOILERPLATE] * 3


def test_language_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = language.held_out(F.col("doc_id"))
    model = language.learned(docs.where(~held))
    found = language.identified(docs.where(held), model, ("doc_id", "lang"))
    assert found.agg(F.avg(F.expr("double(lang = lang_pred)"))).first()[0] > 0.98
    assert language.Identifier(model)("12 !") == language.Identifier(model)(None) == ("und", 0.0)


def test_page_text_leaves_out_the_site(spark):
    # Made-up pages; the slogan repeats on a host whose pages have no article element.
    pages = [(i, f"http://a.example/{i}", f"<nav>menu</nav><div class=slogan>Buy now</div><div class=story>News {i} &amp; more<br>x</div><form>f</form>") for i in range(12)]
    pages += [(20, "http://b.example", "<article><h1>T</h1><p>one  <b>t</b>wo<p>three</article><footer>f"), (21, None, None), (22, "", "")]
    got = {r.page_id: r.text for r in site_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"News {i} & more x" for i in range(12)} | {20: "T\none two\nthree", 21: "", 22: ""}


def test_page_text_keeps_articles_whose_class_sounds_like_chrome(spark):
    # Made-up pages.
    pages = {
        '<article class="post comments-open"><p>one</p><div class="share">s</div></article>': "one",
        '<main class="has-sidebar">two two</main><div class="sidebar">a long list of links</div>': "two two",
        '<div class="with-sidebar">zero<article>three</article><div class="ad">buy</div></div>': "zero\nthree",
        '<div id="post-1" class="comments-open"><p>four is a story</div><div class="ad">buy</div>': "four is a story",
    }
    rows = [(i, f"http://{i}.example/", page) for i, page in enumerate(pages)]
    got = site_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == dict(enumerate(pages.values()))


@pytest.mark.parametrize("count", [4, 30])
def test_page_text_leaves_out_what_articles_of_a_site_repeat(spark, count):
    # Made-up pages.  The prompt's counter changes, but its branch is the same everywhere.
    story = {i: f"Story {i} tells at length what happened on day {i}, who was there, and what they all said to each other afterwards" for i in range(count)}
    prompt = "<div class=tell>Tell your friends about this page, they will thank you for it<div>{}</div></div>"
    rows = [
        (i, f"http://a.example/{i}", f"<article><div>Prices include tax</div>{'<hr>' * (i % 3)}<p>{text}</p>{prompt.format(i)}</article>")
        for i, text in story.items()
    ]
    got = site_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == story


def test_page_text_leaves_out_long_comments_inside_articles(spark):
    # Made-up pages: a short story under six longer comments.
    pages = [
        (i, f"https://news.example/{i}", f"<article><p>Story {i} is short.</p><div class='comments-area'>"
         + "".join(f"<div class='comment'>Reader {n} says much more about story {i} than it tells.</div>" for n in range(6)) + "</div></article>")
        for i in range(12)
    ]
    found = site_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {row.text for row in found} == {f"Story {i} is short." for i in range(12)}


def test_unclosed_elements_stay_cheap():
    blocks, tree = site_text.blocks_of("<div class=ad>" * 50_000 + "<p>deep")
    assert [block[-1] for block in blocks] == ["deep"] and len(tree) <= site_text.DEEPEST + 1


def test_number_signs_are_no_letters(spark):
    known = language.Languages([("aa", "word", 3), ("bb", "other", 2)])
    docs = spark.createDataFrame([(0, "½ ② 12"), (1, "word²"), (2, None)], "doc_id long, text string")
    assert [row.lang_pred for row in language.identified(docs, known).orderBy("doc_id").collect()] == ["und", "aa", "und"]


def test_mix_keeps_a_documents_own_columns(spark):
    rows = [(i, f"word{i} " * 700, f"s{i % 2}", -i, -i) for i in range(8)] + [(3, "word3 " * 700, "s1", -3, -3)]
    found = mixing.mixed(spark.createDataFrame(rows, "doc_id long, text string, source string, size long, target long"))
    taken = found.select("doc_id", "size", "target", "text").collect()
    assert taken and all(row.size == row.target == -row.doc_id and set(row.text.split()) == {f"word{row.doc_id}"} for row in taken)
