"""The text operators against plain versions, on made-up documents with odd rows among them."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crustflow.llm.bpe import decode_documents, encode_documents
from crustflow.llm.embeddings import near_blocks, near_duplicate_vectors
from crustflow.llm.licenses import TEMPLATES, scan_licences
from crustflow.llm.line_quality import Chains, fit_line_model, keep_good, marginals, score_quality, train_on
from crustflow.llm.mixing import emit_copies, mix_sources
from crustflow.llm.outliers import reject_outliers, text_statistics
from crustflow.llm.passages import _eights, bounded_hashes, remove_repeats, suffix_order
from crustflow.llm.pii import BASE_KINDS, find_personal_data, redact
from crustflow.llm.simhash import covering_masks, fingerprints, near_duplicates
from crustflow.llm.support import word_count
from crustflow.llm.urls import UrlRule, filter_urls, labelled_urls
from tests.llm import brute

# "size", "copies" and "spans" clash with names that operators add or use
SCHEMA = "doc_id long, text string, lang string, source string, size string, copies int, spans string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("aeiourstlnmé", k=rng.randint(1, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented prose with copies, near copies, shared passages, empty, blank and very long texts."""
    rng = random.Random(5)
    plain = [sentence(rng, rng.randint(1, 120)) for _ in range(60)]
    passage = sentence(rng, 70)
    made = plain + [p.replace(" ", "\n", 3) for p in plain[:5]] + [plain[7]] * 3
    made += [f"{sentence(rng, 9)} {passage} {sentence(rng, 9)}" for _ in range(5)]
    made += ["De " * 400, sentence(rng, 30_000), "x" * 50_000, "", None, " \n\t ", "ok", "  two  spaces \n\n end ", "A B İ ß 😀 <|endoftext|> it's"]
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b", "c", None][i % 7 % 4], "s", 9, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_bpe_equals_the_tokenizers_library_and_decodes_back(docs, texts, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer())
    rows = decode_documents(encode_documents(docs, tokenizer()), tokenizer()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.tokens, "<u4").tolist() == ids
        assert r.text == library.decode(ids, skip_special_tokens=False)
    assert encode_documents(empty, tokenizer()).count() == 0


def test_covering_masks_leave_out_any_few_bits():
    rng, masks = random.Random(1), covering_masks(4)
    for _ in range(3000):
        changed = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not mask & changed for mask in masks)


def test_simhash_groups_equal_a_comparison_of_all(docs, texts, empty):
    expected = {i: brute.simhash(t or "") for i, t in texts.items()}
    group = brute.components(list(texts), lambda a, b: (expected[a] ^ expected[b]).bit_count() <= 4)
    for r in near_duplicates(fingerprints(docs)).collect():
        assert (r.fingerprint % 2**64, r.component_id) == (expected[r.doc_id], group[r.doc_id])
    assert near_duplicates(fingerprints(empty)).count() == 0


def test_simhash_splits_very_full_buckets(spark, monkeypatch):
    monkeypatch.setattr("crustflow.llm.simhash.LARGE_BUCKET", 4)
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(4)]
    prints = [b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 3))) for b in base for _ in range(30)]
    group = brute.components(list(range(len(prints))), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    rows = near_duplicates(spark.createDataFrame(signed, "doc_id long, fingerprint long")).collect()
    assert {r.doc_id: r.component_id for r in rows} == group


@pytest.mark.parametrize(("sorted_segments", "block"), [(2000, 1 << 20), (1, 1 << 20), (2000, 1000)])
def test_removed_passages_equal_a_count_of_all_strings(docs, texts, empty, monkeypatch, sorted_segments, block):
    monkeypatch.setattr("crustflow.llm.passages.SORTED_SEGMENTS", sorted_segments)
    monkeypatch.setattr("crustflow.llm.passages.BLOCK", block)
    raw = {i: (t or "").encode() for i, t in texts.items()}
    covered = dict(zip(raw, brute.repeated_bytes(list(raw.values()), 200)))
    rows = remove_repeats(docs, 200).collect()
    assert len(rows) == len(raw)
    for r in rows:
        assert r.kept == bytes(b for b, gone in zip(raw[r.doc_id], covered[r.doc_id]) if not gone)
        assert sum(s.end - s.start for s in r.removed) == sum(covered[r.doc_id])
    assert remove_repeats(empty, 200).count() == 0


def test_two_stage_sorting_orders_all_suffixes():
    for text in (b"mississippi", b"aaaa", b"a", bytes(range(255, 0, -1)), b"abab" * 100 + b"ba"):
        raw = np.frombuffer(text, np.uint8)
        expected = sorted(range(len(text)), key=lambda i: text[i:])
        prints = bounded_hashes(raw, 500)
        assert suffix_order(raw, _eights(raw), prints, 500, np.ones(len(raw), bool)).tolist() == expected
        some = np.arange(len(raw)) % 50 < 7
        order = suffix_order(raw, _eights(raw), prints, 500, some)
        assert order[some[order]].tolist() == [i for i in expected if some[i]]


def test_text_statistics_equal_plain_counts(docs, texts, empty):
    found = text_statistics(docs)
    for r in found.collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute.text_counts(texts[r.doc_id] or "")
    judged = reject_outliers(found, F.col("n_words") < 50)
    assert judged.count() == len(texts) and judged.filter("base_failed and kept").count() == 0
    assert reject_outliers(text_statistics(empty), F.lit(False)).count() == 0


def test_full_buckets_are_split_without_losing_a_pair(spark, monkeypatch):
    from crustflow.llm import simhash

    rng = random.Random(9)
    mask = simhash.covering_masks(4)[0] % 2**64
    free = [i for i in range(64) if not mask >> i & 1]
    # 300 fingerprints that share one bucket, half of them within the radius of another
    spread = [sum(1 << i for i in rng.sample(free, rng.randint(5, 25))) for _ in range(150)]
    values = spread + [v ^ sum(1 << i for i in rng.sample(free, rng.randint(1, 4))) for v in spread]
    finer = simhash.split_masks(4)[0]
    for a, b in zip(values[:150], values[150:]):
        assert any(a & m == b & m for m in finer)
    assert max(max(Counter(v & m for v in values).values()) for m in finer) < len(values) / 10
    monkeypatch.setattr(simhash, "LARGE_BUCKET", 10)
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    found = near_duplicates(spark.createDataFrame(signed, "doc_id long, fingerprint long"), radius=4).collect()
    component = {r.doc_id: r.component_id for r in found}
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            assert (a ^ b).bit_count() > 4 or component[i] == component[j]


def test_outliers_are_rejected_and_the_rest_kept(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, 100), "en", "a") for i in range(200)]
    rows += [(1000 + i, " ".join(w + "###" for w in sentence(rng, 100).split()), "en", "a") for i in range(40)]
    found = text_statistics(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {r.doc_id for r in reject_outliers(found, F.lit(False)).filter("kept").collect()}
    assert not any(i >= 1000 for i in kept) and len(kept) >= 195


def test_a_source_with_much_junk_keeps_none_of_it(spark):
    rng = random.Random(4)
    # invented counts of 600 sound texts and 400 with many symbols and repeated words
    rows = [(i, "en", "a", 200, rng.randint(900, 1100), rng.randint(0, 3), 0, rng.randint(0, 8)) for i in range(600)]
    rows += [(1000 + i, "en", "a", 200, rng.randint(700, 1300), rng.randint(40, 200), 0, rng.randint(40, 150)) for i in range(400)]
    names = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    counts = spark.createDataFrame(rows, f"doc_id long, lang string, source string, {names}")
    kept = {r.doc_id for r in reject_outliers(counts, F.lit(False)).filter("kept").collect()}
    assert kept == set(range(600))


def test_verdicts_do_not_jump_as_a_source_grows(spark):
    rng = random.Random(6)
    # invented counts; the texts of source "b" have longer words, and text 0 is on the edge of being rejected
    names = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    common = [(1000 + i, "en", "a", 200, rng.randint(900, 1100), rng.randint(0, 3), 0, rng.randint(0, 8)) for i in range(300)]
    grown = [(i, "en", "b", 200, rng.randint(1000, 1200), rng.randint(0, 3), 0, rng.randint(0, 8)) for i in range(1, 61)]
    edge, seen = (0, "en", "b", 200, 1050, 18, 0, 30), []
    for size in (40, 45, 49, 50, 51, 55, 60):
        counts = spark.createDataFrame([*common, edge, *grown[: size - 1]], f"doc_id long, lang string, source string, {names}")
        judged = {r.doc_id: r for r in reject_outliers(counts, F.lit(False)).filter("source = 'b'").collect()}
        assert all(judged[i].kept for i in range(1, size))
        seen.append(judged[0].distance)
    assert max(seen) < 1.3 * min(seen)


def test_mix_meets_targets_and_repeats_itself(docs, texts, empty, spark):
    mixed = mix_sources(docs, word_count(F.col("text")))
    rows = mixed.collect()
    assert len(rows) == len(texts) and sorted(map(str, rows)) == sorted(map(str, mix_sources(docs, word_count(F.col("text"))).collect()))
    assert emit_copies(mixed, docs.columns[:4]).count() == sum(r.copies for r in rows)
    assert mix_sources(empty, F.lit(1)).count() == 0
    # sizes 10 to 60; the source "c" is so small that its target is cut to three times its size
    sizes = [(i, s, 10 + i % 50) for s, n in (("a", 4000), ("b", 3000), ("c", 100)) for i in range(n)]
    made = spark.createDataFrame(sizes, "doc_id long, source string, words int")
    by = mix_sources(made, F.col("words"), weights=(1.0, 1.0, 1.0)).groupBy("source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"),
        F.first("target").alias("target"),
        F.first("source_size").alias("size"),
        F.max("copies").alias("most"),
    )
    result = {r.source: r for r in by.collect()}
    assert result["c"].target == 3 * result["c"].size
    assert sum(r.target for r in result.values()) == pytest.approx(sum(r.size for r in result.values()))
    assert all(abs(r.taken / r.target - 1) < 0.02 and r.most <= 3 for r in result.values())


def test_personal_data_is_found_in_place_and_redacted(spark, docs, empty):
    # made-up addresses and numbers; the card numbers are test numbers
    rows = [
        (1, "é😀 write to a.b@mail.example.com, b@c.d@e.fr or 1.2.3.4.5 now"),
        (2, "card 4111 1111 1111 1111 and 4111 1111 1111 1112, call +1 (555) 010-4477."),
        (3, "10.0.0.256 is no address, 010.1.2.255 is one, +12 345 is short"),
        (4, 'token = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8" in the text'),
        (5, None),
        (6, "7" * 30_000 + "@" + "a" * 30_000),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_personal_data(table).withColumn("clean", redact(F.col("text"), F.col("spans"))).collect()
    text = dict(rows)
    kinds = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in found}
    assert all(text[r.doc_id][s.start : s.end] == s.value for r in found for s in r.spans)
    assert kinds[1] == [("email", "a.b@mail.example.com"), ("email", "b@c.d"), ("ip", "1.2.3.4")]
    assert ("card", "4111 1111 1111 1111") in kinds[2] and ("phone", "+1 (555) 010-4477") in kinds[2]
    assert kinds[3][0] == ("ip", "010.1.2.255")
    assert kinds[4] == [("secret", "9b0b3c6a43eb78aa99cbd7049c572391524f37a8")]
    assert kinds[5] == [] and not any(k == "email" for k, _ in kinds[6])
    clean = {r.doc_id: r.clean for r in found}
    assert clean[4] == 'token = "<secret>" in the text' and clean[5] is None
    assert find_personal_data(docs).columns == [c for c in docs.columns if c != "spans"] + ["spans"]
    assert find_personal_data(empty).count() == 0


def test_fixed_formats_equal_a_plain_search(spark, docs, texts):
    # made-up strings from the signs that the formats are built of
    rng = random.Random(12)
    parts = ["@", ".", "-", " ", "+", "(", ")", "\n", "é", "😀", "a", "B", "7", "10", "255", "256", "4111", "1111", "0001", "a.b@c.d", "1.2.3.4"]
    made = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(1500)]
    made += [" ".join("".join(rng.choices("0123456789", k=4)) for _ in range(4)) for _ in range(200)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(made)], "doc_id long, text string"))
    wanted = {**texts, **{1000 + i: t for i, t in enumerate(made)}}
    found = find_personal_data(table).collect()
    assert len(found) == len(wanted)
    for r in found:
        base = [(s.kind, s.start, s.end) for s in r.spans if s.kind in BASE_KINDS]
        assert base == brute.fixed_formats(wanted[r.doc_id] or ""), wanted[r.doc_id]


# Made-up sentences with phrases and forms of which many are in no training example; the span is in double brackets.
HELD_OUT_SPANS = """
1 you can reach my phone under [[0151 2345 6789]]
1 new cell number [[(415) 555-0132]]
1 please text or call back on [[020 7946 0018]]
1 her Mobile: [[07700 900 461]]
1 the card number was [[5105 1051 0510 5101]]
1 bank account [[55779911 20]]
1 SSN [[219-09-9998]]
1 passport no. [[5331234567]]
1 access_token=[[ya29a0AfH6SMBx71kQz0pLmT]]
1 client_secret: [[8f14e45fceea167a5a36dedd4bea2543]]
1 export API_KEY=[[Q7xkP20aLmZ81vRt55nWc]]
1 Authorization: Bearer [[mF9B5f41JqM8sT0v2Lk3]]
0 in a country of [[331 449 281]] people
0 your order number [[4500018829]]
0 revision [[1.0.2020.0401.33]]
0 from [[1914 - 1918 1939]] on
0 ISBN [[978-3-16-148410-1]]
0 invoice number [[2021-004-55310]]
0 merged in commit [[e83c5163316f89bfbde7d9ab23ca2e25604af290]]
0 the longest word is [[pneumonoultramicroscopicsilicovolcanoconiosis]]
0 see the [[frequently-asked-questions]] page
0 eine [[Rechtsschutzversicherungsgesellschaft]]
0 sha256 [[9c56cc51b374c3ba189210d5b6d4bf57790d351c]]
0 forgot your password? [[account-recovery-options]]
"""


def test_span_model_judges_phrases_it_has_not_seen(spark):
    rows = [(int(line[0]), line[2:].partition("[[")[0], line.partition("[[")[2].partition("]]")) for line in HELD_OUT_SPANS.strip().splitlines()]
    table = spark.createDataFrame([(i, before + span + after) for i, (_, before, (span, _, after)) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: {s.value for s in r.spans} for r in find_personal_data(table).collect()}
    wrong = [row for i, row in enumerate(rows) if (row[2][0] in found[i]) != row[0]]
    assert len(wrong) <= 2, wrong


def test_urls_follow_the_longest_rule_else_the_model(spark):
    rules = [UrlRule("com", "/", "allow"), UrlRule("shop.com", "/a/", "block")]
    urls = ["http://x.SHOP.com/a/1?q", "http://shop.com/b", "https://com", "ftp://notshop.com/a/", None, "no scheme", "http://royal-casino-poker.example.org/en/1", "http://garden.example.org/en/1"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = [(r.host, r.path, r.rule, r.verdict) for r in filter_urls(table, rules).orderBy("page_id").collect()]
    assert rows == [
        ("x.shop.com", "/a/1", "shop.com/a/", "block"),
        ("shop.com", "/b", "com/", "allow"),
        ("com", "", None, "allow"),
        ("notshop.com", "/a/", "com/", "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("royal-casino-poker.example.org", "/en/1", None, "block"),
        ("garden.example.org", "/en/1", None, "allow"),
    ]


# Addresses that share no site with the labelled table; some of the allowed ones look like blocked ones.
HELD_OUT_BLOCK = """
http://onlineblackjack.net/table
https://www.slotmania-casino.com/
http://pornhub.com/
https://bet365.com/
https://thepiratebay.org/top
http://best-pills.org/
http://casino-win.net/
http://xxxgirls.com/
https://sexcam.live/
http://torrentz.eu/
http://viagra-shop.biz/
https://instant-loans.net/apply
http://freeporn.com/
http://1xbet.com/
https://keygens.net/
http://warez.bz/
http://pillsdirect.com/
http://winprizes.net/claim
http://adultcams.org/
http://seobacklinks.net/
"""
HELD_OUT_ALLOW = """
https://www.washingtonpost.com/politics
https://www.zeit.de/kultur
https://www.lefigaro.fr/sciences
https://numpy.org/doc
https://www.postgresql.org/docs
https://www.harvard.edu/about
https://www.smithsonianmag.com/history
https://www.epicurious.com/recipes
http://www.parish-council.org.uk/minutes
http://woodworking-tips.com/joints
http://tierarzt-lindau.de/praxis
http://hotel-du-lac.fr/chambres
http://www.cityorchestra.org/concerts
http://kayaking-norway.com/fjords
https://www.fao.org/fishery
http://middlesexcounty.gov/
http://theanalyst.net/
http://alphabetsoup.org/recipes
https://www.essex.ac.uk/
http://piratesmuseum.org/ships
"""


def test_url_model_judges_sites_it_has_not_seen(spark):
    wanted = {url: "block" for url in HELD_OUT_BLOCK.split()} | {url: "allow" for url in HELD_OUT_ALLOW.split()}
    known = {host for host, _, _ in labelled_urls()}
    table = spark.createDataFrame([(u, u, "x") for u in wanted], "page_id string, url string, host string")
    found = filter_urls(table, []).collect()
    assert not known & {r.host for r in found}
    assert sum(r.verdict == wanted[r.page_id] for r in found) >= 0.85 * len(wanted)
    assert sum(r.verdict == "block" for r in found if wanted[r.page_id] == "allow") <= 1
    assert filter_urls(table.limit(0), []).collect() == []


def test_line_model_tells_held_out_documents_apart(spark, docs, texts, empty, data_root):
    folder = os.path.join(data_root, "sf0.01")
    documents, labels = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels"))
    marked = labels.select("doc_id", F.col("quality").alias("label"))
    model = train_on(documents, marked.filter("doc_id % 3 > 0"))
    rest = score_quality(documents, model).join(marked.filter("doc_id % 3 = 0"), "doc_id").collect()
    assert sum((r.score >= 0.7) == (r.label == 1) for r in rest) / len(rest) > 0.95
    scores = score_quality(docs, model).collect()
    assert len(scores) == len(texts) and all(0 <= r.score <= 1 for r in scores)
    assert keep_good(empty, model, 0.7).count() == 0 and fit_line_model([], []).score(["a"]) == [0.5]


def test_line_marginals_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(4)
    chains = Chains.of(["a\nb b\n\nC 4", "one line", "x\ny"])
    scores, moves = rng.normal(size=len(chains.forms)), rng.normal(size=(2, 2))
    good, expected = marginals(chains, scores, moves)
    counted = np.zeros((2, 2))
    for start, count in zip(chains.starts, chains.counts):
        own = scores[start : start + count]
        weights = {}
        for labels in itertools.product((0, 1), repeat=int(count)):
            weights[labels] = np.exp(own @ labels + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
        total = sum(weights.values())
        assert good[start : start + count] == pytest.approx(sum(w * np.array(x) for x, w in weights.items()) / total)
        for labels, weight in weights.items():
            for a, b in zip(labels, labels[1:]):
                counted[a, b] += weight / total
    assert expected == pytest.approx(counted)


def test_vector_groups_equal_a_comparison_of_all(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((40, 20))
    near = base[rng.integers(0, 40, 120)] + 0.12 * rng.standard_normal((120, 20))
    vectors = np.vstack([base, near, base[:3], 2 * base[:3]])
    labels = [int(i) for i in np.arange(len(vectors)) % 2]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1), (901, [0.0] * 20, 1), (902, [float("nan")] * 20, 1), (903, [None] * 20, 1), (904, base[0].tolist(), None), (905, [1.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    alike = brute.cosines(vectors) >= 0.98

    def linked(a: int, b: int) -> bool:
        return bool(a != b and alike[a, b] and labels[a] == labels[b])

    group = brute.components(list(range(len(vectors))), linked)
    expected = {i: (sum(linked(i, j) for j in group), group[i]) for i in group} | {i: (0, i) for i, *_ in odd}
    assert any(n > 1 for n, _ in expected.values())
    assert {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()} == expected
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_of_several_lengths_find_their_near_duplicates(spark):
    rng = np.random.default_rng(3)
    rows = []
    for size in (64, 384):
        for _ in range(40):
            one, other = np.linalg.qr(rng.standard_normal((size, 2)))[0].T
            rows += [(len(rows), one.tolist()), (len(rows) + 1, (0.985 * one + (1 - 0.985**2) ** 0.5 * other).tolist())]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    assert found == {i: (1, i - i % 2) for i in range(len(rows))}


def test_licences_come_from_the_notice_or_the_nearest_directory(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    files = [
        ("LICENSE", mit),
        ("a/LICENSE.txt", apache),
        ("a/b/c.py", "print()"),
        ("d/e.py", None),
        ("d/f.py", f"some words\n{apache}\nmore words"),
        ("d/f.py", f"some words\n{apache}\nmore words"),
        (None, mit),
    ]
    rows = scan_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: (r.licence, r.found_in) for r in rows} == {
        "LICENSE": ("MIT", "LICENSE"),
        "a/LICENSE.txt": ("Apache-2.0", "a/LICENSE.txt"),
        "a/b/c.py": ("Apache-2.0", "a/LICENSE.txt"),
        "d/e.py": ("MIT", "LICENSE"),
        "d/f.py": ("Apache-2.0", "d/f.py"),
    }
    assert len(rows) == 5


def test_licences_of_full_texts_and_headers(spark):
    gpl = """ * {0} is free software; you can redistribute it and/or modify
 * it under the terms of the GNU {1} as published by
 * the Free Software Foundation; either version {2} of the License, or
 * (at your option) any later version.
 *
 * {0} is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU {1} for more details.
 *
 * You should have received a copy of the GNU {1}
 * along with {0}.  If not, see <http://www.gnu.org/licenses/>."""
    code = "\n\nint license = 1;\n" + "int other = 2;\n" * 50 + "print(license)\n"
    texts = {k: t for k, t in TEMPLATES if len(t.split()) > 150 and "SPDX" not in t}
    # the holders are made up
    holder = "Copyright (c) 2019, Jane Example <jane@example.org>\nAll rights reserved.\n\n"
    files = [(f"{k}/LICENSE", holder + t, k) for k, t in texts.items()]
    files += [(f"{k}/x.py", "".join(f"# {line}\n" for line in (holder + texts[k]).split("\n")) + code, k) for k in ("MIT", "BSD-2-Clause", "BSD-3-Clause")]
    for key, name, version in (
        ("GPL-2.0", "General Public License", "2"),
        ("GPL-3.0", "General Public License", "3"),
        ("LGPL-2.1", "Lesser General Public License", "2.1"),
        ("AGPL-3.0", "Affero General Public License", "3"),
    ):
        files.append((f"{key}/x.c", f"/* Copyright (C) 2019 Jane Example\n *\n{gpl.format('This program', name, version)}\n */{code}", key))
    for line, key in (("MIT", "MIT"), ("Apache-2.0", "Apache-2.0"), ("GPL-2.0-or-later", "GPL-2.0"), ("BSD-3-Clause", "BSD-3-Clause")):
        files.append((f"{line}/y.c", f"// SPDX-License-Identifier: {line}\n// Copyright 2019 Jane Example. All rights reserved.{code}", key))
    files.append(("none/z.c", f"// SPDX-License-Identifier: Unheard-Of-1.0{code}", None))
    found = scan_licences(spark.createDataFrame([f[:2] for f in files], "path string, text string")).collect()
    assert {r.path: r.licence for r in found} == {path: key for path, _, key in files}


def test_comparisons_of_vectors_grow_more_slowly_than_pairs():
    def blocks(size: int) -> tuple[int, bool]:
        points = np.random.default_rng(size).normal(size=(size, 8)) / 8
        points[1] = points[0] + 0.01
        found = list(near_blocks(points, points, 0.07))
        nearby = {(a, b) for i, j in found for a in i for b in j} if size < 1000 else set()
        square = ((points[:1000, None] - points[None, :1000]) ** 2).sum(axis=-1)
        whole = size >= 1000 or {(a, b) for a, b in zip(*np.nonzero(square <= 0.07**2))} <= nearby
        return sum(len(i) * len(j) for i, j in found), whole

    (few, whole), (many, _) = blocks(400), blocks(4000)
    assert whole and few < 400**2 / 2 and many < 40 * few
