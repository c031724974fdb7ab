"""Corpus operators against brute force, exact round trips and held-out accuracy, with odd rows."""

import collections
import ipaddress
import os
import random
import re
import tracemalloc
import unicodedata
import weakref

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lottoflow.llm import (
    bpe, fixity, language, near_duplicates, neighbours, packing, quality_rules, secret_scan, surrogates, token_store, tokens,
)

# All texts, names, numbers and keys here are made up for the tests.
WORDS = "river stone light garden window paper winter music silver market bridge candle forest letter summer".split()


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_of(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    long = text_of(1, 300)
    rows = [
        (1, long, "s1"), (2, long.replace("river", "delta", 2), "s1"), (3, long.upper(), None), (4, text_of(2, 300), "s2"),
        (5, None, "s1"), (6, "", "s1"), (7, "one", "s2"), (8, "One\t", "s2"), (9, " \n ", "s1"), (4, text_of(2, 300), "s2"),
        (None, long, "s1"), (10, "é" * 3000, "s2"), (11, text_of(3, 20) + "  <|endoftext|> x\n\ny ", "s2"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("id", F.lit("clash"))


def test_near_duplicates_match_brute_force(spark, docs):
    found = near_duplicates.near_duplicate_groups(docs, words=2)
    got = collections.defaultdict(set)
    for row in found.collect():
        got[row.doc_id].add((row.n_shingles, row.component_id, row.kept))
    assert {k: v.pop()[1] for k, v in got.items() if k} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10, 11: 11}
    kept = near_duplicates.drop_near_duplicates(docs, words=2)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 9, 10, 11]


def test_near_copies_of_one_text_match_brute_force(spark):
    """Copies with few to many edits; later ones copy an edited copy, away from the middle."""
    draw, texts = random.Random(8), [[f"w{k}" for k in range(120)]]
    for k in range(1, 80):
        words = list(texts[draw.randrange(k)] if k % 3 == 0 else texts[0])
        for at in draw.sample(range(120), draw.randrange(1, 14)):
            words[at] = f"x{draw.randrange(40)}"
        texts.append(words)
    sets, label = [set(zip(t, t[1:])) for t in texts], list(range(80))
    for a in range(80):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    rows = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(rows, words=2)
    assert 1 < len(set(label)) < 80
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(label))


def test_near_duplicates_of_nothing(docs):
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    parts = {"aa": "the and ing tion er re".split(), "bb": "der sch ung ein lich ver".split()}
    make = lambda p: " ".join("".join(rng.choices(p, k=3)) for _ in range(40))
    rows = [(i, make(parts[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 40)] + [(90, None, "aa"), (91, "x", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(labelled.where("doc_id < 40"))
    found = {r.doc_id: r for r in language.identify(labelled, model).collect()}
    assert all(found[i].lang_pred == lang for i, text, lang in rows if lang and text)
    assert (found[90].lang_pred, found[90].score) == ("und", 0.0)
    assert model.cost(b"") .tolist() == [0.0, 0.0]
    assert [r.doc_id for r in language.keep_recognised(labelled, model).where("doc_id >= 78").collect()] == [78, 79]


def test_without_labels_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12", None)], "doc_id long, text string, lang string")
    model = language.train(docs)
    assert {r.lang_pred for r in language.identify(docs, model).collect()} == {"und"}
    assert [r.doc_id for r in language.keep_recognised(docs, model).collect()] == [1]


def test_worker_drops_its_encoder_for_the_next_object():
    encoder = weakref.ref(tokens.piece_encoder(vocabulary("byte_bpe_50k.json")))
    assert encoder() is tokens.piece_encoder(vocabulary("byte_bpe_50k.json"))
    bpe.word_bpe(vocabulary("word_bpe_49k.json"))
    assert encoder() is None


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_like_whole_texts(name):
    from tokenizers import Tokenizer

    library, own = Tokenizer.from_file(vocabulary(name)), tokens.PieceEncoder(vocabulary(name), limit=50)
    rng = random.Random(3)
    letters = "aabcdehinst'sI  \n\t,.!ÉßΣİ12½\xa0本😀<|>"
    texts = ["", " ", "<|endoftext|> a", "x" * 500] + ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(2000)]
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_with_marks_and_other_scripts_encode_like_whole_texts(name):
    from tokenizers import Tokenizer

    library, own = Tokenizer.from_file(vocabulary(name)), tokens.PieceEncoder(vocabulary(name), limit=500)
    rng = random.Random(5)
    letters = "aabcdehinst'sSTRVEMLD  \n\n.,!&$_-|12½²٣Ⅷ“”…—ΣσςßẞéİK가ᄀǅ本😀e\u0301x\u0302\u200d\u180e\x1c\r"
    for _ in range(5000):
        text = "".join(rng.choices(letters, k=rng.randrange(40)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_marks_and_line_breaks_need_no_full_encoding(name, monkeypatch):
    own, asked = tokens.PieceEncoder(vocabulary(name)), []
    whole = own._library
    monkeypatch.setattr(own, "_library", lambda text: asked.append(text) or whole(text))
    own.encode("Tables | don't grow.\nNor do%%% “chairs”, 12 of them!!\n\nÜber: the end")
    assert not asked


def test_backtracking_encoder_equals_library():
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), bpe.WordBpe(path)
    rng = random.Random(4)
    for _ in range(2000):
        text = "".join(rng.choices("aaabcdeehiinst'sI \n,.É½Σ本İ", k=rng.randrange(40)))
        ids = own.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_every_token_of_a_shard_is_addressable():
    ids = np.array([0, 255, 256, 65535, 65536, 2**32 - 1, *range(0, 90000, 37)], dtype=np.uint32)
    shard = token_store.TokenShard(token_store.write_shard([3, 4, 5], [6, 0, len(ids) - 6], ids))
    assert [shard.token(i) for i in range(len(ids))] == ids.tolist()
    assert all((shard.read(a, a + 700) == ids[a : a + 700]).all() for a in (0, 5, 511, 512, 1300))
    assert token_store.TokenShard(token_store.write_shard([], [], ids[:0])).tokens == 0


def test_stored_tokens_come_back_in_order(docs, tmp_path):
    path = vocabulary("word_bpe_49k.json")
    shards = token_store.write_tokens(docs, str(tmp_path), path, end_id=2)
    rows = sorted(token_store.read_tokens(shards).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 4, 5, 6, 7, 8, 9, 10, 11]
    assert [r.start for r in rows[1:]] == np.cumsum([r.n_tokens for r in rows])[:-1].tolist()
    assert np.frombuffer(rows[6].ids, "<u4").tolist() == [2]


def test_packing_is_gapless_and_near_its_bound(docs):
    pieces = packing.token_pieces(docs, vocabulary("byte_bpe_50k.json"), end_id=2, capacity=64)
    placed = packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("crc")), 64, share=20)
    by_sequence = collections.defaultdict(list)
    for row in placed.collect():
        by_sequence[row.sequence_id].append((row.offset, row.length))
    for parts in by_sequence.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    lengths = np.array([r.length for r in pieces.select("length").collect()])
    assert packing.fewest_bins(lengths, 64) <= len(by_sequence) <= packing.fewest_bins(lengths, 64) + 1


def test_pipeline_ends_with_whole_sequences(spark, monkeypatch):
    """Made-up tokens; ids of documents are missing or repeated."""
    pieces = [(i % 50 or None, 0, 0, n, np.full(n, i, "<u4").tobytes()) for i, n in enumerate([1024, *range(1, 200)])]
    table = spark.createDataFrame(pieces, "doc_id long, piece int, start long, length long, ids binary")
    monkeypatch.setenv("TOKENIZER_DIR", "")
    monkeypatch.setattr(packing, "token_pieces", lambda *_: table)
    rows = corpus_pipeline.packed_sequences(spark, table, "").collect()
    tokens = np.concatenate([np.frombuffer(r.ids, "<u4") for r in rows])
    assert max(len(r.ids) for r in rows) <= 4 * 1024 and sum(len(r.doc_ids) for r in rows) == len(pieces)
    assert np.bincount(tokens).tolist() == [p[3] for p in pieces]


def test_packing_bound_is_valid():
    rng = np.random.default_rng(1)
    for _ in range(200):
        lengths = rng.integers(1, 21, rng.integers(1, 30))
        assert -(-lengths.sum() // 20) <= packing.fewest_bins(lengths, 20) <= packing.best_fit(lengths, 20)[0].max() + 1
    assert packing.fewest_bins(np.array([11, 11, 11]), 20) == 3


def test_secrets_by_pattern_and_by_model(spark):
    text = 'é token = "abcdefghijkl" AKIAABCDEFGHIJKLMN deadbeefdeadbeef secret=short'
    assert [(k, a, b) for k, a, b, _ in secret_scan.pattern_spans(text)] == [("assign", 2, 23), ("access", 25, 43), ("hex", 44, 60)]
    rng = random.Random(2)
    draw = lambda: "".join(rng.choices(secret_scan.ALPHABET[:62], k=40))
    name = lambda: "_".join(rng.choices(WORDS, k=6))
    model = secret_scan.RandomStringModel([draw() for _ in range(500)], [name() for _ in range(500)])
    held_out = [(draw(), True) for _ in range(100)] + [(name(), False) for _ in range(100)]
    assert all((model.score(text) > secret_scan.LEAST_RATIO) == secret for text, secret in held_out)
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs, model).collect()}
    assert masked == {1: 'é token = "[SECRET]" [SECRET] [SECRET] secret=short', 2: None, 3: ""}


def test_learning_random_strings_takes_little_memory():
    samples = lambda: (f"{k:040d}" for k in range(50_000))
    tracemalloc.start()
    secret_scan.RandomStringModel(samples(), samples())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6


def test_secrets_joined_to_a_pattern_are_found():
    rng = random.Random(6)
    draw = lambda: "".join(rng.choices(secret_scan.ALPHABET[:62], k=40))
    model = secret_scan.RandomStringModel([draw() for _ in range(500)], ["_".join(rng.choices(WORDS, k=6)) for _ in range(500)])
    for known in ("AKIAABCDEFGHIJKLMN", "deadbeefdeadbeef"):
        before, after = draw(), draw()
        text = f"x {before}/{known}-{after} y"
        hidden = secret_scan.masked(text, secret_scan.find_spans(text, model), "*")
        assert hidden == "x *** y"
    assert len(secret_scan.find_spans("deadbeefdeadbeef-river_stone_light_garden", model)) == 1


def test_private_data_gets_consistent_surrogates(spark):
    rows = [(1, "Frau Maria Keller +1 (017) 555-7713 a.b@x.org"), (2, "A.B@X.org or +1 017 555 7713, version 2.0"), (3, None)]
    found = {r.doc_id: r for r in surrogates.replace_private_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    assert [found[i].n_replaced for i in (1, 2, 3)] == [3, 2, 0]
    assert found[2].text.endswith(", version 2.0") and "7713" not in found[1].text and "x.org" not in found[1].text.lower()
    digits = lambda text: "".join(c for c in text if c.isdigit())
    assert digits(found[1].text) == digits(found[2].text.replace("2.0", ""))


def replaced(spark, *texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in surrogates.replace_private_data(rows, "k").orderBy("doc_id").collect()]


def test_neighbouring_numbers_are_replaced_apart(spark):
    phone, others = "+49 170 555 7713", ["192.168.17.10", "4111 1111 1111 1111", "555-123-4567", "123-45-6789"]
    alone = replaced(spark, phone, *others, "BE68 5390 0754 7034")
    pairs = replaced(spark, *(f"{phone} {other}" for other in others), f"BE68 5390 0754 7034 {others[0]}")
    assert pairs == [f"{alone[0]} {other}" for other in alone[1:5]] + [f"{alone[5]} {alone[1]}"]


def test_whole_names_are_replaced(spark):
    names = ["Lang-Berger", "Jean-Luc Morel", "O'Neil", "Ana Sofia Torres Vega", "J. McAllen", "Ursula von der Aue"]
    for name, text in zip(names, replaced(spark, *(f"so Dr {name} said" for name in names))):
        assert text.startswith("so Dr ") and text.endswith(" said") and len(text) == len(f"so Dr {name} said")
        assert not {w for w in re.findall(r"\w{3,}", name) if w not in ("von", "der")} & set(re.findall(r"\w+", text))
    one, two, three = replaced(spark, "Frau Keller's", "Frau Maria Keller", "Frau Keller Herr Keller")
    assert one[5:-2] == two.split()[2] == three.split()[1] == three.split()[3] and one.endswith("'s")


def test_letters_of_all_scripts_are_replaced(spark):
    words = ["王小明李华", "محمدسعيد", "דודכהןלוי", "żółćęśąń", "ğışöçüığ", "űőűőűő", "राजकमल", "สมชาย", "김민수박", "նարեկ", "nguyễnđứcạ", "іїєґ", "٣٤٥٦", "𐐨𐐩𐐪"]
    for word, text in zip(words, replaced(spark, *(f"{word}@x.org" for word in words))):
        local = text.split("@")[0]
        assert len(local) == len(word) and sum(a == b for a, b in zip(word, local)) <= len(word) // 2, (word, local)
        assert [unicodedata.category(c) for c in word if unicodedata.category(c)[0] != "M"] == [
            unicodedata.category(c) for c, d in zip(local, word) if unicodedata.category(d)[0] != "M"
        ]
    small, large = replaced(spark, "żółć.ilker@x.org", "ŻÓŁĆ.İLKER@X.ORG")
    assert small == large.lower()


def test_names_are_replaced_where_no_title_stands(spark):
    text, = replaced(spark, "Mr Robert Keller came. Robert Keller left; Keller's car, KELLERS and a keller stay. Mr Robert Keller")
    first, last = text.split()[1], text.split()[2]
    assert text == f"Mr {first} {last} came. {first} {last} left; {last}'s car, KELLERS and a keller stay. Mr {first} {last}"
    assert first.lower() in surrogates.GIVEN_NAMES[1] and last != "Keller"
    assert replaced(spark, "Robert Keller, call +49 170 555 7713")[0].startswith("Robert Keller, call +49 ")


def test_surrogates_keep_the_kind_of_numbers(spark):
    """Numbers are made up or published examples."""
    def account_rest(found):
        found = found.replace(" ", "")
        return int("".join(str(int(c, 36)) for c in found[4:] + found[:4])) % 97

    def card_rest(found):
        digits = [int(c) for c in reversed(found) if c.isdigit()]
        return sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])

    accounts = ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "DE88 3704 0044 0532 0130 00"]
    for old, new in zip(accounts, replaced(spark, *accounts)):
        assert new != old and new[:2] == old[:2] and len(new) == len(old) and account_rest(new) == account_rest(old)
    cards = ["4111 1111 1111 1111", "5500005555555559", "4111-1111-1111-1112"]
    for old, new in zip(cards, replaced(spark, *cards)):
        assert new != old and new[0] == old[0] and card_rest(new) % 10 == card_rest(old) % 10
    addresses = ["10.0.0.1", "192.168.1.20", "172.16.3.4", "127.0.0.1", "8.8.8.8", "93.184.216.34"]
    for old, new in zip(addresses, replaced(spark, *addresses)):
        assert new != old and ipaddress.ip_address(new).is_private == ipaddress.ip_address(old).is_private
    for code, new in zip(("+49", "+1", "+351"), replaced(spark, "+49 170 555 7713", "+1 (017) 555-7713", "+351 912 345 678")):
        assert new.startswith(f"{code} ")


def test_surrogates_avoid_other_originals(spark):
    taken = spark.range(1).select(surrogates.surrogate(F.lit("10.1.2.3"), "k", F.lit(0)).alias("t")).first().t
    docs = spark.createDataFrame([(1, "10.1.2.3"), (2, taken)], "doc_id long, text string")
    texts = {r.text for r in surrogates.replace_private_data(docs, "k").collect()}
    assert len(texts) == 2 and not texts & {"10.1.2.3", taken}


def test_quality_figures_match_brute_force(docs):
    for row in quality_rules.apply_rules(docs).collect():
        text = next((r.text or "" for r in docs.collect() if r.doc_id == row.doc_id))
        words = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(i, i + 5)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(repeated))
        assert not (row.kept and row.base_failed)


def test_bad_hosts_take_their_documents_along(spark):
    good = text_of(9, 50)
    rows = [(i, good if host == "fine" or i % 10 == 0 else "bad", host) for i in range(400) for host in (["fine", "junk"][i % 2],)]
    rows += [(1000, good, None), (1001, good, "junk")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in quality_rules.keep_good(docs).collect()}
    assert 1000 in kept and 1001 not in kept and {i for i in range(0, 400, 2)} <= kept


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((600, 8))
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, None), (720, [0.0] * 8), (740, [float("nan")] * 8), (760, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 600, 20):
        scores = np.round(vectors @ vectors[q], 9)
        scores[q] = -np.inf
        hits += len(set(got[q]) & set(np.lexsort((np.arange(600), -scores))[:10].tolist()))
    assert len(got) == 30 and hits >= 0.9 * 300


def recall(spark, vectors, count=10):
    """The share of the true nearest that the search finds for every twentieth vector."""
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, count).collect()}
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    queries = range(0, len(vectors), 20)
    return sum((q, v) in found for q in queries for v in np.argsort(-scores[q])[:count].tolist()) / (count * len(queries))


@pytest.mark.parametrize("lengths", ["one long", "log-normal"])
def test_neighbours_of_uneven_lengths(spark, lengths):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1500, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if lengths == "one long":
        vectors[7] *= 100
    else:
        vectors *= rng.lognormal(0, 1, (1500, 1))
    assert recall(spark, vectors) >= 0.9


def test_neighbours_among_near_copies(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal(16) + 0.02 * rng.standard_normal((1500, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert recall(spark, vectors) >= 0.9


def test_audit_finds_the_damaged_record(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://a/{i}", "x" * i) for i in range(40)] + [(40, None, None)], "page_id long, url string, html string")
    one = tmp_path / "one"
    index = fixity.write_archive(pages, str(one), "2020-01-01T00:00:00Z")
    other = tmp_path / "two"
    other.mkdir()
    hit = index.where("page_id = 17").first()
    for file in one.iterdir():
        content = bytearray(file.read_bytes())
        if file.name == hit.file:
            content[hit.offset + 5] ^= 1  # deliberate damage
        (other / file.name).write_bytes(content)
    first, second = fixity.merkle_tree(index, str(one)), fixity.merkle_tree(index, str(other))
    assert [r.page_id for r in fixity.damaged_records(index, first, second).collect()] == [17]
    assert fixity.damaged_records(index, first, first).count() == 0

    assert fixity.stray_bytes(index, str(other)).isEmpty()
    assert fixity.stray_bytes(index, str(tmp_path / "none")).isEmpty()
    with open(other / hit.file, "ab") as out:
        out.write(b"more")
    (other / "extra.warc").write_bytes(b"abc")
    end = index.where(F.col("file") == hit.file).agg(F.max(F.col("offset") + F.col("length"))).first()[0]
    found = fixity.stray_bytes(index, str(other)).collect()
    assert sorted(tuple(r) for r in found) == sorted([(hit.file, end, 4), ("extra.warc", 0, 3)])


def test_large_rows_reach_python_in_small_batches(spark):
    from lottoflow.session import arrow_batches

    def sizes(batches):
        import pyarrow as pa

        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["n"])

    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    with arrow_batches(spark, 100):
        assert max(r.n for r in spark.range(0, 1_000, 1, 1).mapInArrow(sizes, "n long").collect()) == 100
    assert spark.conf.get(name) == before


def test_pipeline_stages_pass_few_texts_at_once(spark):
    from lottoflow.session import arrow_batches

    def sizes(batches):
        import pyarrow as pa

        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["n"])

    counted = corpus_pipeline.stage(lambda spark, docs, sf_dir: docs.mapInArrow(sizes, "n long"))
    with arrow_batches(spark, 10_000):
        assert max(r.n for r in counted(spark, spark.range(0, 5_000, 1, 1), "").collect()) <= 1000
