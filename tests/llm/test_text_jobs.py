"""Whole corpus jobs on a stored table with odd rows, against brute force in plain Python."""

import collections
import hashlib
import itertools
import random
import re

import pytest

from lottoflow.llm import fill_in_middle, filter_audit, line_dedup, queries, secret_scan

# All texts here are made up for the tests.
WORDS = "river Stone light garden window Paper winter music silver market".split()
NOTICE = "All rights reserved; this notice stands under every page of the site."
BLANKS = " \t\n\x0b\x0c\r"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Documents with missing, empty, repeated and very long texts, and a column with a clashing name."""
    draw = random.Random(4)
    words = lambda n: " ".join(draw.choices(WORDS, k=n))
    texts = [None, "", "\n\n", " \t", "one", "ÄÖ é x", "a<P>b", words(250), words(300) + " #", words(1000).upper()]
    texts += [f"{words(5)}\n  {NOTICE.upper() if k % 2 else NOTICE}\t\n{NOTICE}\nlast {k}" for k in range(7)]
    texts += [f"{k}\n{NOTICE[:39]}\n{'Straße Übergrößenträger ' * 3}" for k in range(4)]
    texts += [texts[7], texts[7], texts[7], "", "\n".join(words(12) for _ in range(15_000))]
    rows = [(10 * k + 3, t, ["aa", "bb", None][k % 3], "x") for k, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    kind = "doc_id long, text string, lang string, hash string"
    spark.createDataFrame(rows, kind).repartition(3).write.parquet(f"{folder}/documents.parquet")
    marks = [(r[0], k % 2, k % 3 == 0 and 1 or 0) for k, r in enumerate(rows) if k % 4] + [(1, 1, 1)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, [(i, t or "", p or "") for i, t, p, _ in rows], {i: (good, toxic) for i, good, toxic in marks}


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("nothing"))
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_middles_are_cut_at_the_drawn_units(spark, table):
    folder, docs, _ = table
    found = {r.doc_id: tuple(r)[1:] for r in queries.middles_filled_in(spark, folder).collect()}
    assert len(found) == len(docs)
    for doc, text, _ in docs:
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        draws = [int(hashlib.sha256(f"1:{doc}".encode()).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4)]
        a, b = sorted(h % (len(units) + 1) for h in draws[:2])
        p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
        form = "psm" if draws[3] % 100 >= 20 else "spm"
        output = f"<P>{p}<S>{s}<M>{m}" if form == "psm" else f"<S>{s}<P>{p}<M>{m}"
        cuts = (len(p), len(m))
        if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
            form, output, cuts = "plain", text, (None, None)
        assert found[doc] == (len(units), form, *cuts, sha(output), sha(text))


def test_skip_list_finds_every_unit():
    text = "".join(random.Random(1).choices(["ab", "c", " ", "é", "\U0001f600", "9"], k=5000))
    units, index = re.findall("[A-Za-z]+|[^A-Za-z]", text), fill_in_middle.UnitSkipList(text)
    assert index.units == len(units) and len(index.lanes) > 2
    assert [index.chars_before(k) for k in range(len(units) + 1)] == [0, *itertools.accumulate(map(len, units))]


def test_filters_are_audited_in_every_order(spark, table):
    folder, docs, marks = table
    first = {}
    for doc, text, _ in sorted(docs):
        first.setdefault(text, doc)
    expected, shares = collections.defaultdict(lambda: [0] * 6), collections.Counter()
    for doc, text, part in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "E": first[text] < doc,
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
        }
        good, toxic = marks.get(doc, (0, 0))
        for order in itertools.permutations("ABCDE"):
            gone = False
            for k, name in enumerate(order):
                row, fails = expected[part, "".join(order), k + 1], failed[name]
                row[0] += not fails and not gone
                row[1] += fails and not gone
                row[2] += fails and gone
                row[3] += fails and sum(failed.values()) == 1
                row[4] += fails and not gone and good == 1
                row[5] += fails and not gone and toxic == 1
                shares[part, name] += fails and not gone
                gone = gone or fails
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in queries.filter_interactions(spark, folder).collect()}
    assert found == {
        (part, order, step): (*row, shares[part, order[step - 1]]) for (part, order, step), row in expected.items()
    }


def test_shared_lines_stay_in_the_newest_document(spark, table):
    folder, docs, _ = table
    holders = collections.defaultdict(set)
    for doc, text, _ in docs:
        for line in text.split("\n"):
            holders[lowered(line.strip(BLANKS))].add(doc)
    expected = {}
    for doc, text, _ in docs:
        lines, kept = text.split("\n"), []
        for line in lines:
            key = lowered(line.strip(BLANKS))
            if len(key) < 40 or len(holders[key]) < 5 or max(holders[key]) == doc:
                kept.append(line)
        expected[doc] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert {r.doc_id: tuple(r)[1:] for r in queries.shared_lines_dropped(spark, folder).collect()} == expected
    assert sum(n for _, n, _ in expected.values()) == 12


def test_runs_of_lines_are_compacted_without_loss(spark):
    """Ten batches: shared keys, their counts and newest documents survive compaction."""
    draw, runs, held = random.Random(3), line_dedup.LineRuns(spark, least=3, fan=2), collections.defaultdict(set)
    for batch in range(10):
        rows = [(draw.randrange(12), 0, draw.randrange(20) * 10 + batch) for _ in range(8)]
        for key, _, doc in rows:
            held[key].add(doc)
        runs.add(spark.createDataFrame(rows, "hash long, check long, doc_id long"))
    assert {r.hash: r.newest for r in runs.shared().collect()} == {k: max(v) for k, v in held.items() if len(v) >= 3}


def test_empty_tables_give_no_rows(spark, nothing):
    for job in (queries.middles_filled_in, queries.filter_interactions, queries.shared_lines_dropped, queries.document_languages):
        assert job(spark, nothing).collect() == []


def test_ordinary_identifiers_are_no_secrets(spark):
    """Names, paths and dates as real code and pages have them, against made-up random keys."""
    draw = random.Random(12)
    syllables = "ba con der el fi gra ho in jo ka li mo na or pre qui ra ser ti un ver wo ing ment tion".split()
    word = lambda: "".join(draw.choices(syllables, k=draw.randrange(2, 5)))
    docs = spark.createDataFrame([(k, " ".join(word() for _ in range(60))) for k in range(400)], "doc_id long, text string")
    model = secret_scan.train(docs)
    names = "get set user file path element request response index class attribute handler default config value name page".split()
    pick = lambda n: [draw.choice(names) for _ in range(n)]
    ordinary = [
        "getElementsByClassNameAndAttribute", "AbstractSingletonProxyFactoryBean", "org/apache/spark/sql/execution/streaming",
        "2019-03-01_2019-04-30", "2021-01-01/2021-12-31", "=" * 60, "-" * 72, "MAX_RETRY_ATTEMPTS_BEFORE_FAILURE",
        "https://example.org/2018/11/05/how-to-grow-tomatoes", "usr/share/fonts/truetype/dejavu", "application/x-www-form-urlencoded",
    ]
    for _ in range(400):
        ordinary += [
            pick(1)[0] + "".join(p.title() for p in pick(4)), "_".join(pick(4)), "/" + "/".join(pick(5)), "-".join(pick(5)),
            f"https://www.{word()}.com/{draw.randrange(2000, 2024)}/{draw.randrange(10, 13)}/{'-'.join(pick(4))}",
        ]
    wrong = [t for t in ordinary if secret_scan.find_spans(t, model)]
    assert len(wrong) < 0.01 * len(ordinary), wrong[:20]
    assert not set(wrong) & set(ordinary[:11])
    letters = secret_scan.ALPHABET[:62]
    keys = ["".join(draw.choices(letters, k=draw.randrange(20, 41))) for _ in range(2000)]
    assert sum(bool(secret_scan.find_spans(k, model)) for k in keys) > 0.95 * len(keys)
