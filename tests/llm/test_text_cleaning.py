"""Line de-duplication, quality rules and decontamination against plain versions."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from gridcast.llm.decontamination import decontaminate, scan_benchmark, words_of
from gridcast.llm.line_dedup import dedup_lines, without_repeated_lines
from gridcast.llm.quality_rules import clean_documents, judge, line_fails

LINE = "This line stands in several documents"
SCHEMA = "doc_id long, text string, others string, line int"


def documents(spark, texts):
    return spark.createDataFrame([(k, text, "x", 1) for k, text in enumerate(texts)], SCHEMA)


def test_repeated_lines_stay_in_the_last_document(spark):
    texts = [f"a\n{LINE}\nb", f"  {LINE.upper()}\t\n{LINE}", None, "", f"{LINE}\n{LINE}", "short\nshort", "short", "short", LINE + " É", LINE + " é"] * 2
    found = {r["doc_id"]: r for r in dedup_lines(documents(spark, texts)).collect()}
    holders = defaultdict(set)
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower()
    for k, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(k)
    for k, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x).decode()) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == k]
        assert (found[k]["n_lines"], found[k]["n_dropped"], found[k]["kept_text"]) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_stage_keeps_columns_and_accepts_no_rows(spark):
    docs = documents(spark, [LINE, LINE, LINE])
    assert without_repeated_lines(docs).columns == docs.columns
    assert [r["text"] for r in without_repeated_lines(docs).orderBy("doc_id").collect()] == ["", "", LINE]
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_quality_figures(spark):
    prose = " ".join(f"word{k}" for k in range(60))
    texts = [prose, "the end of the end of the end", None, "", " \t\n", "a\nb\na\n\n\n", f"{prose}\nALL RIGHTS RESERVED", "x | y | z |\n" * 30 + prose, "é$ #\x0b&"]
    found = {r["doc_id"]: r for r in judge(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        text = text or ""
        words = text.encode().split()
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        row = found[k]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(len(w.decode()) for w in words)
        assert row["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(covered)
    assert [k for k in found if found[k]["kept"]] == [0, 6]
    kept = {r["doc_id"]: r["text"] for r in clean_documents(documents(spark, texts)).collect()}
    assert kept == {0: prose, 6: prose}


def test_menus_and_mere_punctuation_go_but_lists_and_headings_stay(spark):
    # Made-up menus, lists and headings around a clean text.
    prose = " ".join(f"word{k}" for k in range(200)) + "."
    sections = "Politics Business Science Culture Travel Weather Opinion Football".split()
    bad = ["Home » News » Sport", "Home Products Support Login", "Home\nLocal news\n\nSport\nLogin", "\n".join(sections), ".....", "!!!!!", "- - -", " ".join(f"cheap{k}" for k in range(120))]
    good = [
        "Products and Services",
        "The New Town Hall",
        "Apples\nPears\nPlums",
        "You need:\n" + "\n".join(sections),
        "- flour\n- sugar\n- two eggs",
        "1. Mix\n2. Bake",
        "}",
        "Roses are red / violets are blue / sugar is sweet",
        "« Oui » dit-elle « non » dit-il",
        "Help is at home, said the news.",
    ]
    found = {r["doc_id"]: r["cleaned"] for r in judge(documents(spark, [f"{prose}\n{part}\n{prose}" for part in bad + good])).collect()}
    for k, part in enumerate(bad + good):
        assert [line for line in found[k].split("\n") if line] == [prose, *(part.split("\n") if part in good else []), prose], part
    # Different sections on every line, so that only the rules for lines can reject these.
    menus = ["\n".join(f"Home{a} » News{a} » Sport{a}" for a in range(20)), "\n".join(f"{a} {b.lower()}" for a in sections for b in sections)]
    assert not any(r["kept"] or r["base_failed"] for r in judge(documents(spark, menus)).collect())


# Invented test items and a text that quotes them.
ITEMS = [("b", " ".join(f"item{k}" for k in range(14))), ("a", "Short item"), ("none", None), ("blank", "..."), ("b2", " ".join(f"item{k}" for k in range(3, 14)))]


def brute_force(text, items, window=10):
    words, hit, found = words_of(text), set(), set()
    for item, content in items:
        known = words_of(content)
        for at in range(max(1, len(known) - window + 1)) if known else ():
            part = known[at : at + window]
            for k in range(len(words) - len(part) + 1):
                if words[k : k + len(part)] == part:
                    hit |= set(range(k, k + len(part)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


def test_benchmark_overlap_matches_brute_force(spark):
    long_item = ITEMS[0][1]
    texts = [f"before, {long_item.upper()}! after", "short-item short short item", " ".join(long_item.split()[:9]), None, "", "item3 " + " ".join(long_item.split()[3:]), "é short item"]
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    for most_words in (1_000_000, 5):
        rows = scan_benchmark(documents(spark, texts), items, most_words=most_words).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows} == {k: brute_force(t, ITEMS) for k, t in enumerate(texts)}


def test_passages_are_cut_out(spark):
    filler = " ".join(f"own{k}" for k in range(40))
    texts = [f"{filler} {ITEMS[0][1]}. {filler}", ITEMS[0][1], None, filler]
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    cleaned = {r["doc_id"]: r["text"] for r in decontaminate(documents(spark, texts), items).collect()}
    assert cleaned == {0: f"{filler} . {filler}", 2: None, 3: filler}


def test_passages_of_all_items_count_together(spark):
    # Made-up items. The first text is 60% test items, 30% from either; cutting one in the second joins the halves of the other.
    first, second = (" ".join(f"{name}{k}" for k in range(12)) for name in ("left", "right"))
    filler = " ".join(f"own{k}" for k in range(16))
    more = " ".join(f"own{k}" for k in range(60))
    words = first.split()
    texts = [f"{first} {filler} {second}", f"{more} {' '.join(words[:6])} {second} {' '.join(words[6:])}", f"{more} {second}"]
    items = spark.createDataFrame([("a", first), ("b", second)], "item_id string, text string")
    swapped = spark.createDataFrame([("a", second), ("b", first)], "item_id string, text string")
    for given in (items, swapped):
        for most_words in (1_000_000, 5):
            cleaned = {r["doc_id"]: r["text"].split() for r in decontaminate(documents(spark, texts), given, most_words=most_words).collect()}
            assert cleaned == {1: more.split(), 2: more.split()}


def test_repeated_rows_keep_their_own_findings(spark):
    # Made-up items; both rows have the same id.
    docs = spark.createDataFrame([(1, ITEMS[0][1]), (1, "short item")], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    for most_words in (1_000_000, 5):
        found = scan_benchmark(docs, items, most_words=most_words).collect()
        assert sorted((r["n_words"], r["n_hit"]) for r in found) == [(2, 2), (14, 14)]
    assert [r["n_hit"] for r in scan_benchmark(docs, items.limit(0)).collect()] == [0, 0]


def test_ordinary_lines_stay_and_junk_goes(spark):
    good = [
        "The price rose from $5 to $6 in May.", "R&D and M&A teams grew.", "## Getting started", "Use **bold** text for this.",
        "if (a && b) return a[0] * b;", "北约 NATO 今天在布鲁塞尔举行会议。", "NATOの会議は今日開かれた。", "أعلن NATO عن اجتماع جديد اليوم", "COVID ยังคงแพร่ระบาดในประเทศไทย",
    ]
    junk = ["BUY NOW LIMITED OFFER", "x | y | z |", "### $$$ *** WIN %% <<>> ###", "All rights reserved 2020"]
    rows = spark.createDataFrame([(line,) for line in good + junk], "line string").select("line", line_fails(F.col("line")))
    assert {line: fails for line, fails in map(tuple, rows.collect())} == {line: line in junk for line in good + junk}


def test_ids_of_any_size_and_two_texts_of_one_id(spark):
    ids = [-(2**63), -5, 0, 7, 2**63 - 1]
    rows = [(k, f"own line of document {k} and no other\n{LINE}") for k in ids]
    # One id with two texts: each loses only the shared line, which stands at another place.
    rows += [(7, f"{LINE}\na private line that nobody else has"), (None, LINE), (7, rows[3][1])]
    docs = spark.createDataFrame([(k, text, "x", 1) for k, text in rows], SCHEMA)
    found = Counter((r["doc_id"], r["kept_text"]) for r in dedup_lines(docs).collect())
    drop = lambda text: "\n".join(line for line in text.split("\n") if line != LINE)
    assert found == Counter((k, text if k in (None, 2**63 - 1) else drop(text)) for k, text in rows)
