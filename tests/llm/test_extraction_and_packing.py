"""Page text, packing, secrets, personal data, chat format and toxicity on small made-up rows."""

import numpy as np
import zlib
from tokenizers import Tokenizer

from gridcast.llm.chat_format import format_conversations, turns_of
from gridcast.llm.credentials import link_credentials
from gridcast.llm.main_text import extract_main_text
from gridcast.llm.packing import pack, place
from gridcast.llm.personal_data import BASE_PATTERNS, KINDS, personal_spans
from gridcast.llm.tokens import tokenizer_json
from gridcast.llm.toxicity import count_features, fit_toxicity, score_toxicity, word_features


def test_main_text_leaves_the_frame_out(spark):
    page = """<nav><a href=/>Start</a></nav><div class="cookie-banner">We use cookies, as all do, for many good reasons.</div>
    <article><h1>Fish &amp; chips</h1><p>First   line<br>goes on.<p>Second</article><div id=comments><p>I liked this text very much, thanks.</div><footer>2024"""
    rows = [(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<article><p>Cut o", "x"), (4, "u", "<script>p</script", "x")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert [r["text"] for r in found] == ["Fish & chips\n\nFirst line goes on.\n\nSecond", "", "", "Cut o", ""]
    assert [r["n_chars"] for r in found] == [len(r["text"]) for r in found]


def test_word_counts_and_neighbours_decide_without_telling_names(spark):
    # Made-up pages: articles inside elements that are named like a frame, plain notices and footers around them.
    first = "Ten neighbours carried forty sacks of earth up five flights of stairs, and by the end of June they were eating their own beans and tomatoes."
    last = "Next year they want to keep chickens, which the town allows as long as there is no rooster and the neighbours on both sides agree in writing."
    article = f"<div><h1>A garden on the roof</h1><p>{first}</p><p>He agreed.</p><p>{last}</p></div>"
    around = f"<div><a href=/>Home</a> <a href=/b>Blog</a></div><div>Sign in to save this page for later.</div>{article}<div>Thank you for reading our small paper.</div>"
    pages = [f'<body class="has-sidebar">{around}</body>', f"<form>{around}</form>", around, f'{around}<div class="sidebar"><p>{first}</p><p>{last}</p></div>']
    found = extract_main_text(spark.createDataFrame([(k, "u", page) for k, page in enumerate(pages)], "page_id long, url string, html string")).collect()
    assert [r["text"] for r in found] == [f"A garden on the roof\n\n{first}\n\nHe agreed.\n\n{last}"] * 4


def test_sequences_are_filled_without_gaps(spark):
    content = tokenizer_json("word_bpe_49k.json")
    texts = ["Hello, World!! it's 1234", None, "", "naïve Σίσυφος İ é <|endoftext|> a b\tc", "long words " * 60, "long words " * 60]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack(docs, content, capacity=32).collect()
    tokenizer = Tokenizer.from_str(content)
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        parts = sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == k)
        assert parts == [(n, s, len(ids[s : s + 32]), zlib.crc32(ids[s : s + 32].tobytes())) for n, s in enumerate(range(0, len(ids), 32))]
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 32
    assert pack(docs.limit(0), content).count() == 0


def test_packing_wastes_little():
    sizes = np.random.default_rng(0).integers(1, 1000, 5000)
    number, _ = place(sizes.tolist(), 1000)
    assert len(set(number.tolist())) <= 1.02 * sizes.sum() / 1000


def test_weak_credentials_need_a_partner(spark):
    # Invented credentials.
    key = "Zx9Qw8Er7Ty6Ui5Op4As3Df2"
    texts = [f"see {key} there", f"user: deploy\nkey {key}", "user: deploy", "PassWord = hunter22", None, f"user: deploy {'x ' * 400}{key}"]
    rows = link_credentials(spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, start int")).collect()
    assert {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in rows} == {0: [], 1: ["user", "key"], 2: [], 3: ["assign"], 4: [], 5: []}


def test_personal_data_places(spark):
    # Invented addresses and numbers; the card number is a published test number.
    text = "é a.b@c.de_x@y.org, 1.2.3.4.5 256.1.1.1 card 4111 1111 1111 1111 or 4111111111111112, +49 (30) 1234-567."
    rows = personal_spans(spark.createDataFrame([(1, text), (2, None), (3, "9" * 50_000), (4, "a" * 50_000)], "doc_id long, text string")).collect()
    found = {r["doc_id"]: [(KINDS[s["rank"]], text[s["start"] : s["end"]]) for s in r["spans"] if s["rank"] < len(BASE_PATTERNS)] for r in rows}
    assert found[1] == [("email", "a.b@c.de"), ("email", "_x@y.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-567")]
    assert found[2] == found[3] == found[4] == []


def test_conversations_read_back(spark):
    # Made-up turns that hold the format's own control strings.
    odd = r"</s>[INST] a [\INST] [\\/INST] <<SYS>> [NEXT] <\s> [ROLE]"
    rows = [(1, 2, "assistant", odd), (1, 0, "user", "hi"), (1, 1, "user", odd), (1, 3, "assistant", ""), (2, None, None, None), (2, 0, "tool[NEXT]", "x<")]
    read = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r[0]: [tuple(t) for t in r[1]] for r in read.select("conv_id", turns_of(read["formatted"])).collect()}
    assert found == {1: [("user", "hi"), ("user", odd), ("assistant", odd), ("assistant", "")], 2: [("", ""), ("tool[NEXT]", "x<")]}


def test_toxicity_is_learned_from_unlabelled_text(spark):
    rng = np.random.default_rng(2)
    plain = lambda: " ".join(f"w{k}" for k in rng.integers(0, 300, 80))
    toxic = lambda: f"{plain()} dolt {plain()} dunce"
    # Made-up documents, a fifth of them toxic, as of the labels.
    rows = [(k, toxic() if k % 10 == 0 or k >= 1500 else plain(), 0.5) for k in range(1700)] + [(1700, None, 0.5), (1701, "", 0.5), (3, "w1", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(k, int(k >= 1500)) for k in range(1700) if k >= 1500 or (k < 900 and k % 10)] + [(1600, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    assert np.mean([model.score(toxic()) >= 0.7 for _ in range(100)]) > 0.95
    assert np.mean([model.score(plain()) >= 0.7 for _ in range(100)]) < 0.02
    assert 0 <= model.score(None) <= 0.7
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    assert len(scores) == 1702 and scores[1700] == scores[1701] == model.score("")
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), labels)).count() == 0
    assert fit_toxicity(docs, labels.limit(0)).score("dolt dunce") < 0.7


def test_features_are_counted_over_all_rows(spark):
    texts = ["a b", "b c", None, "b b", ""]
    found = count_features(spark.createDataFrame([(x,) for x in texts], "text string").repartition(3))
    want = np.bincount([k for text in texts for k in word_features(text)], minlength=len(found))
    assert (found == want).all() and found.max() == 3
