"""Very long texts and conversations, made up for the tests: time must not grow with the square of their length."""

from pyspark.sql import functions as F

from gridcast.llm.chat_format import format_conversations, unescape
from gridcast.llm.credentials import link_credentials, spans_of
from gridcast.llm.personal_data import KINDS, personal_spans
from gridcast.llm.text import running


def test_running_sums_and_extremes(spark):
    rows = [([],), ([5],), ([3, 1, 2, 9, 4, 4, 0],), (None,), (list(range(1000)),)]
    found = spark.createDataFrame(rows, "v array<int>").select("v", running(F.col("v"), lambda a, b: a + b).alias("total"), running(F.col("v"), F.least).alias("least")).collect()
    for row in found:
        if row["v"] is None:
            assert row["total"] is None
        else:
            assert row["total"] == [sum(row["v"][: k + 1]) for k in range(len(row["v"]))]
            assert row["least"] == [min(row["v"][: k + 1]) for k in range(len(row["v"]))]


def test_text_of_many_keys():
    # 10 MB of random-looking keys that no pattern covers.
    text = " ".join(f"QwErTyQwErTyQwEr{k:014d}" for k in range(330_000))
    assert len(text) > 10_000_000
    found = spans_of(text)
    assert [s for s in found if s[0] == "key"][:2] == [("key", 0, 30), ("key", 31, 61)]


def test_web_address_near_a_commit_is_no_credential(spark):
    commit = "see https://forge.example/tree at 0123456789abcdef0123456789abcdef"
    login = "https://api.example/v1 password=correcthorse"
    docs = spark.createDataFrame([(1, commit), (2, login), (3, None)], "doc_id long, text string")
    found = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in link_credentials(docs).collect()}
    assert found == {1: ["hex"], 2: ["endpoint", "assign"], 3: []}
    assert link_credentials(docs.limit(0)).count() == 0


def test_text_of_many_addresses(spark):
    count = 20_000
    text = " ".join(f"name{k:06d}@mail.example" for k in range(count))
    docs = spark.createDataFrame([(1, text), (2, ""), (3, None)], "doc_id long, text string")
    found = personal_spans(docs).select("doc_id", F.size("spans").alias("n"), F.array_max("spans.start").alias("last"))
    assert {tuple(r) for r in found.collect()} == {(1, count, (count - 1) * 24), (2, 0, None), (3, 0, None)}


def test_weak_spans_inside_sure_ones_are_left_out(spark):
    # The card number also looks like a national number in parts; the second one stands alone.
    text = "card 4111 1111 1111 1111, social security 123-45-6789, phone +44 020 7946 0958"
    spans = personal_spans(spark.createDataFrame([(1, text)] * 2, "doc_id long, text string")).first()["spans"]
    sure = [s for s in spans if KINDS[s["rank"]] in ("card", "phone")]
    assert len(sure) == 2
    assert all(s in sure or all(s["end"] <= o["start"] or o["end"] <= s["start"] for o in sure) for s in spans)


def test_conversation_of_many_turns(spark):
    turns = spark.range(100_000).select(F.lit(1).alias("conv_id"), F.col("id").cast("int").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat(F.lit("</s> turn "), "id").alias("text"))
    row = format_conversations(turns).select(F.size("loss").alias("answers"), F.element_at("loss", 1).alias("first"), F.element_at("loss", -1).alias("last"), F.length("formatted").alias("length")).first()
    first = "<s>[INST]<\\/s> turn 0</s>[/INST]"
    assert (row["answers"], tuple(row["first"])) == (50_000, (len(first), len("<\\/s> turn 1")))
    assert sum(row["last"]) + len("</s>") == row["length"]


def test_loss_mask_covers_each_answer_once(spark):
    rows = [(1, 0, "user", "[INST] hi"), (1, 1, "assistant", "a</s>"), (1, 2, "assistant", "é"), (1, 3, "tool", None), (1, 4, "assistant", ""), (2, None, None, None)]
    shown = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    cut = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    assert {r[0]: r[1] for r in shown.select("conv_id", cut).collect()} == {1: ["a</s>", "é", ""], 2: []}
