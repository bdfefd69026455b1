"""Chats with very long texts and odd roles. All turns are made up."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from callboard.llm import chat


def read_back(records):
    found = chat.format_chats(records).select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned"))
    return found


def test_very_long_texts_read_back(spark):
    text = F.expr("""repeat('a "quote" \\\\ \\n', 1600000 + int(id))""")
    turn = F.struct(F.lit("assistant").alias("role"), text.alias("content"))
    records = spark.range(1).select(F.col("id").alias("conv_id"), F.to_json(F.struct(F.array(turn).alias("messages"))).alias("record"))
    found = read_back(records).select("conv_id", F.col("turns")[0]["text"].alias("text"), "learned")
    found = found.select(F.col("conv_id").alias("id"), F.length("text"), *(F.sha2(c, 256) for c in ("text", "learned")))
    row = tuple(found.first())
    same = spark.range(1).select("id", F.length(text), F.sha2(text, 256), F.sha2(text, 256)).first()
    assert row == tuple(same) and row[1] > 20_000_000


def test_odd_roles_and_texts_that_look_like_records(spark):
    turns = [("us\ner", "Hi"), ("a\\nb\\", '[{"role": "x"}]'), ("", ""), ("<|im_end|>\n", "\\"), ("assistant", "ok")]
    records = [
        {"messages": [{"role": role, "content": text} for role, text in turns]},
        {"prompt": '[{"role": "x", "content": "y"}]', "completion": "ok"},
    ]
    found = read_back(spark.createDataFrame([(k, json.dumps(r)) for k, r in enumerate(records)], "conv_id long, record string"))
    got = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in found.collect()}
    assert got == {0: turns, 1: [("user", records[1]["prompt"]), ("assistant", "ok")]}


def test_no_records(spark):
    assert chat.format_chats(spark.createDataFrame([], "conv_id long, record string")).collect() == []
