"""Secrets in texts that are worked through in several pieces. All credentials are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from callboard.llm import secrets


def test_many_matches_and_long_strings(spark):
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    many = " ".join(f"é{'é' * rng.randint(0, 9)} token={rng.choice(['short', 'long-enough'])}{k}" for k in range(1500))
    dull, secret = "zy12" * 2000, "q8ZrT2vLx0NbK5wYc7Jd"
    texts = {"many": many, "hidden": f"x {dull}{secret}{dull} y", "random": "".join(rng.choices(letters, k=5000)), "dull": dull}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    found = secrets.find_secrets(docs).join(docs, "doc_id")
    rows = {r["doc_id"]: r for r in found.select("doc_id", "spans", secrets.redacted(F.col("text"), F.col("spans")).alias("left")).collect()}

    places = [m.span() for m in re.finditer(r"token=([A-Za-z0-9-]+)", many) if len(m[1]) >= 8]
    assert [(s["start"], s["end"]) for s in rows["many"]["spans"]] == places and len(places) > 700
    assert rows["many"]["left"] == re.sub(r"token=([A-Za-z0-9-]{8,})", "[secret]", many)
    assert rows["hidden"]["left"] == "x [secret] y" and rows["random"]["left"] == "[secret]"
    assert secrets.find_secrets(docs.where("false")).collect() == []
