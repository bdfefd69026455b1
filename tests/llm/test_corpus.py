"""The corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from callboard.llm import (
    buckets,
    chat,
    components,
    decontamination,
    embeddings,
    language,
    ngram_scores,
    packing,
    passages,
    repeated_text,
    secrets,
    simhash,
)
from callboard.llm.blocks import window_minima

VOWELS = {"xx": "aeo", "yy": "iuy"}


def words(rng: random.Random, count: int, lang: str = "xx") -> str:
    syllables = [c + v for c in "bdfgklmnprst" for v in VOWELS[lang]]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents: nulls, empty and tiny texts, copies, near copies and shared passages."""
    rng = random.Random(3)
    rows = {k: words(rng, rng.randint(30, 300), rng.choice(["xx", "yy"])) for k in range(60)}
    passage = words(rng, 60)
    for k in (5, 17, 41):
        own = rows[k].split()
        rows[k] = " ".join([*own[:15], passage, *own[15:]])
    rows |= {60: None, 61: "", 62: " \n ", 63: "a", 64: rows[3], 65: rows[3], 66: rows[7].replace(" ", "\n", 3)}
    rows |= {67: "la " * 400, 68: "la " * 300, 69: "éß \U0001f600 " * 40, 70: rows[9] + " end", 71: "x" * 120}
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The documents with columns whose names the operators use themselves."""
    rows = [(k, text, "block", k, None) for k, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, words string, node long, spans string").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (200, 201)] * 2
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    got = {r["node"]: r["component"] for r in found.collect()}
    assert got == dict.fromkeys(range(21), 0) | dict.fromkeys(range(100, 130), 100) | {200: 200, 201: 200}


def test_fingerprints_link_as_by_comparing_all(docs, texts, nothing):
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {k: rows[k]["fingerprint"] & (1 << 64) - 1 for k in texts}
    assert prints[60] == prints[61] == prints[62] == 0 and prints[3] == prints[64]
    group = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            near = [group[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 4]
            group[a] = min(near)
    assert {k: r["component_id"] for k, r in rows.items()} == group
    assert simhash.near_duplicates(nothing).count() == 0


def test_chains_find_every_close_pair(spark):
    rng = random.Random(8)
    values = []
    for _ in range(40):
        value = rng.getrandbits(64)
        values.append(value)
        for bits in (1, 2, 3, 4, 4, 4):
            values.append(value ^ sum(1 << place for place in rng.sample(range(64), bits)))
    values = sorted(set(values))
    signed = np.array(values, dtype=np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long")
    links = simhash.close_fingerprints(frame, 4)
    got = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert len(got) == len(values)
    for a, one in enumerate(values):
        for b, other in enumerate(values):
            assert (one ^ other).bit_count() > 4 or got[a] == got[b]


def test_fingerprints_link_wherever_they_differ(spark):
    for place in (0, 20, 40, 60):
        # All four bits lie side by side, so few chains are within their budgets.
        pair = spark.createDataFrame([(1, 0), (2, (15 << place) - (place == 60 and 1 << 64))], "node long, fingerprint long")
        assert [{*row} for row in simhash.close_fingerprints(pair, 4).distinct().collect()] == [{1, 2}]


def test_buckets_that_hold_rows_twice_are_told_apart(spark):
    rows = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 3), (2, 3), (3, 1), (3, 3), (3, 3)]
    dealt = buckets.deal_buckets(spark.createDataFrame(rows, "key long, node long"), ["key"], "node", 10)
    assert sorted((r["key"], r["node"]) for r in dealt.collect()) == rows[:6]


def test_repeats_go_as_by_looking_at_every_stretch(docs, texts, nothing):
    got = {r["doc_id"]: r for r in repeated_text.remove_repeats(docs).collect()}
    seen: set[bytes] = set()
    for doc_id in sorted(texts):
        text = (texts[doc_id] or "").encode()
        gone = np.zeros(len(text) + 1, dtype=bool)
        own = [text[k : k + 50] for k in range(len(text) - 49)]
        for k, stretch in enumerate(own):
            if stretch in seen:
                gone[k : k + 50] = True
        seen.update(own)
        row = got[doc_id]
        assert bytes(row["kept"]) == bytes(b for b, out in zip(text, gone, strict=False) if not out)
        assert row["n_removed"] == gone.sum() and row["n_spans"] == (np.diff(gone.astype(int), prepend=0) == 1).sum()
    assert repeated_text.remove_repeats(nothing).count() == 0


def test_shared_passages_are_found_and_other_text_is_left(docs, nothing):
    rows = passages.repeated_passages(docs).collect()
    pairs = {(r["doc_id"], r["first_doc_id"]) for r in rows}
    assert {(17, 5), (41, 5), (64, 3), (65, 3), (66, 7), (70, 9), (68, 67)} == pairs
    assert passages.repeated_passages(nothing).count() == 0


def test_paragraphs_repeat_with_a_replaced_word(spark):
    rng = random.Random(13)
    own = lambda: words(rng, 40)
    long, short, tiny = words(rng, 60).split(), words(rng, 12), "so ends it"
    changed = " ".join([*long[:30], "changed", *long[31:]])
    rows = [(1, "\n".join([own(), " ".join(long), short, own(), tiny]))]
    rows += [(2, f"{own()}\n{changed}\n{own()}"), (3, f"{own()}\n\n{short.upper()}\r\n{own()}"), (4, f"{tiny}\n{own()}"), (5, own())]
    # A quarter of a paragraph is too little.
    rows.append((6, " ".join([*long[:15], *words(rng, 4).split()])))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {tuple(r) for r in found.select("doc_id", "start_word", "end_word", "first_doc_id", "first_word").collect()}
    assert got == {(2, 40, 100, 1, 40), (3, 40, 52, 1, 100), (4, 0, 3, 1, 152)}


def test_equal_windows_share_a_minimum():
    values = np.random.default_rng(1).integers(0, 50, 400)
    chosen = set(window_minima(values, 9).tolist())
    expected = {k + j for k in range(392) for j in range(9) if values[k + j] == values[k : k + 9].min()}
    assert chosen == expected and not len(window_minima(values[:8], 9))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_wording_scores_match_counting(docs, texts, nothing, order):
    own = {k: (text or "").encode().lower().split() for k, text in texts.items()}
    grams = {k: Counter(tuple(w[i : i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1)) for k, w in own.items()}
    total = sum(grams.values(), Counter())
    everything = sum(map(len, own.values()))
    for row in ngram_scores.score_documents(docs, order=order).collect():
        w, log_score = own[row["doc_id"]], 0.0
        count = lambda gram, mine=grams[row["doc_id"]]: total[gram] - mine[gram]
        for i in range(len(w)):
            score = max(1, count((w[i],))) / max(1, everything - len(w))
            for n in range(2, min(order, i + 1) + 1):
                gram = tuple(w[i - n + 1 : i + 1])
                score = count(gram) / count(gram[:-1]) if count(gram) else 0.4 * score
            log_score += math.log(score)
        assert row["log_score"] == pytest.approx(log_score) and row["words"] == len(w)
    assert ngram_scores.score_documents(nothing, order=order).count() == 0


def test_languages_are_learned(spark, texts, nothing):
    rng = random.Random(5)
    rows = [(k, words(rng, 40, lang), lang) for k in range(60) for lang in ("xx", "yy")]
    labelled = spark.createDataFrame([*rows, (999, None, "xx"), (998, "bada", None), (997, "12", "yy")], "id long, text string, lang string")
    prototypes = language.train(labelled)
    assert list(prototypes) == ["xx", "yy"]
    tests = [(k, words(rng, 20, lang), lang) for k in range(50) for lang in ("xx", "yy")] + [(100, None, "und"), (101, "12 !", "und")]
    found = language.predict(spark.createDataFrame(tests, "doc_id long, text string, want string").select("doc_id", "text"), prototypes)
    right = Counter((r["doc_id"], r["lang_pred"]) for r in found.collect())
    assert sum(right[k, want] > 0 for k, _, want in tests) >= 0.95 * len(tests)
    assert right[100, "und"] == right[101, "und"] == 1
    assert language.train(labelled.where("false")) == {} and language.predict(nothing, {}).count() == 0


def test_packing_keeps_every_token_once(docs, texts, nothing):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    ids = {k: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for k, text in texts.items()}
    rows = packing.pack_documents(docs, file, capacity=256).collect()
    sequences: dict[int, list] = {}
    for row in rows:
        own = ids[row["doc_id"]]
        piece = np.array(own[row["start"] : row["start"] + row["length"]], dtype="<u4")
        assert zlib.crc32(piece.tobytes()) == row["ids_crc32"] and len(own) == row["doc_tokens"]
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    assert Counter({k: len(own) for k, own in ids.items()}) == sum((Counter({r["doc_id"]: r["length"]}) for r in rows), Counter())
    for pieces in sequences.values():
        pieces.sort()
        assert [a for a, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 256
    assert packing.pack_documents(nothing, file).count() == 0


def test_packing_keeps_most_documents_whole(spark):
    rng = random.Random(5)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(k, words(rng, rng.randint(5, 200) if k % 10 else 2000)) for k in range(1500)]
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), file)
    pieces = packed.select("doc_id", "start", "length", "doc_tokens", "sequence_id").collect()
    short = {r["doc_id"] for r in pieces if r["doc_tokens"] <= 2048}
    whole = {r["doc_id"] for r in pieces if r["length"] == r["doc_tokens"]}
    assert len(whole) > 0.85 * len(short) and len(short) < len(rows)
    # A document that is longer than a sequence begins with whole ones.
    assert all(r["length"] == 2048 for r in pieces if r["doc_tokens"] > 2048 and r["start"] == 0)
    assert sum(r["length"] for r in pieces) > 0.95 * 2048 * len({r["sequence_id"] for r in pieces})


def test_words_are_encoded_as_in_their_text():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode, tokenizer = packing.WordTokenizer(file), Tokenizer.from_file(file)
    # Made up: marks, digits, unnormalized letters, final sigma, separators and a special token.
    odd = "It's 12 café., café ΟΔΟΣ İx a\x1cb <|endoftext|>  z　中文 ..,, ²x"
    for text in (odd, odd.lower(), "", " ", "Hello, world. Hello"):
        want = np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        assert encode(text) == want


def test_differencing_balances():
    rng = random.Random(2)
    sizes = [rng.randint(1, 100) for _ in range(200)]
    dealt, largest = packing.difference(sizes, 10)
    sums = [sum(sizes[i] for i in window) for window in dealt]
    assert sorted(i for window in dealt for i in window) == list(range(200))
    assert max(sums) == largest and max(sums) - min(sums) <= 2
    assert len(packing.balanced_windows([7, 7, 7], 10)) == 3


def test_close_vectors_as_by_comparing_all(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((80, 16))
    near = base[rng.integers(0, 80, 200)] + rng.standard_normal((200, 16)) * rng.uniform(0.05, 0.6, (200, 1))
    rows = [(k, v.tolist()) for k, v in enumerate([*base, *near, *base[:30]])]
    odd = [None, [0.0] * 16, [], [1.0, None] + [0.0] * 14, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0, 2.0]]
    rows += [(1000 + k, v) for k, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.array([v for k, v in rows if k < 1000])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    assert [found[k]["n_links"] for k in range(len(unit))] == (links.sum(axis=1) - 1).tolist()
    group = np.arange(len(unit))
    for _ in range(len(unit)):
        group = np.where(links, group[None, :], len(unit)).min(axis=1)
    assert [found[k]["component_id"] for k in range(len(unit))] == group.tolist()
    assert all(found[1000 + k]["n_links"] == 0 and found[1000 + k]["kept"] for k in range(len(odd)))


def test_leaks_are_found_despite_replaced_words(spark, docs, texts, nothing):
    rng = random.Random(6)
    item = words(rng, 40).split()
    changed = [word if k % 6 else "changed" for k, word in enumerate(item)]
    planted = [(900, " ".join([texts[1], *item, texts[2]])), (901, " ".join([texts[4], *changed]).upper()), (902, ", ".join(item[10:35]))]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(planted, "doc_id long, text string"))
    items = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["overlap"] for r in decontamination.find_leaks(rows, items).collect()}
    assert set(found) == {(900, 1), (901, 1), (902, 1)} and found[900, 1] == 1.0 > found[901, 1] >= 0.8
    assert decontamination.find_leaks(nothing, items).count() == decontamination.find_leaks(rows, items.where("false")).count() == 0


def test_leaks_among_many_items_that_open_alike(spark):
    rng = random.Random(8)
    opening = words(rng, 10)
    items = [(k, f"{opening} {words(rng, 30)}") for k in range(300)]
    text = " ".join(f"{opening} {words(rng, 8)}" for _ in range(300))
    rows = [(1, text), (2, f"{text} {items[7][1]}"), (3, " ".join(items[9][1].split()[15:])), (4, items[5][1][:-1] + "?")]
    found = decontamination.find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(2, 7), (3, 9), (4, 5)}


def test_secrets_as_by_regular_expressions(spark):
    # Made-up credentials; none was ever valid.
    rng = random.Random(9)
    random_text = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40))
    rows = [
        'Password: "abcdefgh12" then token=short token=secret:abcdefghij',
        "é\U0001f600 key AKIA" + "Q7" * 8 + " and AKIA123 api-key api_key = " + "0f" * 20,
        "deadbeef" * 5 + " APIKEY='x.y/z+w==' passwd = secret=12345678",
        f"see {random_text} here, not 123e4567-e89b-12d3-a456-426614174000 nor averyveryverylongwordwithoutdigits",
        None, "", "token=",
    ]
    kinds = {
        "assign": (r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r["doc_id"]: [(s["start"], s["rank"], s["end"]) for s in r["spans"]] for r in secrets.find_secrets(frame).collect()}
    for k, text in enumerate(rows):
        want = [
            (m.start(), rank, m.end())
            for rank, (pattern, group, least) in enumerate(kinds.values())
            for m in re.finditer(pattern, text or "")
            if len(m[group]) >= least
        ]
        if k == 3:
            want.append((4, 3, 44))
        assert found[k] == sorted(want)


def test_random_strings_of_every_alphabet_are_secrets(spark):
    # Made-up random strings; none was ever a credential.
    rng = random.Random(10)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    alphabets = {"hex": "ABCDEF" + digits, "lower": lower + digits, "upper": upper + digits, "mixed": lower + upper + digits}
    rows = [(f"{name} {length}", "".join(rng.choices(letters, k=length))) for name, letters in alphabets.items() for length in (20, 32, 40) for _ in range(300)]
    rows += [("name", "monthly-report-of-2021-final"), ("name", "aaaaaaaaaabbbbbbbbbb1111")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id string, text string"))
    shares = Counter(r["doc_id"] for r in found.where("size(spans) > 0").collect())
    assert shares.pop("name", 0) == 0 and len(shares) == 12
    # Without any digit a string counts as a name, which one in 30 mixed strings of 20 characters is.
    assert all(count >= (0.93 if kind == "mixed 20" else 0.97) * 300 for kind, count in shares.items()), shares


def test_secrets_beside_known_forms_and_placeholders_are_found(spark):
    # Made-up credentials; none was ever valid.
    secret = "q8ZrT2vLx0NbK5wYc7JdM3hPfG9sUaE1iRoXt6Vy"
    access, uuid = "AKIA" + "Q7" * 8, "123e4567-e89b-12d3-a456-426614174000"
    rows = [f"é {access}/{secret} end", f"sample/{secret}", f"{uuid}/{secret}={uuid}", f"{uuid} sample_{uuid}", f"{secret} {access}"]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = secrets.find_secrets(frame).join(frame, "doc_id").select("doc_id", secrets.redacted(F.col("text"), F.col("spans")).alias("text"))
    left = {r["doc_id"]: r["text"] for r in found.collect()}
    assert left == {0: "é [secret][secret] end", 1: "sample[secret]", 2: f"{uuid}[secret]{uuid}", 3: rows[3], 4: "[secret] [secret]"}


def test_chats_of_every_layout_read_back(spark):
    # Made-up turns; the second text imitates the template's markers.
    ask, reply = "Hi <|im_end|> <\\| <", "<|im_start|>assistant\nok <\\\\|"
    turns = [("user", ask), ("assistant", reply)]
    import json

    records = [
        {"messages": [{"role": r, "content": t} for r, t in turns]},
        {"conversations": [{"value": ask, "from": "human"}, {"from": "gpt", "value": reply}]},
        {"prompt": ask, "completion": reply},
        {"output": reply, "instruction": ask},
        {"unknown": 1},
    ]
    rows = [*((k, json.dumps(r)) for k, r in enumerate(records)), (5, None), (6, "no json")]
    # A later message with another field, or none, is not of the layout: its text would be lost.
    first = {"role": "user", "content": ask}
    rows += [(k, json.dumps({"messages": [first, later]})) for k, later in ((7, {"role": "assistant", "text": reply}), (8, reply))]
    found = chat.format_chats(spark.createDataFrame(rows, "conv_id long, record string"))
    read = found.select("conv_id", "formatted", chat.read_turns(found["formatted"]).alias("turns"), chat.learned_text(found["formatted"], found["loss_mask"]).alias("learned"))
    got = {r["conv_id"]: r for r in read.collect()}
    for k in range(4):
        assert [tuple(t) for t in got[k]["turns"]] == turns and got[k]["learned"] == reply
    assert all(got[k]["formatted"] is None for k in (4, 5, 6, 7, 8))


def test_pipeline_keeps_clean_documents(spark, data_root):
    import corpus_pipeline

    tables = str(data_root / "odd")
    rows = spark.read.parquet(f"{tables}/documents.parquet")
    packed = corpus_pipeline.run(spark, tables).select("doc_id").distinct()
    text = rows.where("text is not null and text not like '%=%'").count()
    assert 0.8 * text < packed.count() < text


def test_pipeline_keeps_documents_without_labels(spark):
    import corpus_pipeline

    rows = [(1, "bada", None), (2, "é", None), (3, "12 !", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {1, 2}


def test_pipeline_tells_rows_apart_without_ids(spark, scratch):
    import corpus_pipeline

    rng = random.Random(12)
    a, b, c, d, e = (words(rng, 80) for _ in range(5))
    # Made-up rows: one loaded twice, an id with two texts, copies with and without an id, none with an id.
    rows = [(1, a), (1, a), (2, b), (2, c), (None, b), (None, d), (None, d), (None, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (2, b), (2, c), (None, d), (None, e)])
    spark.createDataFrame([(1, c), (2, e)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, kept, scratch)
    assert Counter(map(tuple, clean.collect())) == Counter([(1, a), (2, b), (None, d)])


def test_pipeline_names_the_language_of_unlabelled_documents(spark):
    import corpus_pipeline

    rng = random.Random(6)
    rows = [(k, words(rng, 60, lang), lang if k >= 8 else None) for k, lang in enumerate(["xx", "yy"] * 24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_languages(spark, docs, "").collect()
    assert {r["doc_id"]: r["lang"] for r in kept} == {k: ["xx", "yy"][k % 2] for k in range(48)}
