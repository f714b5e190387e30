"""Each operator against a brute-force version or an exact round trip, over small rows made up for the tests."""

import hashlib
import json
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakedesk.llm import attribution, chat, language, lines, mixing, packing, quality, simhash, toxicity
from lakedesk.llm.components import connected_components
from lakedesk.llm.tokens import encoder, read_vocabulary

WORDS = "the river runs under stone bridges while small boats carry grain toward distant market towns every quiet autumn morning".split()
ODD = [None, "", " \n\t", "one", "…\U0001F600\x00 é", "<|endoftext|> a   b  ", "word " * 3000]


def texts(n, seed=1, words=80):
    rng = random.Random(seed)
    return ["\n".join(" ".join(rng.choice(WORDS) + rng.choice(WORDS)[:2] for _ in range(words // 4)) + "." for _ in range(4)) for _ in range(n)]


def table(spark, values):
    """Documents with columns whose names clash with those that operators add."""
    rows = [(i, text, "en", "s", "x", 1, 2) for i, text in enumerate(values)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, slot string, removed_lines int, spans int")


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def test_encoder_equals_the_tokenizer_library(vocabulary):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(2)
    own = encoder(vocabulary)
    for text in [t or "" for t in ODD] + ["".join(rng.choice("ab 'st\n\t\x1c\x85\xa0é²½Ⅷ一_#12😀") for _ in range(25)) for _ in range(3000)]:
        expected = tokenizer.encode(text, add_special_tokens=False)
        assert np.frombuffer(own.ids(text), "<u4").tolist() == expected.ids, repr(text)
        assert own.spans(text).tolist() == [list(span) for span in expected.offsets], repr(text)


def test_packing_keeps_every_token_once(spark, vocabulary):
    values = ODD + texts(60) + texts(3, words=9000)
    rows = packing.pack(table(spark, values), vocabulary).collect()
    by_doc, by_sequence = {}, {}
    for row in rows:
        by_doc.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append(row)
    for i, text in enumerate(values):
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        assert b"".join(r.token_ids for r in pieces) == encoder(vocabulary).ids(text or "") + packing.END_ID.to_bytes(4, "little")
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        total = sum(r.length for r in pieces)
        assert [r.offset for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert total == packing.WINDOW or total < packing.WINDOW and total & (total - 1) == 0


def test_closest_fill_is_the_best_subset():
    rng = random.Random(4)
    for _ in range(200):
        items = [rng.randint(1, 12) for _ in range(rng.randint(0, 8))]
        capacity = rng.randint(0, 40)
        sums = {0}
        for item in items:
            sums |= {s + item for s in sums}
        chosen = packing.closest_fill(Counter(items), capacity)
        assert not chosen - Counter(items) and sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= capacity)


@pytest.mark.parametrize("rule", attribution.RULES)
def test_field_tokens_add_up_to_the_whole(spark, vocabulary, rule):
    docs = table(spark, ODD + texts(5))
    rows = attribution.attribute_tokens(docs, {"head": F.lit("id: x"), "text": F.col("text")}, vocabulary, rule).collect()
    sums = Counter()
    for row in rows:
        sums[row.doc_id] += row.n_tokens
    assert all(sums[r.doc_id] == len(encoder(vocabulary).ids("id: x" + (r.text or ""))) // 4 for r in docs.collect())


def test_border_tokens_follow_the_rule():
    spans, borders = np.array([[0, 2], [2, 7], [7, 8]]), np.array([0, 3, 3, 8])
    assert [attribution.owners(spans, borders, rule).tolist() for rule in attribution.RULES] == [[0, 0, 2], [0, 2, 2], [0, 2, 2]]


def test_near_duplicates_equal_all_pairs(spark):
    base = texts(12, words=400)
    values = ODD + base + [re.sub(r"\S+", "changed", text, count=k) for k, text in enumerate(base)] + base[:3]
    rows = simhash.near_duplicates(table(spark, values)).collect()
    prints = {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in rows}
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in prints:
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= simhash.MAX_DISTANCE:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    assert {r.doc_id: r.component_id for r in rows} == {i: root(i) for i in prints}
    assert prints[0] == prints[1] == prints[2] == 0


def test_trie_links_join_what_near_pairs_join():
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(5)}
    for value in list(values):
        for _ in range(40):
            values.add(value ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 9))}))
    values = np.array(sorted(values), np.uint64)
    label = np.arange(len(values))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    for _ in values:
        label = np.where(near, label[None, :], len(values)).min(1)
    a, b = simhash.group_links(values, np.array([0, len(values)]), 4)
    place = {v: i for i, v in enumerate(values.tolist())}
    assert len(a) == len(values) - len(set(label.tolist()))
    assert all(label[place[x]] == label[place[y]] for x, y in zip(a.tolist(), b.tolist()))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (None, 5), (7, 7)], "a long, b long")
    found = {r.node: r.label for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_repeated_lines_keep_their_first_place(spark):
    shared = "\n".join(f"shared line {i} of a passage that many texts have" for i in range(12))
    own = texts(4)
    values = ODD + [own[0] + "\n" + shared, own[1] + "\nextra\n" + shared, own[2], own[3], own[3]]
    rows = {r.doc_id: r for r in lines.remove_repeated_lines(table(spark, values)).collect()}
    n = len(ODD)
    assert rows[n].text == values[n] and rows[n + 2].text == own[2] and rows[n + 3].text == own[3]
    assert rows[n + 1].removed_lines >= 6 and own[1] in rows[n + 1].text
    assert rows[n + 4].text == "" and rows[n + 4].removed_lines == 4
    assert [rows[i].text for i in range(n)] == ODD and len(rows) == len(values)


def test_short_repeated_passages_go_whole(spark):
    own = [text.split("\n") for text in texts(60, seed=9)]
    passages = {n: [f"line {i} of a passage of {n}" for i in range(n)] for n in range(2, 7)}
    passages[3][1] = ""
    values, expected = [], []
    for k, (a, b) in enumerate(zip(own[::2], own[1::2])):
        passage = passages[2 + k % 5]
        values.append("\n".join([*a, *passage, *b]))
        expected.append((values[-1], 0) if k < 5 else ("\n".join(a + b), len(passage)))
    rows = {r.doc_id: (r.text, r.removed_lines) for r in lines.remove_repeated_lines(table(spark, values)).collect()}
    assert [rows[i] for i in range(len(values))] == expected


def test_a_rest_that_nothing_fills_up_does_not_hold_back_the_others():
    packer = packing._Packer(2048, 0)
    sizes = [2047, *(600 + i % 3 * 100 for i in range(15_000))]
    rows = []
    for i, size in enumerate(sizes):
        rows += packer.add(i, np.full(size, i, "<u4").tobytes())
        if packer.waiting >= packing.POOL:
            rows += packer.drain(packing.POOL // 2)
        assert packer.waiting < packing.POOL
    rows += packer.drain(0)
    held = Counter()
    for doc_id, start, length, n, sequence, offset, ids in rows:
        held[doc_id] += length
        assert set(np.frombuffer(ids, "<u4")) == {doc_id} and n == sizes[doc_id]
    assert [held[i] for i in range(len(sizes))] == sizes
    filled = Counter()
    for row in rows:
        filled[row[4]] += row[2]
    assert sum(size != 2048 for size in filled.values()) <= 11


def without_shared_pairs(values):
    """The texts without lines that lie in a pair of lines found in an earlier text, by comparing all pairs."""
    def pairs(text):
        filled = [(i, line) for i, line in enumerate((text or "").split("\n")) if line.strip()]
        return [((a, b), range(i, j + 1)) for (i, a), (j, b) in zip(filled, filled[1:]) if len(a + b) >= lines.LEAST_CHARS]

    holders = {}
    for n, text in enumerate(values):
        for pair, _ in pairs(text):
            holders.setdefault(pair, []).append(n)
    out = []
    for n, text in enumerate(values):
        gone = {i for pair, where in pairs(text) if holders[pair][0] != n for i in where}
        gone -= {i for pair, where in pairs(text) if holders[pair][0] == n != holders[pair][-1] for i in where}
        out.append("\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone) if gone else text)
    return out


def test_repeated_lines_equal_those_of_comparing_all_texts(spark):
    rng = random.Random(5)
    pool = [f"{WORDS[i % 10]} made-up line {i}" for i in range(60)] + ["}", "", "la"]
    values = ODD + ["\n".join(rng.choice(pool) for _ in range(rng.randrange(25))) for _ in range(150)]
    rows = {r.doc_id: r.text for r in lines.remove_repeated_lines(table(spark, values)).collect()}
    assert [rows[i] for i in range(len(values))] == without_shared_pairs(values)


def test_a_text_keeps_what_only_it_repeats(spark):
    values = ["a\n}\n}\n}\nb", "la\nla\nla\nla", "\n".join(["the same long line of a song"] * 5), "}\n}\nits own line"]
    assert {r.text for r in lines.remove_repeated_lines(table(spark, values)).collect()} == set(values)


def test_lines_of_documents_with_one_id_are_told_apart(spark):
    a, b, c = texts(3, seed=11)
    docs = spark.createDataFrame([(1, a), (5, a + "\nits own"), (5, b), (None, c), (None, c + "\nits own")], "doc_id long, text string")
    found = Counter((r.doc_id, r.text) for r in lines.remove_repeated_lines(docs).collect())
    assert found[1, a] == found[5, "its own"] == found[5, b] == 1 and len(found) == 5
    assert sum(len(text.split("\n")) for i, text in found if i is None) in (5, 6)


def test_measures_and_verdicts(spark):
    values = ODD + texts(30) + ["same words again " * 60, "a$$ b## c%% " * 40]
    rows = {r.doc_id: r for r in quality.judge(table(spark, values)).collect()}
    for i, text in enumerate(values):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {k for j, w in enumerate(windows) if often[w] > 1 for k in (j, j + 1, j + 2)}
        filled = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(filled) - len(set(filled)), len(repeated))
    assert all(rows[i].kept for i in range(len(ODD), len(ODD) + 30)) and not any(rows[i].kept for i in (0, 1, len(values) - 2, len(values) - 1))


def test_mix_stays_within_one_block_of_its_weights(spark):
    shares = mixing.cycle_shares({"a": 0.5, "b": 0.33, "c": 0.16, "d": 0.01}, 100)
    done = Counter()
    for slot, row in enumerate(mixing.schedule(spark, shares).orderBy("slot").collect()):
        assert row.slot == slot and row.turn == done[row.source]
        done[row.source] += 1
        assert all(abs(done[name] - (slot + 1) * share / 100) < 1 for name, share in shares.items())
    docs = table(spark, ODD + texts(50)).withColumn("source", F.when(F.col("doc_id") % 3 > 0, F.concat(F.lit("s"), F.col("doc_id") % 3)))
    rows = mixing.slots_of(docs, {"s1": 0.7, "s2": 0.3}, block_chars=300).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(ODD) + 50))
    assert all((r.slot is None) if r.source == "" else r.release <= r.slot < r.deadline for r in rows)
    for source in ("", "s1", "s2"):
        own = sorted((r for r in rows if r.source == source), key=lambda r: r.start)
        assert [r.start for r in own] == np.cumsum([0] + [r.size for r in own])[:-1].tolist()


def test_equal_shares_stay_exact_over_many_blocks(spark):
    docs = spark.range(21 * 400).select(F.col("id").alias("doc_id"), F.lit("x" * 10).alias("text"), F.concat(F.lit("s"), F.col("id") % 21).alias("source"))
    done = Counter()
    for n, row in enumerate(mixing.slots_of(docs, block_chars=10).orderBy("slot").collect()):
        done[row.source] += 1
        assert row.slot == n and abs(done[row.source] - (n + 1) / 21) < 1


def test_thousands_of_sources_and_weights_without_a_short_cycle(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.col("id").cast("string").alias("source"))
    assert sorted(r.slot for r in mixing.slots_of(docs).collect()) == list(range(3000))
    weights = {"0": 0.123456789, "1": 1 / 3, "2": 0.543209877}
    docs = docs.withColumn("source", (F.col("doc_id") % 3).cast("string"))
    rows = mixing.slots_of(docs, weights, block_chars=1).collect()
    total = sum(weights.values())
    assert len({r.slot for r in rows}) == 3000
    assert all(int(r.block * total / weights[r.source] - 1e-6) <= r.slot < (r.block + 1) * total / weights[r.source] + 1 for r in rows)


def test_copies_do_not_fill_a_language_sample(spark):
    own = [f"text number {i} of its own" for i in range(20)]
    rows = [("en", text) for text in own + ["a copy that comes again"] * 3000]
    sample = language.language_samples(spark.createDataFrame(rows, "lang string, text string"))["en"].decode()
    assert sorted(sample.split("\n")) == sorted([*own, "a copy that comes again"])


def test_language_of_unseen_texts(spark):
    # Made-up sentences in two languages.
    words = {"en": WORDS, "de": "der alte Fluss zieht unter steinernen Brücken durch stille Dörfer und trägt schwere Kähne langsam zum fernen Markt".split()}
    rng = random.Random(5)
    rows = [(lang, " ".join(rng.choice(own) for _ in range(60))) for lang, own in words.items() for _ in range(40)]
    samples = language.language_samples(spark.createDataFrame(rows[:30] + rows[40:70] + [(None, "x"), ("en", None)], "lang string, text string"))
    docs = table(spark, [text for _, text in rows] + ODD)
    found = {r.doc_id: r for r in language.identify(docs, samples).collect()}
    assert all(found[i].lang_pred == lang and found[i].accepted for i, (lang, _) in enumerate(rows))
    assert [found[len(rows) + i].lang_pred for i in range(3)] == ["und"] * 3
    assert {r.lang_pred for r in language.identify(docs, {}).collect()} == {"und"}


def test_toxic_words_are_found_in_disguise(spark):
    # Invented texts: "blorgface" stands for an insult.
    plain = texts(120, seed=7)
    docs = table(spark, [text + (" blorgface." if i % 4 == 0 else "") for i, text in enumerate(plain)] + ["bl0rgf4ce", "b l o r g f a c e", "a blooorgface!", *ODD])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.train_and_score(docs, labels).collect()}
    assert all((rows[i].score >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(120))
    assert all(rows[i].score >= toxicity.THRESHOLD for i in (120, 121, 122)) and rows[120].evidence == ["blorgface"]
    assert all(rows[i].score == 0 for i in range(123, 123 + len(ODD)))


def test_spaced_and_stretched_words_are_read_next_to_others(spark):
    # Invented texts: "blorgface" and "iblot" stand for insults.
    docs = table(spark, ["a " + text + " blorgface. a iblot" for text in texts(40, seed=8)])
    reader = toxicity.Reader(toxicity.letter_costs(toxicity.trigram_counts(docs)))
    for text in ("b l o r g f a c e.", "you (b l o r g f a c e)!", "a b l o r g f a c e", "bl" + "o" * 90 + "rgface", "so b l o r g f a c e, yes", "i b l o t.", "a i b l o t"):
        assert {"blorgface", "iblot"} & {word for chunk in reader.chunks(text) for word in reader.plain(chunk)}, text


def test_chat_layouts_and_escapes(spark):
    # Made-up chat turns that imitate the marks of chat formats.
    tricky = "\\<turn x>\n</turn>\n\\\\### a"
    records = [{"messages": [{"role": "user", "content": tricky}, {"role": "assistant", "content": tricky}]}, {"instruction": "do", "input": "", "output": "done"},
               {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": None}], "id": 4}, {"role": "a>\nb\\", "text": None}, {"unknown": 1}]
    rows = [(i, 0, json.dumps(record)) for i, record in enumerate(records)] + [(9, 0, "no json"), (10, 0, None)]
    turns = chat.canonical_turns(spark.createDataFrame(rows, "conv_id long, position long, record string"))
    expected = {0: [("user", tricky), ("assistant", tricky)], 1: [("user", "do"), ("assistant", "done")], 2: [("user", "hi"), ("assistant", "")], 3: [("a>\nb\\", "")]}
    formatted = chat.format_turns(turns)
    pieces = {}
    for row in formatted.orderBy("conv_id", "item").collect():
        pieces[row.conv_id] = pieces.get(row.conv_id, "") + row.formatted
    assert {i: chat.read_turns(text) for i, text in pieces.items()} == expected
    assert {r.conv_id for r in turns.where("role is null").collect()} == {4, 9, 10}
    for row in chat.conversation_digests(formatted).collect():
        loss = "".join(text for role, text in expected[row.conv_id] if role == "assistant")
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(expected[row.conv_id]), len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_empty_tables(spark, vocabulary):
    empty = table(spark, [])
    assert packing.pack(empty, vocabulary).count() == simhash.near_duplicates(empty).count() == quality.judge(empty).count() == 0
    assert lines.remove_repeated_lines(empty).count() == mixing.slots_of(empty).count() == 0
    assert toxicity.train_and_score(empty, spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
    assert language.identify(empty, language.language_samples(empty)).count() == 0
    assert attribution.attribute_tokens(empty, {"text": F.col("text")}, vocabulary).count() == 0
