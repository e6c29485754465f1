"""Document operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import os
import random
import time
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import jobs, mixing, packing, passages, quality, simhash, toxicity
from ledgerline.llm.tables import DOCUMENTS


def words(count: int, seed: int) -> list[str]:
    """Made-up words."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(count)]


def documents(spark, texts, extra: bool = False):
    rows = [(i, text, "en", f"s{i % 2}", len(text or "")) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    return docs.withColumns({c: F.lit("clash") for c in ("row", "doc", "topic", "tokens", "fp", "sampled", "spans")}) if extra else docs


ODD = [None, "", "  \n ", "one", "two words", "ünï code \U0001F600", "x" * 50_000, "same text here", "same text here"]


def plain_fingerprint(text: str | None) -> int:
    found = [w.encode() for w in __import__("re").findall(r"[^\x20\x09-\x0D]+", "".join(
        c.lower() if "A" <= c <= "Z" else c for c in text or ""))]
    shingles = [b" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    texts = list(ODD)
    for seed in range(12):
        text = words(300, seed)
        texts.append(" ".join(text))
        for copy in range(seed):
            text[random.Random(copy).randrange(300)] = f"Edit{copy}"
            texts.append(" ".join(text))
    found = simhash.near_duplicates(documents(spark, texts, extra=True)).collect()
    marks = [plain_fingerprint(text) for text in texts]
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{mark:016x}" for i, mark in enumerate(marks)}
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (marks[i] ^ marks[j]).bit_count() <= 4) for i in range(len(texts))]
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
    kept = simhash.keep_first(documents(spark, texts, extra=True))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


@pytest.mark.parametrize("block", [4096, 4])
def test_simhash_links_join_large_buckets(spark, block):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    marks = {centre ^ (1 << a) ^ (1 << b) for a in range(0, 64, 3) for b in range(1, 64, 7)} | {rng.getrandbits(64) for _ in range(200)}
    rows = spark.createDataFrame([(int(np.uint64(m).view(np.int64)),) for m in marks], "fp long")
    edges = [(r.a, r.b) for r in simhash.links(rows, 4, block).collect()]
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 4 for a, b in edges)
    root = {m: m for m, in rows.collect()}

    def find(m):
        while root[m] != m:
            m = root[m]
        return m

    for a, b in edges:
        root[find(a)] = find(b)
    assert len({find(m) for m in root}) == 201


def test_packing_is_an_exact_round_trip(spark):
    texts = [*ODD, *(" ".join(words(random.Random(i).randrange(1, 900), i)) for i in range(60))]
    rows = sorted(packing.pack(documents(spark, texts, extra=True), window=256, open_windows=4).collect(), key=lambda r: (r.doc_id, r.start))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for r in (r for r in rows if r.doc_id == doc_id):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at == 256 or at & (at - 1) == 0


def test_stretches_of_long_texts_change_no_token():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "It's  a\n test \n of 12 long,  texts. " * 40
    assert packing.ByteTokenizer(path, 50).ids(text).tolist() == packing.ByteTokenizer(path).ids(text).tolist()


def test_added_tokens_in_a_text_have_their_own_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for text in ("One  <|endoftext|>  two", "<|endoftext|><|endoftext|>", "a <|endoftext| > b", "It's  long. " * 20 + "<|endoftext|>\n\n end " * 9):
        assert packing.ByteTokenizer(path, 50).ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_repeated_passages_stay_in_one_document(spark):
    shared, near = words(60, 900), words(120, 901)
    edited = list(near)
    edited[60] = "changed"
    texts = [*ODD, *(" ".join(words(80, i) + shared + words(80, i + 500)) for i in range(8)),
             " ".join(words(70, 50) + near + words(70, 51)), " ".join(words(90, 52) + edited + words(20, 53)), " ".join(words(200, 54))]
    docs = documents(spark, texts, extra=True)
    spans = passages.repeated_passages(docs).collect()
    held = [r for r in spans if " ".join(shared[5:55]) in " ".join(texts[r.doc_id].split()[r.first_word:r.end_word])]
    assert len({r.doc_id for r in held}) == 7
    assert {r.doc_id for r in spans} - set(range(len(ODD), len(ODD) + 8)) in ({len(texts) - 3}, {len(texts) - 2})
    cut = {r.doc_id: r.text for r in passages.without_repeats(docs).collect()}
    assert len(cut) == len(texts) and cut[len(texts) - 1] == texts[-1] and [cut[i] for i in range(len(ODD))] == ODD
    assert sum(" ".join(shared) in text for text in cut.values() if text) == 1
    assert all(text.startswith(" ".join(words(80, i))) for i, text in enumerate(cut[len(ODD) + i] for i in range(8)))


def test_near_copies_of_fifty_words_are_found(spark):
    texts = []
    for i in range(400):
        passage = words(50, 2000 + i)
        texts.append(" ".join(words(30, 3000 + i) + passage + words(30, 4000 + i)))
        passage[5 + i % 40] = "changed"
        texts.append(" ".join(words(20, 5000 + i) + passage + words(40, 6000 + i)))
    found = {r.doc_id // 2 for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert len(found) == 400


def test_partial_quotes_hide_no_passage(spark):
    texts = []
    for i in range(60):
        passage = words(55, 7000 + i)
        for j in range(6):
            part = passage if j < 2 else passage[2 * j:2 * j + 45]
            texts.append(" ".join(words(30, 8000 + 10 * i + j) + part + words(30, 9000 + 10 * i + j)))
    spans = passages.repeated_passages(documents(spark, texts)).collect()
    whole = [r.doc_id for r in spans if r.first_word <= 30 and r.end_word >= 85]
    assert {doc // 6 for doc in whole} == set(range(60)) and all(doc % 6 < 2 for doc in whole)


def test_many_partial_quotes_hide_no_passage(spark):
    """Two near copies of a passage among forty texts that each quote another part of it."""
    texts, copies = [], set()
    for i in range(12):
        passage = words(55, 20_000 + i)
        edited = [*passage[:27], "changed", *passage[28:]]
        for j in range(42):
            part = (passage, edited)[j % 2] if j < 2 else passage[j % 14:j % 14 + 41]
            copies |= {len(texts)} if j < 2 else set()
            texts.append(" ".join(words(30, 30_000 + 100 * i + j) + part + words(30, 40_000 + 100 * i + j)))
    found = {r.doc_id for r in passages.repeated_passages(documents(spark, texts)).collect() if r.first_word <= 30 and r.end_word >= 85}
    assert found <= copies and {doc // 42 for doc in found} == set(range(12))


def test_longer_partial_quotes_hide_no_passage(spark):
    """Two near copies of a passage, made up for the test, among texts that quote nearly all of the second one."""
    texts = []
    for i in range(12):
        passage = words(50, 50_000 + i)
        edited = [*passage[:25], "changed", *passage[26:]]
        for j in range(20):
            part = passage if j == 0 else edited if j == 19 else edited[j % 2:48 + j % 2]
            texts.append(" ".join(words(30, 60_000 + 100 * i + j) + part + words(30, 70_000 + 100 * i + j)))
    found = {r.doc_id for r in passages.repeated_passages(documents(spark, texts)).collect() if r.first_word == 30 and r.end_word == 80}
    assert len(found) >= 10 and all(doc % 20 in (0, 19) for doc in found)


def test_meetings_cover_what_any_lower_text_repeats():
    """Of many lower texts, the ones given reach as far around the middle as all of them do."""
    draw = np.random.default_rng(7)
    around = np.tile(draw.integers(1, 1 << 16, passages.SPREAD), (150, 1)).astype("<u2")
    for row in around:
        low, high = draw.integers(0, 40), draw.integers(50, passages.SPREAD)
        row[:low], row[high:] = draw.integers(1, 1 << 16, low), draw.integers(1, 1 << 16, passages.SPREAD - high)
        gap = draw.integers(0, passages.SPREAD - 5)
        if gap + 5 <= passages.REACH or gap > passages.REACH:
            row[gap:gap + 5] = draw.integers(1, 1 << 16, 5)

    def reach(i: int, others: list[int]) -> tuple[int, int] | None:
        found = []
        for j in others:
            shared = np.isin(around[i], around[j])
            found += [(a, b) for a in range(passages.WIDTH) for b in range(a + passages.WIDTH, passages.SPREAD + 1)
                      if shared[a] and shared[b - 1] and 9 * shared[a:b].sum() >= 8 * (b - a)]
        return (min(a for a, _ in found), max(b for _, b in found)) if found else None

    given = list(passages.meetings(np.arange(150), around))
    assert all(j < i for i, j in given)
    for i in range(0, 150, 15):
        assert reach(i, [j for k, j in given if k == i]) == reach(i, list(range(i)))


def test_crowded_texts_are_compared_in_blocks(spark):
    """Blocks of any size find the same passages as one comparison of all texts."""
    passage = words(60, 1)
    texts = documents(spark, [" ".join(words(30, 100 + i) + passage[:40 + i] + words(30, 200 + i)) for i in range(20)])
    texts = texts.select(F.col("doc_id").alias("doc"), "text")
    found = passages.signatures(texts).select("key", "doc", "window")
    whole, parts = ({r.doc for r in passages.nearest(found, texts, block).collect()} for block in (1000, 4))
    assert whole == parts >= set(range(11, 20))


def test_long_texts_are_hashed_in_stretches(monkeypatch):
    text = " ".join(words(5000, 3))
    (_, whole), = passages.stretches(text)
    monkeypatch.setattr(passages, "STRETCH", 4000)
    parts = list(passages.stretches(text))
    assert len(parts) > 5
    assert all((found == whole[at:at + len(found)]).all() for at, found in parts)
    assert parts[-1][0] + len(parts[-1][1]) == len(whole)


def test_text_after_a_stretch_of_few_words_is_hashed(monkeypatch):
    text = " ".join([*words(30, 1), "x" * 9000, *words(20, 2), "y" * 9000, *words(3000, 3)])
    (_, whole), = passages.stretches(text)
    monkeypatch.setattr(passages, "STRETCH", 4000)
    parts = list(passages.stretches(text))
    assert all((found == whole[at:at + len(found)]).all() for at, found in parts)
    assert parts[-1][0] + len(parts[-1][1]) == len(whole)


def test_mixing_reaches_its_targets(spark):
    texts = [" ".join(words(50, i)) for i in range(400)]
    docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") < 300, "large").otherwise("small"))
    goals = spark.createDataFrame([("large", 4000.0), ("small", 4000.0)], "source string, goal double")
    mixed = mixing.mix(docs, {"source": goals}).collect()
    chance = {r.source: r.probability for r in mixed}
    assert chance["large"] == pytest.approx(4000 / (300 * 51)) and chance["small"] == pytest.approx(4000 / (100 * 51))
    kept = sum(r.sampled for r in mixed if r.source == "large")
    assert len(mixed) == 400 and 50 < kept < 110
    odd = documents(spark, ODD, extra=True).withColumn("lang", F.lit(None).cast("string"))
    assert mixing.mix(odd).count() == len(ODD)
    assert mixing.sample(odd, keep=1.0, flatten=1.0).count() == len(ODD)


def test_mixing_rakes_three_marginals_at_once(spark):
    cells = [(f"s{s}", f"l{l}", f"t{t}", 1000 * (1 + s) * (1 + 2 * l) + 700 * t * s) for s in range(3) for l in range(2) for t in range(2)]
    table = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    whole = sum(cell[3] for cell in cells)
    shares = {"source": [0.12, 0.25, 0.33], "lang": [0.2, 0.5], "topic": [0.4, 0.3]}
    targets = {name: spark.createDataFrame([(f"{name[0]}{i}", share * whole) for i, share in enumerate(goals)], f"{name} string, goal double")
               for name, goals in shares.items()}
    found = mixing.gaps(mixing.rake(table, targets)).collect()
    assert len(found) == 7 and all(r.gap < 0.01 for r in found)
    beyond = {"source": spark.createDataFrame([("s0", 2.0 * whole)], "source string, goal double")}
    gap = mixing.gaps(mixing.rake(table, beyond)).first()
    held = sum(cell[3] for cell in cells if cell[0] == "s0")
    assert gap.wanted == held and gap.gap == pytest.approx(1 - held / (2 * whole))


def test_flattened_goals_never_ask_for_more_than_there_is(spark):
    sums = {"a": 10, "b": 200, "c": 5000, None: 90000}
    goals = {r.source: r.goal for r in mixing.flattened(spark.createDataFrame(list(sums.items()), "source string, tokens long"), "source", 0.9, 0.5).collect()}
    assert sum(goals.values()) == pytest.approx(0.9 * sum(sums.values()))
    assert [goals[name] for name in "abc"] == [10, 200, 5000]


def test_mixing_counts_words_and_tells_topics_in_any_layout(spark):
    # Notices and addresses made up for the test.
    texts = ["\none\ntwo\t three \n\nfour\n", "ALL UNDER LICENSE", "a silicensed word", "Copyright me", "write to a.b@example.org",
             "at @ noon", "|a|b|", "a | b", None, " \n "]
    found = {r.doc_id: (r.tokens, r.topic) for r in mixing.mix(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == [
        (5, "general"), (4, "legal"), (4, "general"), (3, "legal"), (4, "contact"), (4, "general"), (2, "tabular"), (4, "general"),
        (1, "general"), (1, "general")]


def test_scores_find_held_out_labels(spark, sf_mid):
    labels = {r.doc_id: r for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}
    for job, column, least in ((jobs.document_toxicity, "toxic", 0.9), (jobs.document_quality, "quality", 0.85)):
        rows = [r for r in job(spark, sf_mid).collect() if r.held_out and r.doc_id in labels]
        assert all(0 <= r.score <= 1 for r in rows)
        assert np.mean([r.predicted == labels[r.doc_id][column] for r in rows]) >= least


def test_the_grammar_reads_clauses():
    # Insults made up for the test.
    scorer = toxicity.Scorer({"blorp": 5.0})
    weight = lambda text: scorer.weight(text)[0]
    assert weight("You blorp.") > weight("A blorp.") > weight("Not a blorp.") > weight("A kind word.") == 0
    assert weight("They said blorp.") < weight("They, blorp.")
    assert weight("I will kill you.") > weight("Kill the lights.")
    assert weight("unblorp") == 0 and weight(None) == 0
    assert weight("blorp " * 3 + "x\nYou blorp") == weight("You blorp")


def test_long_texts_without_most_clause_marks(spark):
    """A text of 20,000 clauses, each with an insult made up for the test, is read once and not once per clause."""
    scorer, started = toxicity.Scorer({"blorp": 5.0}), time.process_time()
    assert scorer.weight("a plain blorp among quite a few other words here.\n" * 20_000)[1] == pytest.approx(np.log(20_001))
    assert time.process_time() - started < 10


def test_empty_tables(spark):
    docs, labels = documents(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert simhash.near_duplicates(docs).count() == passages.repeated_passages(docs).count() == mixing.mix(docs).count() == 0
    assert packing.pack(docs).count() == 0
    some = documents(spark, ODD)
    for part in (toxicity, quality):
        model = part.fit(some, labels, F.lit(True))
        assert part.score(docs, model).count() == 0 and part.score(some, model).count() == len(ODD)
