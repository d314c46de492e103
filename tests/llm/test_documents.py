"""Classifiers, token counts, decontamination, sharding, packing and the pipeline."""

import itertools
import math
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

import corpus_pipeline
from flightlab.llm import decontamination, language, packing, quality, sharding, token_counts, toxicity
from flightlab.llm import text as tx
from made_up import words

VOCABULARY = Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def tables(spark, medium_dir):
    return {name: spark.read.parquet(f"{medium_dir}/{name}.parquet") for name in ("documents", "labels", "benchmark")}


def accuracy(predictions, truth, column):
    rows = predictions.where("held_out").join(truth, "doc_id").where(F.col(column).isNotNull())
    return rows.agg(F.avg((F.col(column) == F.col("lang_pred" if column == "lang" else "predicted")).cast("double"))).first()[0]


def test_held_out_accuracy(tables):
    documents, labels = tables["documents"], tables["labels"]
    assert accuracy(language.language_predictions(documents), documents.select("doc_id", "lang"), "lang") > 0.97
    assert accuracy(toxicity.toxicity_predictions(documents, labels), labels, "toxic") > 0.95
    assert accuracy(quality.quality_predictions(documents, labels), labels, "quality") > 0.95


def test_toxic_texts_are_found_in_every_language_that_repeats_its_signs(tables):
    """Held-out German and Spanish texts, whose toxic words share everyday stems."""
    documents, labels = tables["documents"], tables["labels"]
    scored = toxicity.toxicity_predictions(documents, labels, held_out_fold=3).where("held_out")
    rows = scored.join(labels, "doc_id").join(documents.select("doc_id", "lang"), "doc_id").where("lang in ('de', 'es') and toxic is not null")
    counts = {(r["lang"], r["toxic"]): (r["found"], r["count"]) for r in rows.groupBy("lang", "toxic").agg(F.sum("predicted").alias("found"), F.count("*").alias("count")).collect()}
    assert all(counts[lang, 1][0] == counts[lang, 1][1] > 0 and counts[lang, 0][0] == 0 for lang in ("de", "es"))


def test_copied_lines_do_not_make_a_stem_recur():
    line, first = b"on abcdef one two three four. ", 1 + len(toxicity.LEADING)
    assert not toxicity.token_features(line * 3, 1 << 20)[:, first:].any()
    assert toxicity.token_features(line + b"abcdxy", 1 << 20)[:, first].nonzero()[0].tolist() == [1, 6]


def test_code_lengths_follow_the_escape_rule():
    trees = language.fit([("a", b"abab"), ("b", b"bbbb")])
    # After three blanks and "aba", context "aba" was seen once with b: one of (1 + 1) chances.
    bits = trees.code_lengths(tx.as_array(b"abab"))[0] - trees.code_lengths(tx.as_array(b"aba"))[0]
    assert bits == pytest.approx(1.0)
    assert trees.predict(b"ababab")[0] == "a" and trees.predict(b"12 !")[0] == "und" and trees.predict(None) == ("und", 0.0)


def plain_code_length(samples, text):
    """The escape rule with a dictionary of counts for every context."""
    counts = defaultdict(Counter)
    for sample in samples:
        for at, byte in enumerate(sample):
            before = (b"   " + sample)[at : at + 3]
            for order in range(4):
                counts[before[3 - order :]][byte] += 1
    bits = 0.0
    for at, byte in enumerate(text):
        before = (b"   " + text)[at : at + 3]
        for order in (3, 2, 1, 0, None):
            if order is None:
                bits += 8
                break
            seen = counts.get(before[3 - order :])
            if seen and byte in seen:
                bits -= math.log2(seen[byte] / (seen.total() + len(seen)))
                break
            if seen:
                bits -= math.log2(len(seen) / (seen.total() + len(seen)))
    return bits


def test_code_lengths_match_a_plain_count_of_many_contexts():
    # Made-up bytes: far more contexts than letters of any language form.
    random_ = np.random.default_rng(3)
    samples = [("a", random_.integers(0, 60, 30_000).astype(np.uint8).tobytes()), ("b", random_.integers(30, 250, 9_000).astype(np.uint8).tobytes())]
    samples += [("a", b"xy"), ("b", b""), ("c", b"")]
    trees = language.fit(samples)
    assert trees.languages == ["a", "b"] and len(trees.contexts[3]) > 30_000
    text = samples[0][1][:500] + samples[1][1][:500] + bytes(range(256))
    want = [plain_code_length([t for name, t in samples if name == k], text) for k in "ab"]
    assert trees.code_lengths(tx.as_array(text)) == pytest.approx(want, rel=1e-5)
    assert trees.code_lengths(tx.as_array(text), part=7) == pytest.approx(want, rel=1e-5)


def test_tag_probabilities_match_enumeration():
    emission, pairs = np.array([0.5, -1.0, 2.0, 0.1, 0.7]), np.array([[0.3, -0.7], [0.2, 1.1]])
    forward, backward = toxicity.messages(emission, np.array([4, 1]), pairs)
    total, toxic = 0.0, np.zeros(4)
    for tags in itertools.product([0, 1], repeat=4):
        weight = math.exp(sum(e * t for e, t in zip(emission, tags)) + sum(pairs[a, b] for a, b in itertools.pairwise(tags)))
        total, toxic = total + weight, toxic + weight * np.array(tags)
    assert 1 / (1 + np.exp(-(forward + backward)))[:4] == pytest.approx(toxic / total)


def test_token_counts_match_a_unigram_tokenizer():
    random_ = random.Random(1)
    pieces = {c: -8.0 - random_.random() for c in "▁abcdefghij"} | {"".join(random_.choice("▁abcdefghij") for _ in range(random_.randint(2, 4))): -random_.uniform(4, 12) for _ in range(300)}
    model = Tokenizer(models.Unigram([("<unk>", min(pieces.values())), *pieces.items()], unk_id=0))
    counts = token_counts.WordCounts(token_counts.Vocabulary(pieces), max_words=100)
    for seed in range(6):
        found = set(words(seed, 80))
        counts.insert(found)
        assert {w: counts[w] for w in found} == {w: len(model.encode(token_counts.WORD_START + w).ids) for w in found}


def test_leaks_match_substring_search(tables):
    items = {r[0]: r[1] for r in tables["benchmark"].collect()}
    wanted = {r[0]: sorted(i for i, t in items.items() if t in r[1]) for r in tables["documents"].select("doc_id", "text").collect()}
    found = {r[0]: r[1] for r in decontamination.find_leaks(tables["documents"], tables["benchmark"]).collect()}
    assert found and found == {k: v for k, v in wanted.items() if v}


def test_index_finds_every_item_above_the_threshold():
    items = [(k, " ".join(words(k, 12)).encode(), " ".join(words(k + 50, 5) + ["the", "of"]).encode()) for k in range(40)]
    index = decontamination.ItemIndex(items)
    weight = {(t, i): w for t, (held, weights) in enumerate(index.postings) for i, w in zip(held, weights)}
    random_ = np.random.default_rng(2)
    for threshold in (0.1, 0.3, 0.6):
        query = np.sort(random_.permutation(len(index.vocabulary))[:200])
        score = {i: sum(weight.get((t, i), 0) for t in query.tolist()) for i in range(40)}
        found = [i for block in range(index.block_tops.shape[1]) for i in index.walk(query, block, threshold)]
        assert found == [i for i in range(40) if score[i] >= threshold]


def test_shards_are_exact_and_repeatable(spark):
    rows = spark.range(0, 10_007, numPartitions=9).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard"))
    found = [sorted(sharding.shuffle_into_shards(rows, "doc_id", 8, rows_per_block=300).select("doc_id", "shard", "slot").collect()) for _ in range(2)]
    assert found[0] == found[1]
    slots = defaultdict(list)
    for _, shard, slot in found[0]:
        slots[shard].append(slot)
    assert sorted(map(len, slots.values())) == [1250] + [1251] * 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Rows that were neighbours are spread evenly.
    assert max(Counter(shard for k, shard, _ in found[0] if k < 800).values()) < 160


def test_billions_of_rows_are_dealt():
    partitions, shards = [700_000_000, 5, 0, 1_300_000_000], [500_000_002, 500_000_001, 500_000_001, 500_000_001]
    matrix = np.array(sharding.communication_matrix(partitions, shards, 3))
    assert matrix.sum(axis=1).tolist() == partitions and matrix.sum(axis=0).tolist() == shards and matrix.min() >= 0


def test_draws_follow_the_hypergeometric_distribution():
    random_ = np.random.default_rng(5)
    for wanted, others, drawn in ((5, 7, 6), (3, 2, 4), (40, 900, 100)):
        found = np.bincount([sharding.hypergeometric(random_, wanted, others, drawn) for _ in range(20_000)], minlength=drawn + 1) / 20_000
        truth = [math.comb(wanted, k) * math.comb(others, drawn - k) / math.comb(wanted + others, drawn) for k in range(drawn + 1)]
        assert np.abs(found - truth).max() < 0.02


def best_cut(word, scores, lowest):
    """(score, tokens with a minus sign) of the best way to cut a word, found by trying all of them."""
    if not word:
        return 0, 0
    options = []
    for end in range(1, len(word) + 1):
        score = scores.get(word[:end], lowest - 10_000_000 if end == 1 else None)
        if score is not None:
            rest = best_cut(word[end:], scores, lowest)
            options.append((score + rest[0], rest[1] - 1))
    return max(options)


def test_scored_tokens_match_all_ways_to_cut_a_word(spark, make_documents):
    # Made-up pieces with small whole scores, so that many cuts are equally good.
    rnd = random.Random(4)
    scores = {p: -rnd.randint(1, 3) for p in ("a", "b", "\u2581", "\u2581a", "ab", "ba", "aba", "abab", "\u2581ba", "bb")}
    texts = ["".join(rnd.choice("aabb\u00e9 \u3000\x1c") for _ in range(30)) for _ in range(40)] + ["", " \n", None]
    pieces = spark.createDataFrame(list(scores.items()), "piece string, score long")
    found = token_counts.count_tokens(make_documents(dict(enumerate(texts))), token_counts.scored_vocabulary(pieces), missing=None)
    got = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in found.collect()}
    for doc_id, text in enumerate(texts):
        if text is None:
            assert got[doc_id] == (None, None)
            continue
        words = [w for w in text.replace("\u3000", " ").replace("\n", " ").split(" ") if w]
        assert got[doc_id] == (len(words), sum(-best_cut("\u2581" + w, scores, min(scores.values()))[1] for w in words))


def test_packed_ids_are_those_of_the_tokenizer(make_documents, odd_texts):
    texts = odd_texts | {20 + k: " ".join(words(k, 40 * k)) for k in range(60)} | {90: "a <|endoftext|>b\n\n  c it's", 91: "long gap <|endoftext|>" + " " * 1_200_000 + "it's over"}
    path = VOCABULARY / "byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(str(path))
    pieces = packing.pack(make_documents(texts).repartition(5), path.read_text(), open_limit=4).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        documents[p["doc_id"]].append((p["start"], bytes(p["ids"]), p["doc_tokens"]))
    for k, t in texts.items():
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
        assert b"".join(raw for _, raw, _ in sorted(documents[k])) == ids and documents[k][0][2] == len(ids) // 4
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end and length > 0
            end += length
        assert end <= 1024
    used = sum(n for s in sequences.values() for _, n in s)
    assert used / (1024 * len(sequences)) > 0.98


def test_odd_and_empty_tables(spark, make_documents, odd_texts, tables):
    labels = spark.createDataFrame([(k, k % 2, k % 2) for k in odd_texts], "doc_id long, quality int, toxic int")
    for texts in (odd_texts, {}):
        documents = make_documents(texts)
        for result in (
            language.language_predictions(documents),
            toxicity.toxicity_predictions(documents, labels),
            quality.quality_predictions(documents, labels),
            sharding.document_shards(documents),
            token_counts.count_tokens(documents, token_counts.Vocabulary({"a": -1.0})),
        ):
            assert sorted(r["doc_id"] for r in result.collect()) == sorted(texts)
        assert decontamination.find_leaks(documents, tables["benchmark"]).count() == 0
        assert decontamination.find_leaks(documents, tables["benchmark"].limit(0)).count() == 0
    checks = {r["doc_id"]: r["text_crc32"] for r in sharding.document_shards(make_documents(odd_texts)).collect()}
    assert checks == {k: zlib.crc32((t or "").encode()) for k, t in odd_texts.items()}


def test_pipeline_stages(spark, medium_dir, tables):
    documents = tables["documents"]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = documents
        documents = stage(spark, documents, medium_dir)
        path = f"{spark.conf.get('spark.checkpoint.dir')}/stages/{name.replace(' ', '_')}"
        documents.write.parquet(path)
        documents = spark.read.parquet(path)
        assert documents.columns == before.columns and 0 < documents.count() <= before.count()
    toxic = tables["labels"].where("toxic = 1")  # some of them have no toxic word
    assert documents.join(toxic, "doc_id").count() < toxic.count() / 2
    sequences = corpus_pipeline.STAGES[-1][1](spark, documents, medium_dir)
    assert sequences.select("doc_id").distinct().count() == documents.count()


def test_repeated_and_unnamed_rows_keep_their_text(spark, make_documents):
    """A file loaded twice, one doc_id on two texts, and rows without doc_id, all made up."""
    texts = {k: " ".join(words(k + 10, 120)) for k in range(-1, 6)}
    once = make_documents({k: texts[k] for k in (-1, 0, 1, 2)})
    unnamed = make_documents({k: texts[k] for k in (2, 3, 4)}).withColumn("doc_id", F.lit(None).cast("long"))
    reused = make_documents({0: texts[5]})
    near = make_documents({7: texts[-1] + " more"})
    documents = once.unionByName(once).unionByName(unnamed).unionByName(unnamed).unionByName(reused).unionByName(near).coalesce(4)
    kept = corpus_pipeline.without_near_duplicates(spark, documents, "")
    assert kept.columns == documents.columns
    clashing = documents.selectExpr("*", "'a' _copy", "'b' _row", "'c' _name", "'d' _Repeated_Spans")
    for stage in (corpus_pipeline.without_near_duplicates, corpus_pipeline.without_repeated_passages):
        assert set(stage(spark, clashing, "").select("_copy", "_row", "_name", "_Repeated_Spans").collect()) == {("a", "b", "c", "d")}
    cleaned = corpus_pipeline.without_repeated_passages(spark, kept, "")
    wanted = [(-1, texts[-1]), (0, texts[0]), (0, texts[5]), (1, texts[1]), (2, texts[2]), (None, texts[3]), (None, texts[4])]
    assert sorted(((r["doc_id"], r["text"]) for r in cleaned.collect()), key=str) == sorted(wanted, key=str)
