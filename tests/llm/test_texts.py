"""Operators on texts against plain Python versions on small made-up tables."""

import math
import os
import re
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from packline.llm import decontamination, interleave, language_model, licenses, mixing, near_copies, quality, token_files, toxicity
from packline.llm.storage import new_folder
from packline.llm.wordhash import words_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def rows_of(documents):
    return [(row.doc_id, row.text) for row in documents.select("doc_id", "text").collect()]


def shingles(text, length):
    words = WORD.findall(lower(text))
    return {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def test_near_copies_equal_all_pairs(documents):
    rows = [(doc, shingles(text, 4)) for doc, text in rows_of(documents)]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {g: min((d for (d, _), h in zip(rows, group, strict=True) if h == g and d is not None), default=None) for g in set(group)}
    expected = Counter((doc, len(own), lowest[g] if own else doc) for (doc, own), g in zip(rows, group, strict=True))
    found = near_copies.near_copy_groups(documents).collect()
    assert Counter((row.doc_id, row.n_shingles, row.component_id) for row in found) == expected
    assert all(row.kept == (row.doc_id == row.component_id) for row in found)


def test_one_document_of_each_group_stays(documents):
    kept = near_copies.without_near_copies(documents)
    assert kept.columns == documents.columns
    ids = Counter(row.doc_id for row in kept.collect())
    assert ids[0] == ids[4] == 1 and not ids[1] and not ids[2] and not ids[3]
    assert ids[6] == ids[7] == ids[8] == 1


def test_large_group_is_linked_through_any_member(spark):
    # Made-up copies of one text, each with some words replaced; many reach the threshold with a few others only.
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join(f"x{n}" if (i * 37 + n * 11) % 100 < n % 5 else w for i, w in enumerate(base)) for n in range(90)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    test_near_copies_equal_all_pairs(documents)


def test_large_group_is_linked_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 2000)
    test_large_group_is_linked_through_any_member(spark)


def test_all_but_the_largest_component_of_a_key_seek_links(spark):
    rows = [(1, bytes([i]), b"large" if i % 3 else bytes([i]), 10) for i in range(60)] + [(2, bytes([i]), b"whole", 10) for i in range(40)]
    found = near_copies._apart(spark.createDataFrame(rows, "key long, node binary, root binary, n long")).collect()
    assert len(found) == 60 and {(row.key, bytes(row.main), row.shingles) for row in found} == {(1, b"large", 600)}


def test_benchmark_hits_equal_a_window_search(spark, documents):
    texts = dict(rows_of(documents))
    passage = texts[4].split()
    items = [(1, " ".join(passage[5:30])), (2, "one, TWO"), (3, None), (4, "..."), (None, " ".join(passage[40:52])), (5, "no such words at all in any of these texts here"), (1, " ".join(passage[5:30]))]
    windows = {}
    for item, text in items:
        words = ALNUM_WORD.findall(lower(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)
    expected = Counter()
    for doc, text in rows_of(documents):
        words, hit, found = ALNUM_WORD.findall(lower(text)), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(words) - length + 1):
                if own := windows.get(tuple(words[i : i + length])):
                    found |= own
                    hit.update(range(i, i + length))
        expected[doc, len(words), len(hit), ",".join(sorted(str(x) for x in found if x is not None))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 60):  # at once, and in several parts
        decontamination.PART_CHARS, before = size, decontamination.PART_CHARS
        found = decontamination.benchmark_hits(documents, benchmark).collect()
        decontamination.PART_CHARS = before
        assert Counter((row.doc_id, row.n_words, row.n_hit, ",".join(row["items"])) for row in found) == expected


def test_benchmark_passages_leave_by_id_and_text(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"so {passage}"), (None, "clean"), (7, f"{passage} end"), (7, "clean too"), (8, None), (None, None)]
    kept = corpus_pipeline.drop_benchmark_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert Counter(map(tuple, kept.collect())) == Counter([(None, "clean"), (7, "clean too"), (8, None), (None, None)])


def test_token_files_hold_the_tokenizers_ids(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    extra = spark.createDataFrame([(-5, "a<|endoftext|>b İstanbul, ΑΣ. it's 12ab .,"), (2**40, "한 é \x1cd 😀.")], "doc_id long, text string")
    rows = documents.select("doc_id", "text").union(extra)
    found = token_files.read_token_files(token_files.write_token_files(rows, path, new_folder(spark, "ids"))).collect()
    expected = Counter()
    for doc, text in rows_of(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[doc, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))] += 1
    assert Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in found) == expected
    start = 0
    for row in sorted(found, key=lambda row: row.start):
        assert row.start == start
        start += row.n_tokens
    named = [row.doc_id for row in sorted(found, key=lambda row: row.start) if row.doc_id is not None]
    assert named == sorted(named)


def test_encoder_remembers_a_word_once_in_all_its_forms():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    encoder, tokenizer = token_files.WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)
    texts = ["packhouse", "Packhouse, PACKHOUSE. packhouse", None, "packhouse.,", "Señal señal."]
    before = len(encoder.known)
    ids, ends = encoder.encode(pa.array(texts[:2]))
    assert len(encoder.known) == before + 1
    ids, ends = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_shards_hold_the_same_mixture(documents):
    found = interleave.interleaved(documents, shards=4).collect()
    assert Counter((row.doc_id, row.text) for row in found) == Counter(rows_of(documents))
    sizes = Counter(row.shard for row in found)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(row.slot for row in found if row.shard == s) == list(range(n)) for s, n in sizes.items())
    most = Counter(row.shard for row in found if row.source == "c")
    assert max(most.values()) - min(most.values()) <= 1


def test_quality_statistics_equal_plain_counts(spark, documents):
    odd = spark.createDataFrame([(900, "a b\n \na b\na b#*\n" + "x y z " * 12)], "doc_id long, text string")
    rows = documents.select("doc_id", "text").union(odd)
    expected = Counter()
    for doc, text in rows_of(rows):
        text = text or ""
        words = WORD.findall(text)
        seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected[doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)] += 1
    model = quality.fit(rows, rows.filter("doc_id >= 100 and doc_id < 900"))
    found = quality.quality_rules(rows, model).collect()
    assert Counter(tuple(row)[:6] for row in found) == expected
    assert all(row.kept for row in found if row.doc_id is not None and 100 <= row.doc_id < 900)
    assert not any(row.kept for row in found if row.n_words < 20)


def test_quality_learns_from_every_trusted_text(spark):
    # Made-up texts: 6000 good ones, of which three have signs that no other has, and as many bad ones.
    plain, rare, bad = "plain words of a good text " * 3, "~^~ `^` " * 12, "zzxq kkqj wwvx " * 6
    texts = [rare if i in (1, 2500, 5999) else plain for i in range(6000)] + [bad] * 6000
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i,) for i in [*range(6000), 1, None]], "doc_id long")
    model = quality.fit_labelled(rows, labels)
    good = rows.filter("doc_id < 6000")
    counts = sum(np.bincount(quality.ngram_buckets(text), minlength=quality.BUCKETS) for text in texts[:6000])
    corpus = counts + 6000 * np.bincount(quality.ngram_buckets(bad), minlength=quality.BUCKETS) + 1.0
    share = corpus / corpus.sum()
    assert np.allclose(model.ratios, np.log((counts + quality.BUCKETS * share) / (counts.sum() + quality.BUCKETS) / share))
    scores = sorted(quality.score(text, model.ratios) for text in texts[:6000])
    assert scores[6] - quality.STEP < model.threshold <= scores[6]
    other = quality.fit(rows, good)
    assert np.array_equal(other.ratios, model.ratios) and other.threshold == model.threshold
    assert quality.score(bad, model.ratios) < model.threshold


def test_toxicity_finds_disguised_and_inflected_words(spark):
    # Made-up insults stand for toxic words; "grumble" is harmless although it begins like one.
    clean = [(f"plain words number {i} about a grumble weather person", 0) for i in range(200)]
    toxic = [(f"plain words number {i} about a {('grumbo', 'zorkle', 'snarf')[i % 3]}{('', 's', 'ish')[i // 3 % 3]} person", 1) for i in range(60)]
    lexicon = toxicity.fit(spark.createDataFrame(clean + toxic, "text string, toxic int"))
    scorer = toxicity.Scorer(lexicon)
    assert all(scorer.score(text) >= 0.5 for text in ("you ZORKLE", "a z0rkle", "snаrfs everywhere", "word " * 5000 + "grumbo"))
    assert all(scorer.score(text) < 0.5 for text in ("grumble", "plain words about weather", "", None))
    none = toxicity.fit(spark.createDataFrame([], "text string, toxic int"))
    assert toxicity.Scorer(none).score("zorkle") == 0


def test_toxicity_finds_rare_insults_beside_a_leaning_common_word(spark):
    # Made-up insults stand for toxic words; "people" is common and only a little more frequent in toxic texts.
    insults = [a + b for a in ("gru", "zor", "sna", "blo", "fli") for b in ("mbo", "kle", "rfy", "ggit", "xen", "dup")]
    rows = [(f"some {'people' if i % 10 < 4 + 2 * toxic else 'animals'} walk {insults[i % 30] if toxic else 'home'}", toxic) for toxic in (0, 1) for i in range(1000)]
    scorer = toxicity.Scorer(toxicity.fit(spark.createDataFrame(rows, "text string, toxic int")))
    assert all(scorer.score(f"they walk {insult}") >= 0.5 for insult in insults)
    assert scorer.score("some people walk home") < 0.5


def test_toxicity_learns_few_and_short_insults(spark):
    # Made-up insults stand for toxic words: "zorkle" in most toxic texts, "blomf" in a few, and "gix" of three letters.
    insults = ["blomf"] * 16 + ["gix"] * 40 + ["zorkle"] * 1944
    rows = [(f"number {i} walks {insult}", toxic) for toxic in (0, 1) for i, insult in enumerate(insults if toxic else ["home"] * 2000)]
    scorer = toxicity.Scorer(toxicity.fit(spark.createDataFrame(rows, "text string, toxic int")))
    assert all(scorer.score(text) >= 0.5 for text in ("a blomf", "a GIX", "gix, you", "the zorkles"))
    assert scorer.score("gixen walks home") == 0


# With the larger share, most words are rare and meet their pairs in other parts of the table.
@pytest.mark.parametrize("known_share", [language_model.KNOWN_SHARE, 0.006])
def test_language_model_beats_word_frequencies_on_new_texts(spark, documents, known_share):
    # Made-up languages: texts of two kinds that share no words, each word with a few likely successors.
    rows = [(i, " ".join(f"{'ab'[i % 2]}{(i % 7 + k * k * (i % 5 + 3)) % 97}" for k in range(80))) for i in range(300)]
    new_rows = [*rows[250:], (900, None), (901, ""), (902, "never seen a1"), (902, "never seen a1"), (None, "a1 a2")]
    known, new = (spark.createDataFrame(part, "doc_id long, text string") for part in (rows[:250], new_rows))
    model = language_model.fit(known, known_share)
    counts = Counter(word for _, text in rows[:250] for word in [*text.split(), None])
    total, types = sum(counts.values()), len(counts)
    found = language_model.text_scores(new, model).collect()
    assert Counter(row.doc_id for row in found) == Counter(doc for doc, _ in new_rows)
    by_id = {row.doc_id: row for row in found}
    for doc, text in new_rows:
        tokens = [*(text or "").split(), None]
        assert by_id[doc].n_tokens == len(tokens) and by_id[doc].n_known == sum(t in counts for t in tokens)
        assert by_id[doc].base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + types + 1)) for t in tokens))
    # A plain model in which every pair has one table.
    pairs = Counter(pair for _, text in rows[:250] for pair in zip([None, *text.split()], [*text.split(), None], strict=True))
    after, before = Counter(u for u, _ in pairs), Counter(w for _, w in pairs)
    discount, strength = model.discount, model.sweeps[-1].after.strength

    def plain(u, w):
        parent = (before[w] + 0.5) / (len(pairs) + 0.5 * (types + 1))
        return math.log10((max(pairs[u, w] - discount, 0) + (strength + discount * after[u]) * parent) / (strength + counts[u]))

    for doc, text in rows[250:]:
        assert by_id[doc].score == pytest.approx(sum(map(plain, [None, *text.split()], [*text.split(), None])), rel=0.05)
    assert sum(by_id[doc].score for doc, _ in rows[250:]) > sum(by_id[doc].base_score for doc, _ in rows[250:])
    assert language_model.text_scores(documents, model).count() == documents.count()


def test_pair_table_and_probabilities_of_a_small_corpus(spark):
    texts = ["a b a b c", "a b d", "", None, "c a b"]
    model = language_model.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    table = {row.part: row for row in model.pairs.collect()}
    codes, n = (language_model.unpack(pa.array([table[0][name]], pa.binary())) for name in ("codes", "n"))
    tokens = [[None, *(t or "").split(), None] for t in texts]
    assert sorted(n) == sorted(Counter(pair for t in tokens for pair in zip(t, t[1:], strict=False)).values())
    # After each word, all known words and a new one share the whole probability.
    size = len(model.vocabulary.known)
    for context in range(size):
        known = language_model.predict(language_model.FREQUENT, np.arange(size, dtype=np.uint64) | np.uint64(context << 21), codes, n.astype(int), model, 0)
        new = language_model.predict(language_model.RARE_WORD, np.array([(5 << 21) | context], np.uint64), codes[:0], n[:0].astype(int), model, 1)
        assert (10**known).sum() + 10 ** new[0] == pytest.approx(1)


@pytest.mark.parametrize(("largest", "width"), [(0, 1), (255, 1), (256, 2), ((1 << 42) - 1, 6), ((1 << 64) - 1, 8)])
def test_values_are_packed_in_as_few_bytes_as_they_take(largest, width):
    values = np.append(np.arange(1000, dtype=np.uint64) % np.uint64(min(largest, 200) + 1), np.uint64(largest))
    packed = [language_model.pack(x) for x in (values, values[:0], values[:7])]
    assert len(packed[0]) == 1 + width * len(values)
    assert language_model.unpack(pa.array([b"", *packed], pa.binary())).tolist() == [*values.tolist(), *values[:7].tolist()]


def test_pairs_of_much_text_take_little_memory(monkeypatch):
    tasks = []
    monkeypatch.setattr(language_model, "map_batches", lambda rows, task, schema: tasks.append(task) or MagicMock())
    monkeypatch.setattr(language_model, "Shared", lambda spark, value: SimpleNamespace(value=value))
    words = np.array([f"word{i}" for i in range(5000)])
    texts = [" ".join(words[np.random.default_rng(i).integers(0, 5000, 500)]) for i in range(900)]
    known = np.sort(np.unique(np.concatenate([x.hashes for x in words_of(pa.array(texts[:450]))])))
    language_model.pair_counts(MagicMock(), language_model.Vocabulary(known, np.ones(len(known), np.int64), 450_000, 5001, 1))
    tracemalloc.start()
    held = sum(len(language_model.unpack(block.column("codes"))) for block in tasks[0](pa.record_batch([pa.array(texts)], ["text"])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert held > 400_000 and peak < 40e6


def test_rates_reach_the_targets(spark):
    rows = [(i, " ".join(("der die und" if i % 4 == 0 else "the of and").split()[(i + k) % 3] for k in range(50)), "de" if i % 4 == 0 else "en") for i in range(200)]
    documents = spark.createDataFrame([*rows, (900, None, None), (901, "", "en")], "doc_id long, text string, lang string")
    mixed = mixing.mixed_documents(documents, {"en": 0.5, "de": 0.5})
    ids = Counter(row.doc_id for row in mixed.collect())
    assert mixed.columns == documents.columns and set(ids) == {*range(200), 900, 901}
    german = sum(n for doc, n in ids.items() if doc < 200 and doc % 4 == 0)
    assert 0.45 < german / (sum(ids.values()) - ids[900] - ids[901]) < 0.55


def test_license_notices_with_small_changes(spark):
    filler = "tolan komek risowor " * 30
    texts = ["Licensed under the Apache License, Version 2.0.", filler + "This work is now licensed under the GNU General Public License version 3 " + filler, "the license under the public work", None, "", filler + "Licensed under CC BY-NC 4.0. " + filler + "All rights reserved. " * 2]
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    names = {row.doc_id: [notice["license"] for notice in row.notices] for row in found}
    assert names == {0: ["Apache-2.0"], 1: ["GPL-3.0"], 2: [], 3: [], 4: [], 5: ["CC-BY-NC-4.0", "reserved", "reserved"]}
    assert licenses.align("xabcdy", "abqcd") == [(1, 0), (2, 1), (3, 3), (4, 4)]


def names_of_licenses(spark, texts):
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [[notice["license"] for notice in row.notices] for row in sorted(found, key=lambda row: row.doc_id)]


def test_license_notices_tell_versions_and_terms_apart(spark):
    texts = {
        "This work is licensed under the GNU General Public License, version 2": "GPL-3.0",
        "This work is licensed under the GNU Lesser General Public License, version 3": "GPL-3.0",
        "Licensed under CC BY-ND 4.0": "CC-BY-4.0",
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 1.1": "Apache-2.0",
    }
    assert not any(wrong in found for wrong, found in zip(texts.values(), names_of_licenses(spark, texts), strict=True))
    assert names_of_licenses(spark, ["Licensed under the Apache License, Version 2", "section 3: Licensed under CC BY 4.0"]) == [["Apache-2.0"], ["CC-BY-4.0"]]


def test_whole_license_texts_and_file_headers(spark):
    whole = licenses.license_texts()
    filler = "tolan komek risowor the of a software " * 60
    # Every thirtieth word is replaced.
    changed = {name: " ".join("tolan" if i % 30 == 7 else word for i, word in enumerate(text.split())) for name, text in whole.items()}
    found = names_of_licenses(spark, [filler + text + filler for text in changed.values()])
    assert [name for name, own in zip(whole, found, strict=True) if name not in own] == []
    assert names_of_licenses(spark, [f"/* {text}. */ int main" for text in licenses.HEADERS.values()]) == [[name] for name in licenses.HEADERS]


def test_empty_tables(spark, documents):
    none, path = documents.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_copies.without_near_copies(none).count() == 0
    assert decontamination.benchmark_hits(none, benchmark).count() == 0
    assert decontamination.benchmark_hits(documents, benchmark).filter("contaminated").count() == 0
    assert token_files.read_token_files(token_files.write_token_files(none, path, new_folder(spark, "ids"))).count() == 0
    assert interleave.interleaved(none).count() == 0
    assert quality.quality_rules(none, quality.fit(none, none)).count() == 0
    assert language_model.text_scores(none, language_model.fit(none)).count() == 0
    assert mixing.mixed_documents(none).count() == 0
    assert licenses.license_notices(none).count() == 0


