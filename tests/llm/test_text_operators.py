"""Text operators against brute-force versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickbars.llm import jobs, languages, lattice, packing, passages, quality_rules, similarity, token_lengths, token_store
from tickbars.llm.encoder import PIECES, find_pieces, text_encoder, tokenizer_file
from tickbars.llm.fingerprints import edited, sampler
from tickbars.llm.wavelet import WaveletMatrix, pack_shard, unpack_shard

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
WORDS = "the of and house river stone green walk seven under light paper window garden".split()


def prose(seed: int, size: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(40)) for _ in range(size))


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, odd spacing, special tokens, repeats, one very long text."""
    near = prose(1, 120)
    return [
        None,
        "",
        "  \n ",
        "one",
        "Two words",
        "a  b\n \n c\t d   ",
        "<|endoftext|> it's we'LL <|endoftext|>",
        "日本語 テキスト 🙂 é\xa0x \x85",
        near,
        near,
        near.upper(),
        near + " end",
        near.replace("the", "THE", 1) + " other end",
        "again and again " * 60,
        prose(2, 20_000),
        *(prose(n, 60) for n in range(3, 20)),
    ]


def write_tables(spark, folder: str, texts: list[str | None]) -> str:
    rows = [(7 * n, t, None if n % 9 == 4 else "en", "s", 0) for n, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    labels = [(7 * n, None if n == 3 else n % 2, 0) for n in range(len(texts))]
    spark.createDataFrame(labels, LABELS).write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


@pytest.fixture(scope="module")
def texts():
    return odd_texts()


@pytest.fixture(scope="module")
def root(spark, texts, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("texts")), texts)


@pytest.fixture(scope="module")
def encoded(texts):
    library = Tokenizer.from_str(tokenizer_file())
    return {
        7 * n: np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4") for n, t in enumerate(texts)
    }


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_encoding_equals_the_library(spark, root, texts, encoded):
    found = by_id(jobs.bpe_round_trip(spark, root))
    assert {k: r.ids_sha256 for k, r in found.items()} == {
        k: hashlib.sha256(i.tobytes()).hexdigest() for k, i in encoded.items()
    }
    assert [found[7 * n].decoded_sha256 for n in range(len(texts))] == [
        hashlib.sha256((t or "").encode()).hexdigest() for t in texts
    ]
    encode = text_encoder(tokenizer_file()).encode
    assert all(encode(t) == encoded[7 * n].tobytes() for n, t in enumerate(texts))


def test_pieces_of_ascii_texts_follow_the_general_pattern():
    # Made-up strings of the characters that the pattern tells apart.
    chosen, signs = random.Random(5), "ab1 \n\t\r\x0b\x1c\x1f\x00'.,!\x7fstremvdlé\xa0"
    for text in ("".join(chosen.choices(signs, k=8)) for _ in range(20_000)):
        assert find_pieces(text) == PIECES.findall(text)
        assert "".join(find_pieces(text)) == text


def test_token_files_give_documents_back(spark, root, encoded):
    found, start = by_id(jobs.token_files(spark, root)), 0
    for doc_id, ids in encoded.items():
        ids = np.append(ids, 2).astype("<u4")
        row = found[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_files_answer_searches(spark, scratch_dir):
    texts = ["a b a", None, "b" * 50, "a a", "", "c a b"]
    docs = spark.createDataFrame([(10 * n, t) for n, t in enumerate(texts)], "doc_id long, text string")
    token_store.write_shards(docs.repartition(3), scratch_dir, tokenizer_file(), end_id=2, shard_tokens=5)
    encode = text_encoder(tokenizer_file()).encode
    plain = {10 * n: [*np.frombuffer(encode(t), "<u4").tolist(), 2] for n, t in enumerate(texts)}
    corpus = [token for ids in plain.values() for token in ids]
    asked = [plain[0][0], plain[0][1], 2, 49_000, 1 << 40]
    counted = token_store.count_tokens(spark, scratch_dir, asked)
    assert {tuple(r) for r in counted.collect()} == {(token, corpus.count(token)) for token in asked}
    found = [tuple(r) for r in token_store.find_tokens(spark, scratch_dir, asked).collect()]
    assert sorted(found) == sorted((t, d, at) for d, ids in plain.items() for at, t in enumerate(ids) if t in asked)
    places = [0, 3, len(corpus) - 1, len(corpus), -1]
    read = token_store.tokens_at(spark, scratch_dir, places)
    assert {tuple(r) for r in read.collect()} == {(at, corpus[at]) for at in places[:3]}
    assert token_store.tokens_at(spark, scratch_dir, []).isEmpty()


def test_wavelet_matrix_against_plain_search():
    tokens = np.random.default_rng(1).integers(0, 9, 3000).astype(np.uint16)
    matrix, ids, lengths = unpack_shard(pack_shard(WaveletMatrix.build(tokens, 4), [5, None], [1000, 2000]))
    assert (ids, lengths) == ([5, None], [1000, 2000]) and (matrix.tokens() == tokens).all()
    for at in (0, 511, 512, 513, 2999):
        assert matrix.access(at) == tokens[at]
        assert matrix.count(3, at, 2999) == (tokens[at:2999] == 3).sum()
    places = np.flatnonzero(tokens == 7)
    assert (matrix.places(7) == places).all() and not len(matrix.places(15)) and not len(matrix.places(99))
    assert [matrix.locate(7, k) for k in (0, 5, len(places) - 1)] == [places[0], places[5], places[-1]]
    with pytest.raises(IndexError):
        matrix.locate(7, len(places))


def test_packed_pieces_cover_every_token(spark, root, encoded):
    pieces = jobs.packed_sequences(spark, root).collect()
    ends: dict = {}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.append(encoded[piece.doc_id], 1).astype("<u4")
        assert piece.start == ends.get(piece.doc_id, 0) and piece.doc_tokens == len(ids)
        ends[piece.doc_id] = piece.start + piece.length
        assert zlib.crc32(ids[piece.start : ends[piece.doc_id]].tobytes()) == piece.ids_crc32
    assert ends == {k: len(i) + 1 for k, i in encoded.items()}
    filled: Counter = Counter()
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == filled[piece.sequence_id]
        filled[piece.sequence_id] += piece.length
    assert all(n <= 2048 and n & (n - 1) == 0 for n in filled.values())


def test_hilbert_neighbours_are_near():
    cells = [(x, y, z) for x in range(8) for y in range(8) for z in range(8)]
    keys = packing.hilbert_keys(np.array(cells), 3)
    assert sorted(keys) == list(range(512))
    order = [cells[at] for at in np.argsort(keys)]
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(order, order[1:]))


def test_context_totals(spark, root, encoded):
    sizes = np.array([len(i) for i in encoded.values()])
    totals = jobs.context_token_totals(spark, root).cache()
    for row in totals.collect():
        assert row.kept_tokens == np.minimum(sizes, row.n_tokens).sum()
        assert row.docs_share == pytest.approx((sizes <= row.n_tokens).mean())
    for limit in (0, 3, 100, 10**6):
        row = token_lengths.totals_at(totals, limit).first()
        assert (row.docs_over, row.kept_tokens) == ((sizes > limit).sum(), np.minimum(sizes, limit).sum())
    assert token_lengths.length_quantile(totals, 1.0).first()[0] == sizes.max()


def test_samples_follow_weighted_jaccard(spark, root, texts):
    found = by_id(jobs.edit_fingerprints(spark, root))
    plain = [t or "" for t in texts]
    for n, text in enumerate(plain):
        changed = edited(text, plain[(n + 1) % len(plain)])
        assert found[7 * n].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
    assert found[56].fingerprint == found[63].fingerprint and found[56].near_next == 1
    random_ = np.random.default_rng(2)
    gaps = []
    for _ in range(40):
        terms = random_.integers(0, 2**63, 60).astype(np.uint64)
        one, other = random_.integers(1, 9, 60), random_.integers(1, 9, 60)
        equal = np.mean(sampler().sample(terms, one) == sampler().sample(terms, other))
        gaps.append(equal - np.minimum(one, other).sum() / np.maximum(one, other).sum())
    assert abs(np.mean(gaps)) < 0.03


def test_text_counts_and_rules(spark, root, texts):
    found = by_id(jobs.rule_verdicts(spark, root))
    for n, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        repeated = {at + k for at, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        row = found[7 * n]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (
            len(words),
            sum(map(len, words)),
            len(repeated),
        )
        assert row.base_failed == (len(words) < 50 or len(repeated) > 0.5 * len(words))
        assert not (row.base_failed and row.kept)
    import pandas as pd

    values = pd.DataFrame({"a": np.arange(300) % 10, "b": np.arange(300) % 7})
    poor = ((values.a >= 8) | ((values.a < 3) & (values.b == 6))).to_numpy()
    rules = quality_rules.learn_rules(values, poor)
    assert (np.logical_or.reduce([quality_rules.covered(r, values) for r in rules]) == poor).all()


def test_near_duplicates_against_all_pairs(spark, root, texts):
    rng, base = random.Random(4), prose(50, 90).split()
    near = []
    for _ in range(60):  # copies with up to a few changed words, so that links form chains
        copy = list(base)
        for at in rng.sample(range(90), rng.randrange(5)):
            copy[at] = f"new{rng.randrange(9999)}"
        near.append(" ".join(copy))
    texts = texts + near
    docs = spark.createDataFrame([(n, t) for n, t in enumerate(texts)] + [(None, "no id")], "doc_id long, text string")
    found = by_id(similarity.linked_groups(docs))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert [found[n].component_id for n in range(len(sets))] == group
    assert [found[n].n_shingles for n in range(len(sets))] == list(map(len, sets))
    assert found[None].component_id is None


def test_lattice_sums_all_segmentations(spark, root, texts):
    logs = {b" ": -1.0, b" a": -1.5, b"a": -2.0, b"b": -2.5, b"ab": -3.0, b" ab": -4.0}
    paths = [[b" ", b"a", b"b"], [b" a", b"b"], [b" ", b"ab"], [b" ab"]]
    assert lattice.word_log(b"ab", logs, 3) == pytest.approx(np.log(sum(np.exp(sum(map(logs.get, p))) for p in paths)))
    found = by_id(jobs.lattice_scores(spark, root))
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for t in texts]
    train = [w for n, w in enumerate(words) if zlib.crc32(str(7 * n).encode()) % 7 != 2]
    counts = Counter(w for text in train for w in text)
    total = sum(counts.values())
    for n, text in enumerate(words):
        row = found[7 * n]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(text), sum(w in counts for w in text), total)
        assert row.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in text))
        assert row.score < 0


def test_languages_and_quality_are_learned(spark):
    """Syllables stand for two languages, and stars and capitals for poor text."""
    rng = random.Random(6)
    sounds = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "öb", "erl", "ung"]}
    rows = []
    for n in range(400):
        lang = "xx" if n % 2 else "yy"
        text = [rng.choice(sounds[lang]) + rng.choice(sounds[lang]) for _ in range(150)]
        if n % 5 == 0:  # only a part of the document is poor
            text[60:100] = [w.upper() + "***" for w in text[60:100]]
        rows.append((n, " ".join(text), lang, int(n % 5 > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    odd = spark.createDataFrame([(-1, None, None, 1), (-2, "12 !", None, 1)], docs.schema)
    known = languages.learn_prototypes(docs.where("doc_id < 200"))
    found = by_id(languages.identify(docs.unionByName(odd), known))
    assert (found[-1].lang_pred, found[-2].lang_pred) == ("und", "und")
    assert all(found[n].lang_pred == lang for n, _, lang, _ in rows)
    model = passages.learn_quality(docs.select("doc_id", "text"), docs.where("doc_id < 200"))
    scores = by_id(passages.score_quality(docs.unionByName(odd), model))
    assert all((scores[n].score > 0.5) == (quality == 1) for n, _, _, quality in rows)
    assert 0 <= scores[-1].score <= 1


def test_quality_can_depend_on_words_alone(spark):
    """Made-up good and poor texts differ in a few of their words, not in letters, marks or repeats."""
    rng = random.Random(8)
    names = ["".join(rng.sample("abcdefghijklm", 6)) for _ in range(60)]
    rows = []
    for n in range(600):
        own = names[:10] if n % 3 else names[10:20]
        text = [rng.choice(own if k % 4 == 0 else names[20:]) for k in range(150)]
        rows.append((n, " ".join(text), int(n % 3 > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = passages.learn_quality(docs.select("doc_id", "text"), docs.where("doc_id < 400"))
    scores = by_id(passages.score_quality(docs, model))
    right = [(scores[n].score > 0.5) == (quality == 1) for n, _, quality in rows[400:]]
    assert sum(right) >= 0.95 * len(right)


def test_attention_slopes_match_differences():
    model = passages.AttentionModel.fresh(4)
    model.weights["score"] = np.random.default_rng(0).standard_normal((5, 1))
    rows = np.random.default_rng(1).standard_normal((7, passages.FEATURES))
    starts, labels = np.array([0, 3]), np.array([0.0, 1.0])

    def loss():
        score = model.forward(rows, starts)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, slope in model.gradients(rows, starts, labels).items():
        before = loss()
        model.weights[name][1, 0] += 1e-6
        assert (loss() - before) / 1e-6 == pytest.approx(slope[1, 0], abs=1e-4)
        model.weights[name][1, 0] -= 1e-6


def test_empty_tables_give_no_rows(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), [])
    for job in (
        jobs.context_token_totals,
        jobs.token_files,
        jobs.edit_fingerprints,
        jobs.rule_verdicts,
        jobs.near_duplicate_groups,
        jobs.lattice_scores,
        jobs.packed_sequences,
        jobs.bpe_round_trip,
        jobs.language_predictions,
        jobs.quality_scores,
    ):
        assert job(spark, root).count() == 0, job.__name__


def test_pipeline_keeps_good_documents_once(spark, tmp_path):
    """Good prose, a copy of it, stars for poor text, and columns that clash with the stages' own."""
    import corpus_pipeline

    good = [prose(n, 80) for n in range(60)]
    texts = good + [good[0]] + [" ".join(w + " ***" for w in prose(n, 80).split()) for n in range(60, 100)]
    rows = [(n, t, "en", "s", len(t), 1, 2) for n, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA + ", n_words int, score int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(n, int(n < 61), 0) for n in range(len(texts))]
    spark.createDataFrame(labels, LABELS).write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns[-2:] == ["n_words", "score"]
    assert sorted(r.doc_id for r in docs.select("doc_id").collect()) == list(range(60))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.select(F.count_distinct("doc_id")).first()[0] == 60


def test_different_texts_with_one_id_stay(spark, tmp_path):
    """Made-up rows: id 5 has a near copy of document 1, a text of its own and a copy of that."""
    import corpus_pipeline

    near, own = prose(1, 120), prose(2, 120)
    rows = [(5, own), (5, near + " end"), (1, near), (5, own), (7, own + " end"), (None, near), (9, prose(3, 120))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert Counter(map(tuple, kept.collect())) == Counter([(5, own), (1, near), (None, near), (9, prose(3, 120))])


def test_links_within_a_group_against_all_pairs(spark):
    rng, base = random.Random(5), prose(51, 90).split()
    texts = [" ".join(base)] * 3 + ["", None, prose(52, 90)]
    for _ in range(40):
        copy = list(base)
        for at in rng.sample(range(90), rng.randrange(4)):
            copy[at] = f"new{rng.randrange(9999)}"
        texts.append(" ".join(copy))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in ((t or "").split() for t in texts)]
    first = {n: sets.index(s) for n, s in enumerate(sets) if s}
    heads = sorted(set(first.values()))
    want = {(a, b) for a in heads for b in heads if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    links, members = similarity.links_between_sets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted(map(tuple, links.collect())) == sorted(want)
    assert len(want) > len(heads)
    assert dict(map(tuple, members.collect())) == first


def test_documents_without_any_language_stay(spark, tmp_path):
    import corpus_pipeline

    rows = [(1, prose(1, 60), None), (2, "日本語", None), (3, "12 !", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_identified(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == rows[:2]
