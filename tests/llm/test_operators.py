"""Each operator against a plain version of its rule, on small rows made up for the tests."""

import collections
import io
import os
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nestload.llm import (embedding_links, fingerprints, jaccard_join, language, language_model, mixing, packing, quality,
                          url_filter, warc)
from nestload.llm.textspans import split_words

DOCS = "doc_id bigint, text string, lang string, source string, sig string, size int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "the quick brown fox jumps over the lazy dog while seven calm owls watch from an old oak tree near the river"


def rows():
    """Nulls, an empty and a long text, copies, a repeated row, and columns named like internal ones."""
    texts = [PROSE, PROSE, PROSE.upper() + "!", None, "", " ", "one", PROSE + " again", "x y " * 30_000,
             "Wörter  mit\n\n Lücken und <|endoftext|> darin", PROSE.replace("calm", "loud")]
    docs = [(i, t, "en", f"s{i % 3}" if i != 5 else None, "a", 1) for i, t in enumerate(texts)]
    return [*docs, docs[0], (None, PROSE, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def words(text):
    return WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def test_packing_holds_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = collections.Counter(
        (r[0], tuple(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) + (0,)) for r in rows() if r[0] != 0)
    pieces = collections.defaultdict(list)
    for row in packing.pack(docs.where("doc_id > 0 or doc_id is null"), path, length=64).collect():
        ids, end = np.frombuffer(row["ids"], "<u4"), 0
        assert len(ids) <= 64
        for p in row["pieces"]:
            assert p["offset"] == end
            end += p["length"]
            pieces[p["doc_id"]].append((p["start"], ids[p["offset"]:end].tolist()))
        assert end == len(ids)
    found = collections.Counter((d, tuple(i for _, part in sorted(ps) for i in part)) for d, ps in pieces.items())
    assert found == expected
    assert packing.pack(empty, path).count() == 0


def test_mix_meets_targets_and_writes_what_it_takes(docs, empty):
    taken = mixing.mix(docs).collect()
    assert len(taken) == len(rows())
    by = collections.defaultdict(list)
    for r in taken:
        by[r["source"]].append(r)
        assert 0 <= r["taken"] <= 3 * r["size"]
    sizes = {s: sum(len(words(r[1])) for r in rows() if r[3] == s) for s in by}
    assert sum(rs[0]["target"] for rs in by.values()) == pytest.approx(sum(sizes.values()))
    for source, rs in by.items():
        assert rs[0]["source_size"] == sizes[source]
        assert abs(sum(r["taken"] for r in rs) - rs[0]["target"]) <= len(rs)
    mixed = mixing.mixed_rows(docs)
    assert mixed.columns == docs.columns
    assert sum(len(words(r["text"])) for r in mixed.collect()) == sum(r["taken"] for r in taken)
    assert mixing.mix(empty).count() == 0


def test_targets_reshare_what_is_above_the_limit(spark):
    sources = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 10), (None, 1000)], "source string, source_size bigint")
    target = {r["source"]: r["target"] for r in mixing.source_targets(sources).collect()}
    assert target == {"a": 980.0, "b": 30.0, "c": 30.0, None: 980.0}


def brute_links(texts, size, percent):
    sets = [{tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if (w := words(t)) else set() for t in texts]
    return [[j for j, b in enumerate(sets) if i != j and a and b and 100 * len(a & b) >= percent * len(a | b)]
            for i, a in enumerate(sets)]


def test_similarity_join_equals_brute_force(spark, empty):
    rng = np.random.default_rng(1)
    texts = []
    for _ in range(40):     # families of edited copies that share a passage
        base = [f"w{i}" for i in rng.integers(0, 300, int(rng.integers(3, 80)))]
        for _ in range(int(rng.integers(1, 6))):
            copy = list(base)
            for at in rng.integers(0, len(copy), int(rng.integers(0, 3))):
                copy[at] = f"e{rng.integers(0, 9)}"
            texts.append(" ".join(copy + PROSE.split()[:8]))
    texts += [None, "", "one", "One", "two words"]
    links = brute_links(texts, 3, 80)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in jaccard_join.similar_documents(docs, 3, 80).collect()}
    for i, near in enumerate(links):
        reached, todo = {i}, [i]
        while todo:
            todo += (new := set(links[todo.pop()]) - reached)
            reached |= new
        assert (found[i]["n_links"], found[i]["component_id"]) == (len(near), min(reached))
    assert jaccard_join.similar_documents(empty).count() == 0


def test_shared_hashes_tell_how_many_sets_have_them(spark):
    sets = spark.createDataFrame([(5, [1, 2]), (7, [2, 3]), (9, [2, 3])], "sig bigint, hashes array<bigint>")
    rows = jaccard_join.shared_hashes(sets).select("hash", "sig", "first", "n").collect()
    assert sorted(map(tuple, rows)) == [(2, 5, 5, 3), (2, 7, 5, 3), (2, 9, 5, 3), (3, 7, 7, 2), (3, 9, 7, 2)]


@pytest.mark.parametrize("block_hashes", [1 << 20, 300])
def test_large_families_are_linked_block_by_block(spark, monkeypatch, block_hashes):
    """Made-up families: chains of texts in which only neighbours link, of different lengths, with a shared passage."""
    monkeypatch.setattr(jaccard_join, "FAMILY_HASHES", block_hashes)
    texts, shared = [], [f"s{i}" for i in range(30)]
    for chain in range(6):
        words = [f"c{chain}w{i}" for i in range(20 + 9 * chain)]
        for step in range(12):
            words[step * 2 % 20] = f"c{chain}x{step}"
            words.append(f"more{step}")
            texts.append(" ".join(words + shared))
    links = brute_links(texts, 3, 80)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in jaccard_join.similar_documents(docs, 3, 80).collect()}
    for i, near in enumerate(links):
        reached, todo = {i}, [i]
        while todo:
            todo += (new := set(links[todo.pop()]) - reached)
            reached |= new
        assert (found[i]["n_links"], found[i]["component_id"]) == (len(near), min(reached))
    assert 1 < len({r["component_id"] for r in found.values()}) < len(texts)


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_linked_sets_share_slices(percent):
    threshold, rng, linked = jaccard_join.Threshold(percent), np.random.default_rng(percent), 0
    for _ in range(1500):
        n = int(rng.integers(1, 600))
        a = np.unique(rng.integers(0, 1 << 64, n, np.uint64))
        new = rng.integers(0, 1 << 64, rng.integers(0, n * (100 - percent) // percent + 2), np.uint64)
        b = np.unique(np.concatenate([a[rng.integers(0, n * (100 - percent) // 100 + 1):], new]))
        if threshold.met(len(np.intersect1d(a, b)), len(a) + len(b)):
            linked += 1
            for wide in (False, True):
                (left, least), (right, most) = threshold.slices(a, wide), threshold.slices(b, wide)
                assert len(np.intersect1d(left, right)) >= max(least, most)
    assert linked > 300


def test_common_phrases_do_not_make_candidates(spark):
    """Made-up texts of 80 phrases out of 400: all share phrases with others, but only two are alike."""
    rng = np.random.default_rng(5)
    phrases = [" ".join(f"p{i}w{j}" for j in range(5)) for i in range(400)]
    texts = [" ".join(phrases[i] for i in rng.choice(400, 80, replace=False)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[7] + " end"])), "doc_id bigint, text string")
    sets = jaccard_join.sliced_sets(docs, 3, jaccard_join.Threshold(90))
    found = {r["doc_id"] for r in jaccard_join.candidates(sets).collect()}
    assert {7, 60} <= found and len(found) < 10


def test_shingles_of_a_large_column_need_little_memory():
    texts = pa.array([f"{PROSE} {i} " * 20 for i in range(4000)])       # 9 MB
    tracemalloc.start()
    try:
        total = sum(len(words.shingles(5)[0]) for words in split_words(texts))
        assert tracemalloc.get_traced_memory()[1] < 48 << 20
    finally:
        tracemalloc.stop()
    assert total == 4000 * (23 * 20 - 4)


def test_one_of_each_group_stays(docs):
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None)
    assert ids.count(0) == 1 and 1 not in ids and 7 not in ids and {3, 4, 5, 6, 8, 9} <= set(ids)


def test_fingerprints_meet_their_next_document(docs, empty):
    found = fingerprints.fingerprint_edits(docs).collect()
    assert len(found) == len(rows())
    assert len({r["fingerprint"] for r in found if r["doc_id"] in (0, 1)}) == 1
    assert all(0 <= r[c] <= 1 for r in found for c in ("near_edited", "near_next", "kept_in_edited"))
    import hashlib
    nine = next(r for r in found if r["doc_id"] == 9)
    edited = fingerprints.edited(rows()[9][1], rows()[8][1])
    assert nine["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert fingerprints.fingerprint_edits(empty).count() == 0


def test_merged_fingerprint_is_that_of_the_joined_sets():
    rng = np.random.default_rng(2)
    for _ in range(300):
        a, b = (rng.integers(0, 2 ** 64, rng.integers(0, 400), np.uint64) for _ in "ab")
        assert fingerprints.merge(fingerprints.sketch(a), fingerprints.sketch(b)).tolist() == fingerprints.sketch(
            np.concatenate([a, b])).tolist()


def test_url_rules(spark):
    urls = {"http://a.example.org/es/1": "block", "http://example.org/en/19": "block", "https://x.org/de/": "allow",
            "http://Shop.COM/de/1?x": "block", "http://shop.com/de?x": "allow", "no url": "allow", None: "allow",
            "http://notexample.org/es/1": "allow"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = url_filter.judge_urls(pages, url_filter.RULES).orderBy("page_id").collect()
    assert [r["verdict"] for r in found] == list(urls.values())
    assert (found[0]["rule"], found[3]["host"], found[4]["rule"]) == ("example.org/es/", "shop.com", None)


def test_archives_round_trip(spark, tmp_path):
    long = "é" * 600
    pages = spark.createDataFrame([(1, "http://a", long), (2, None, long), (3, "http://b\r\n", None), (4, "c", "short"),
                                   (5, "d", "short"), (None, "e", long)], "page_id bigint, url string, html string")
    archives = warc.write_archives(warc.with_revisits(pages), f"file://{tmp_path}/warc")
    found = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
    assert [found[i]["record_type"] for i in (1, 2, 3, 4, 5, None)] == ["revisit"] + ["response"] * 4 + ["revisit"]
    assert (found[1]["refers_to"], found[1]["payload_bytes"], found[2]["payload"].decode()) == (2, 1200, long)
    assert found[3]["payload"] == b""


def test_damaged_archives_are_refused():
    record = warc.encode_record(1, "http://a", b"payload", None, "2026-01-01T00:00:00Z")
    with pytest.raises(warc.WarcError, match="cut off"):
        list(warc.members(io.BytesIO(record + record[:-9])))
    member = zlib.decompress(record, 31)
    with pytest.raises(warc.WarcError, match="digest"):
        warc.decode_record(member.replace(b"payload\r\n\r\n", b"changed\r\n\r\n"))


def test_quality_on_held_out_labels(spark, sf):
    docs, labels = (spark.read.parquet(f"{sf}/{n}.parquet") for n in ("documents", "labels"))
    scored = quality.scored_documents(spark, sf).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    model = quality.fit_quality(docs, labels)
    odd = spark.createDataFrame(rows(), DOCS)
    assert quality.score(odd, model).where("score between 0 and 1").count() == len(rows())


def test_language_of_labelled_documents(spark, sf, docs):
    model = language.fit(spark.read.parquet(f"{sf}/documents.parquet"))
    kept = language.keep_identified(docs, model)
    assert kept.columns == docs.columns and kept.where("trim(text) = ''").count() == 0
    pages = spark.read.parquet(f"{sf}/pages.parquet")
    told = language.page_languages(pages, model)
    assert told.count() == pages.count()
    assert told.where("language = declared").count() > 0.95 * told.count()


def test_rare_languages_are_learned(spark):
    rng = np.random.default_rng(4)
    greek = "η γρήγορη αλεπού πηδάει πάνω από τον τεμπέλη σκύλο κοντά στο ποτάμι".split()
    texts = [(" ".join(rng.permutation(PROSE.split())), "en") for _ in range(3000)]
    texts += [(" ".join(rng.permutation(greek)), "el") for _ in range(3)] + [("jeden dwa trzy cztery", "pl")] * 50
    docs = spark.createDataFrame([(i, t, k, "web") for i, (t, k) in enumerate(texts)],
                                 "doc_id int, text string, lang string, source string")
    model = language.fit(docs, sample_rows=20)
    assert model.languages == ["el", "en", "pl", "und"]
    assert language.keep_identified(docs, model).count() == len(texts)


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:30] + rng.normal(size=(30, 16)) * 0.08, base[:5] * 2])
    data = [(i, v.tolist(), i % 30 % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] * 16, 1), (903, vectors[0].tolist(), None), (904, [float("nan")] * 16, 0)]
    table = spark.createDataFrame(data + odd, "vec_id bigint, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    labels = np.array([d[2] for d in data])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    found = {r["vec_id"]: r["n_links"] for r in embedding_links.near_vectors(table).collect()}
    assert [found[i] for i in range(len(data))] == (near.sum(1) - 1).tolist()
    assert all(found[i] == 0 for i in range(900, 905))


def test_a_malformed_vector_costs_no_other_links(spark):
    data = [(0, [1.0, 2.0], 1), *((i, [1.0, 2.0, 3.0], 1) for i in range(1, 5))]      # made up: row 0 is too short
    table = spark.createDataFrame(data, "vec_id bigint, embedding array<double>, label int").coalesce(1)
    found = {r["vec_id"]: r["n_links"] for r in embedding_links.near_vectors(table).collect()}
    assert found == {0: 0, 1: 3, 2: 3, 3: 3, 4: 3}


def test_base_scores_equal_plain_counts(docs, empty):
    known = docs.where(language_model.in_training(F.col("doc_id")))
    counts = language_model.count_words(known)
    found = language_model.score(docs, counts, language_model.train(known)).collect()
    tokens = collections.Counter(w for r in known.collect() for w in [*words(r["text"]), None])
    room = sum(tokens.values()) + len(tokens) + 1
    expected = sorted(round(sum(np.log10((tokens[w] + 1) / room) for w in [*words(r[1]), None]), 6) for r in rows())
    assert sorted(round(r["base_score"], 6) for r in found) == pytest.approx(expected)
    assert all(r["score"] < 0 and r["n_known"] <= r["n_tokens"] for r in found)


def test_every_kind_of_feature_learns_from_a_short_text():
    import pyarrow as pa

    tokens = language_model.Tokens(next(language_model.split_words(pa.array([PROSE]))))
    weights = np.zeros((language_model.KINDS * language_model.BUCKETS + 1, language_model.CLASSES), np.float32)
    language_model.descend(weights, tokens, 1.0)
    assert weights[tokens.features()].any(2).all()


def test_context_chooses_between_words_of_a_class(spark):
    """`ran` and `gran` end alike, so they share a class; only the word before tells them apart."""
    texts = ["red ran", "blue gran"] * 3000
    known = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    counts = language_model.count_words(known)
    docs = spark.createDataFrame(list(enumerate(["red ran", "red gran", "blue ran", "blue gran"])), known.schema)
    score = {r["doc_id"]: r["score"] for r in language_model.score(docs, counts, language_model.train(known)).collect()}
    assert score[0] > score[1] + 0.01 and score[3] > score[2] + 0.01
